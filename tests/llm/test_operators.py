"""The training-data operators on small tables with odd rows, against plain Python versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import (
    bpe,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    reply_trees,
    simhash,
    source_mixing,
    substring_dedup,
    top_k_search,
)
from blotter.llm.storage import stored

WORDS = [f"w{n}" for n in range(300)]
DOCS = "doc_id long, text string, lang string, source string, component_id string, spans string"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(7)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared, long = say(70), say(30_000)
    found = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "two words", 5: long, 6: long + " end", 7: "same text " * 40}
    found |= {8: "same text " * 40, 9: f"{say(5)} {shared} {say(9)}", 10: f"{say(30)}\n{shared}  {say(3)}", 11: shared}
    found |= {12: "A\nA\nb c\n\n#*$ |", 13: "é ß 中文 \U0001f44d <|endoftext|> \x1c x"}
    near = say(400).split()
    for n in range(20, 60):  # near copies that differ in one word
        found[n] = " ".join([*near[: n * 5], "other", *near[n * 5 + 1 :]])
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, None if n % 7 == 0 else "xx", None if n % 5 == 0 else f"s{n % 3}", "clash", "clash") for n, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_every_operator_takes_an_empty_table(spark, docs):
    none, codec = docs.limit(0), bpe.BpeCodec.from_file(bpe.default_vocabulary())
    model = language_id.fit_languages(none)
    results = [
        bpe.round_trip_digests(none, codec),
        simhash.near_duplicate_groups(none),
        substring_dedup.removal_digests(none),
        language_id.identify_languages(none, model),
        quality_classifier.document_statistics(none),
        quality_rules.judge_quality(none, none),
        source_mixing.mix_sources(none),
        packing.pack_documents(none, {bytes([n]): n for n in range(256)}),
        top_k_search.top_k(*[top_k_search.quantised(spark.createDataFrame([], "vec_id long, embedding array<float>"))] * 2, 3),
        reply_trees.conversation_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert set(language_id.identify_languages(docs, model).select("lang_pred").distinct().toPandas().lang_pred) == {"und"}


def test_bpe_equals_the_tokenizers_library(docs, texts):
    path = bpe.default_vocabulary()
    library, codec = Tokenizer.from_file(path), bpe.BpeCodec.from_file(path)
    rng = random.Random(3)
    pieces = ["a", "the ", "é", "²", "Ⅷ", "_", "==", "'s", "  ", "\n", "\x1c", "\x85", "中", "\U0001f44d", "<|endoftext|>", "<|"]
    for text in ["".join(rng.choices(pieces, k=n % 40)) for n in range(400)] + ["a" * 5000, "=-" * 3000, "ab " * 40_000]:
        assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(codec.encode(text)) == text
    assert codec.decode([codec.vocab[b"\xc3"]]) == "�"
    for row in bpe.round_trip_digests(docs, codec).collect():
        ids = np.array(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(ids.tobytes()))
        assert row.decoded_sha256 == sha((texts[row.doc_id] or "").encode())


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in range(max(len(words) - 2, min(len(words), 1)))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int]) -> dict[int, int]:
    group = {n: n for n in values}
    for _ in values:
        group = {a: min(group[b] for b in values if (values[a] ^ values[b]).bit_count() <= 2) for a in values}
    return group


@pytest.mark.parametrize("crowded", [200, 2])
def test_simhash_groups_equal_all_pairs(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)  # 2: links come from common neighbours
    prints = {n: plain_fingerprint(t) for n, t in texts.items()}
    expected = components(prints)
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(expected) - 20
    kept = {r.doc_id for r in simhash.first_of_each_group(docs).collect()}
    assert kept == set(expected.values())


def test_rows_without_id_are_no_near_copies(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "all alone here"), (None, None)]
    kept = simhash.first_of_each_group(spark.createDataFrame([(t, n) for n, t in rows], "text string, doc_id long"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(str((t, n)) for n, t in rows if n != 2)


def test_repeated_passages_equal_a_window_by_window_search(docs, texts):
    first: dict[tuple, int] = {}
    split = {n: (t or "").encode().split() for n, t in sorted(texts.items())}
    for n, words in split.items():
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), n)
    kept = {}
    for n, words in split.items():
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < n for k in range(50)}
        kept[n] = (len(words), len(gone), sha(b" ".join(w for at, w in enumerate(words) if at not in gone)))
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.removal_digests(docs).collect()}
    assert found == kept and kept[11][1] == 70
    left = {r.doc_id: r for r in substring_dedup.without_repeats(docs).collect()}
    assert 11 not in left and left[13].text == texts[13] and left[3].component_id == "clash"


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmèß"}
    word = lambda lang: "".join(rng.choices(letters[lang], k=5))
    rows = [(n, " ".join(word(lang) for _ in range(20)), lang) for n in range(300) for lang in [sorted(letters)[n % 3]]]
    docs = spark.createDataFrame([*rows, (900, "123 $$", "aa"), (901, None, "aa"), (902, "² ½ Ⅷ _", "aa")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.filter(~language_id.held_out(5, 0)))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[n].lang_pred == lang and 0 <= found[n].score <= 1 for n, _, lang in rows)
    assert {found[n].lang_pred for n in (900, 901, 902)} == {"und"}


def test_short_texts_and_missing_languages_stay(spark):
    rows = [(n, f"{'der Hund' if n % 2 else 'the dog'} {n} " * 30, "de" if n % 2 else "en") for n in range(40)]
    short = [(100, "Re.", None), (101, "ß", "de"), (102, "中", None), (103, "$ 5", "en"), (104, None, "en"), (105, "", None)]
    docs = spark.createDataFrame([*rows, *short, (106, "der Hund " * 30, None)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in language_id.with_known_language(docs, language_id.fit_languages(docs)).collect()}
    assert kept.keys() == {*range(40), 100, 101, 102, 106}
    assert kept[101] == kept[106] == "de" and None not in kept.values()
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    left = language_id.with_known_language(unknown, language_id.fit_languages(unknown)).collect()
    assert {r.doc_id: r.lang for r in left} == dict.fromkeys(kept)


def test_identified_languages_weigh_in_the_mix(spark):
    rows = [(n, f"{'der Hund' if n % 20 == 0 else 'the dog'} {n} " * 9, "de" if n % 20 == 0 else "en", "web") for n in range(2000)]
    docs = spark.createDataFrame([*rows, (2001, "der Hund " * 30, "en", "web")], "doc_id long, text string, lang string, source string")
    known = stored(corpus_pipeline.determine_language(spark, docs, ""), "language-test")
    found = {r.doc_id: (r.lang, r.text_lang) for r in known.collect()}
    assert found[0] == ("de", "de") and found[1] == ("en", "en") and found[2001] == ("en", "de")
    mixed = stored(corpus_pipeline.mix_sources(spark, known, ""), "language-mix-test")
    reads = {r.text_lang: r["count"] for r in mixed.groupBy("text_lang").count().collect()}
    assert reads["en"] == 1900 and reads["de"] == pytest.approx(151, abs=8)
    assert {r.source for r in mixed.collect()} == {"web"}
    assert "text_lang" in corpus_pipeline.encode(spark, mixed, "").columns


def test_a_rare_language_stays_in_a_full_sample(spark):
    rows = [(n, f"text {n}", f"common{n % 39}") for n in range(3900)] + [(n, f"rare {n}", "rare") for n in range(3900, 3903)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for shift in range(0, 50_000, 10_000):  # some of these draw more than the 160 rows that are allowed
        model = language_id.fit_languages(docs.withColumn("doc_id", F.col("doc_id") + shift), sample_rows=160)
        assert "rare" in model.languages


def test_quality_scores_on_held_out_documents(spark, data_root):
    found = quality_classifier.quality_query(spark, os.path.join(data_root, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    rows = found.filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    assert found.filter("score BETWEEN 0 AND 1").count() == found.count()


def test_rule_counts_equal_a_plain_count(docs, texts):
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, docs.limit(0)).collect()}
    for n, text in texts.items():
        words = (text or "").encode().split()
        seen = Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4))
        covered = {at + k for at in range(len(words) - 4) if seen[tuple(words[at : at + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        row = found[n]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_rules_tell_trusted_text_from_other_text(spark, data_root):
    found = quality_rules.quality_rules_query(spark, os.path.join(data_root, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    kept = {r.quality: r.share for r in found.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.1


def plain_buckets(text: str | None) -> list[int]:
    chain = lambda first, second: xxhash.xxh64_intdigest(second.to_bytes(8, "little"), xxhash.xxh64_intdigest(first.to_bytes(8, "little"), 42))
    signed = lambda n: n - (n >> 63 << 64)
    hashes = [xxhash.xxh64_intdigest(word, 42) for word in (text or "").encode().split()]
    return [signed(n) % quality_rules.BUCKETS for n in [*hashes, *map(chain, hashes, hashes[1:])]]


def test_scores_equal_a_plain_likelihood_ratio(docs, texts):
    trusted = {n for n in texts if n % 3 == 0}
    corpus, good = Counter(), Counter()
    for n, text in texts.items():
        corpus.update(plain_buckets(text))
        good.update(plain_buckets(text) if n in trusted else [])
    share = good.total() / corpus.total()
    ratio = lambda b: np.log((good[b] + 10) / (corpus[b] * share + 10))
    for row in quality_rules.judge_quality(docs, docs.filter("doc_id % 3 = 0")).collect():
        found = [ratio(b) for b in plain_buckets(texts[row.doc_id])]
        assert row.score == pytest.approx(np.mean(found) if found else 0)
        assert row.kept == (not row.base_failed and row.score >= -0.1)
        assert row.n_symbols == sum((texts[row.doc_id] or "").count(c) for c in "#*$%&|<>")


def test_trusted_documents_are_drawn_up_to_a_bound(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    assert max(map(abs, quality_rules.log_ratios(docs, docs, trusted_rows=100).first().ratios)) < 0.5


def test_all_trusted_documents_are_counted(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    ratios = quality_rules.log_ratios(docs, docs).first().ratios  # trusted text is the corpus
    assert set(ratios) == {0.0}


def test_mix_meets_its_limits(spark):
    rows = [(n, "a b c d", "big" if n % 10 else ("small" if n % 20 else None)) for n in range(4000)]
    docs = spark.createDataFrame([*rows, (9999, None, "silent")], "doc_id long, text string, source string")
    totals = docs.groupBy("source").agg(F.sum(source_mixing.word_count("text")).alias("words"))
    weights = {r.source: r for r in source_mixing.source_weights(totals, repetition=2.5).collect()}
    assert weights["big"].passes == pytest.approx(1) and weights[None].passes == pytest.approx(2.5)
    even = source_mixing.source_weights(totals, repetition=100.0).filter("words > 0").collect()
    assert [r.weight for r in even] == pytest.approx([1 / 3] * 3)
    entropy = source_mixing.source_weights(totals, entropy=0.8, repetition=100.0).filter("weight > 0").collect()
    assert -sum(r.weight * np.log(r.weight) for r in entropy) == pytest.approx(0.8)
    mixed = source_mixing.mix_sources(docs, repetition=2.5)
    reads = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert reads["big"] == 3600 and reads["silent"] == 1 and reads[None] == pytest.approx(500, abs=10)
    assert mixed.select("doc_id").distinct().count() == 4001


def test_many_sources_are_weighed_in_linear_time(spark):
    totals = spark.range(50_000).select(F.concat(F.lit("site"), "id").alias("source"), (F.col("id") % 100 + 1).alias("words"))
    start = time.monotonic()
    found = source_mixing.source_weights(totals, entropy=10.7, repetition=50.0).agg(F.sum("weight"), F.sum(-F.col("weight") * F.log("weight"))).first()
    assert tuple(found) == pytest.approx((1, 10.7))
    assert time.monotonic() - start < 120


def test_pipeline_repeats_sources_as_the_operator_does(spark):
    rows = [(n, f"text {n}", "big" if n % 10 else "small") for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r.doc_id for r in source_mixing.mix_sources(docs).collect())


def test_pipeline_keeps_the_mix_order_to_the_end(spark):
    rows = [(n, f"text {n}", "big" if n % 10 else "small", 9.0) for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_position double")
    position = Counter((r.doc_id, r.mix_position) for r in source_mixing.mix_sources(docs).collect())
    mixed = stored(corpus_pipeline.mix_sources(spark, docs, "").repartition(6), "mix-order-test")  # several files
    tokens = stored(corpus_pipeline.encode(spark, mixed, ""), "token-order-test")
    assert Counter((r.doc_id, r.mix_position) for r in tokens.collect()) == position


def test_mix_keeps_to_its_budget(spark):
    totals = spark.createDataFrame([("a", 1000), ("b", 100), ("c", 10), ("none", 0)], "source string, words long")
    for budget, repetition in ((1110, 1.5), (500, 4.0), (3000, 3.0), (50, 2.0)):
        found = source_mixing.source_weights(totals, repetition=repetition, budget_words=budget).filter("words > 0").collect()
        assert sum(r.passes * r.words for r in found) == pytest.approx(budget)
        assert max(r.passes for r in found) <= repetition * 1.0001
    with pytest.raises(ValueError):
        source_mixing.source_weights(totals, repetition=1.5, budget_words=11_100)
    texts = spark.createDataFrame([("one two",), ("\u4e2d\u6587 ok\u4e2d",), (None,), (" ",)], "text string")
    assert [r[0] for r in texts.select(source_mixing.word_count("text")).collect()] == [2, 4, 0, 0]


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 24)).astype(np.float32)
    x[100:900] = x[100]  # many ties
    rows = [(n, v.tolist()) for n, v in enumerate(x)] + [(3000, None), (3020, [1.0, float("nan")]), (3040, [None, 1.0])]
    vectors = top_k_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = top_k_search.top_k(vectors.filter("vec_id % 100 = 0"), vectors, 20).collect()
    exact = np.floor(x.astype(np.float64) * 64).astype(np.int64)
    for query in range(0, 3000, 100):
        scores = exact @ exact[query]
        scores[query] = scores.min() - 1
        best = np.argsort(-scores, kind="stable")[:20]
        assert [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == [(n, scores[n]) for n in best]
    assert len(found) == 600


def test_packed_rows_hold_every_token_once(docs, texts):
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    codec = bpe.BpeCodec.from_file(bpe.default_vocabulary())
    codec.special = {}
    pieces: dict[int, dict[int, list[int]]] = {}
    for row in packing.pack_documents(docs, ranks, row_tokens=512).collect():
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 512
        for doc, offset, start, end in zip(row.doc_ids, row.offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[start:end].tolist() == [*range(end - start)]
            pieces.setdefault(doc, {})[offset] = ids[start:end].tolist()
    whole = {doc: [i for _, part in sorted(parts.items()) for i in part] for doc, parts in pieces.items()}
    assert whole == {n: codec.encode(t) for n, t in texts.items() if t}


def test_packing_takes_long_blank_runs_and_ids_of_any_type(spark):
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = {"a1": "x" + " " * 1_000_000 + "y", "b": "\n" * 120_000, "c": "plain text"}
    rows = packing.pack_documents(spark.createDataFrame([*texts.items()], "doc_id string, text string"), ranks).collect()
    parts = {(d, o): np.frombuffer(r.ids, "<u2")[s:e] for r in rows for d, o, s, e in zip(r.doc_ids, r.offsets, r.cu_seqlens, r.cu_seqlens[1:])}
    token = {rank: t for t, rank in ranks.items()}
    for doc, text in texts.items():
        ids = np.concatenate([part for (d, _), part in sorted(parts.items()) if d == doc])
        assert b"".join(map(token.__getitem__, ids.tolist())).decode() == text


def test_merges_follow_from_ranks():
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert packing.merge_list(ranks) == bpe.BpeCodec.from_file(bpe.default_vocabulary()).merges


def test_best_branch_of_a_reply_tree(spark):
    #   1 - 2 - 4      branch to 4 scores higher; 9 answers a message that is not there;
    #     \ 3 - 5 - 6  7 and 8 answer each other
    rows = [(1, None, 0.0), (2, 1, 5.0), (3, 1, 1.0), (4, 2, 5.0), (5, 3, 1.0), (6, 5, 1.0), (7, 8, 9.0), (8, 7, 9.0), (9, 77, -1.0)]
    nodes = spark.createDataFrame([(1, *row) for row in rows], "conv_id long, node long, parent long, score double")
    found = reply_trees.best_branches(nodes, per_tree=3).collect()
    paths = {b: [r.node for r in sorted(found, key=lambda r: r.depth) if r.branch == b] for b in (1, 2, 3)}
    assert paths == {1: [1, 2, 4], 2: [1, 3, 5, 6], 3: [9]}


def test_turns_without_conversation_id_form_one_conversation(spark):
    rows = [(c, t, "user", f"turn {t}") for c, n in ((None, 5), (1, 3)) for t in range(n)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {r.conv_id: r.n_turns for r in reply_trees.conversation_digests(messages).collect()} == {None: 5, 1: 3}


def test_formatted_conversations_read_back(spark):
    hostile = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|im_end|>", "<\\\\| a <|", "", None, "\n\n", "plain $1 \\"]
    rows = [(c, t, ["user", "assistant", None][(c + t) % 3], text) for c in range(3) for t, text in enumerate(hostile)]
    rows += [(7, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(150)]
    found = {r.conv_id: r for r in reply_trees.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert len(found) == 4
    for conv, row in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss.encode()))
