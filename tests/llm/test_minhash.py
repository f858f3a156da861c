"""MinHash groups against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import pytest

from blotter.llm import minhash

COLUMNS = "doc_id long, text string, id string, crowd string, content string"


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, min(len(words), 1)))}


def groups_of_all_pairs(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets, group = {n: shingle_set(t) for n, t in texts.items()}, {n: n for n in texts}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in texts:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            return group


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    words = [f"w{n}" for n in range(5000)]
    found = [None, "", " \n ", "One", "one", "two words", "two  WORDS", "words two", "İx y z", "i̇x y z", "x\x1cy z w"]
    found.append(" ".join(rng.choices(words, k=20_000)))
    found.append(found[-1] + " end")
    text = rng.choices(words, k=120)
    for n in range(160):  # copies with a few changes, about half of them too many for one link
        copy = list(text)
        for _ in range(rng.randrange(9)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(3))
        found.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=60))
    found += [f"{passage} {' '.join(rng.choices(words, k=rng.randrange(5, 60)))}" for _ in range(80)]
    for n in range(40):  # a chain of neighbours
        found.append(" ".join(words[n * 3 : n * 3 + 90]))
    return dict(enumerate(found))


@pytest.mark.parametrize(("crowded", "percent"), [(50, 85), (3, 80), (1000, 100)])
def test_groups_equal_all_pairs(spark, texts, monkeypatch, crowded, percent):
    monkeypatch.setattr(minhash, "CROWDED", crowded)
    rows = [(n, text, "clash", "clash", "clash") for n, text in texts.items()]
    found = minhash.similar_groups(spark.createDataFrame(rows, COLUMNS).repartition(3), percent=percent).collect()
    expected = groups_of_all_pairs(texts, percent)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {n: len(shingle_set(t)) for n, t in texts.items()}
    assert {r.doc_id for r in found if r.kept} == {n for n, first in expected.items() if n == first}
    assert len(found) - len(set(expected.values())) > (20 if percent < 100 else 1)


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "all alone here"), (3, "a b c d"), (3, "e f g h"), (4, "e f g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.component_id or 0, r.kept) for r in minhash.similar_groups(docs).collect())
    assert found == sorted([
        ("None", 1, True), ("None", 1, True), ("1", 1, True), ("2", 1, False), ("None", 0, True), ("3", 1, False), ("3", 3, True), ("4", 3, False)
    ])
    assert minhash.similar_groups(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        minhash.similar_groups(docs, percent=70)
