"""Periodic runs against a search that tries every period. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from blotter.llm import periodic_runs

COLUMNS = "doc_id long, text string, runs string, period string"


def every_run(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, smallest periods first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((*run, period) for run, period in found.items())


def fibonacci(n: int) -> str:
    a, b = "a", "ab"
    for _ in range(n):
        a, b = b, b + a
    return b


def thue_morse(n: int) -> str:
    text = "a"
    for _ in range(n):
        text += text.translate({97: 98, 98: 97})
    return text


def made_up(rng: random.Random) -> str:
    """Letters, each standing for a word: random, looped, or loops that meet out of step."""
    part = "".join(rng.choices("abc"[: rng.randrange(1, 4)], k=rng.randrange(1, 60)))
    looped = (part * 9)[: rng.randrange(1, 300)]
    return rng.choice([part, looped, looped + looped[rng.randrange(len(looped)) :] + part, (looped + "c") * 4, looped * 3])


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(11)
    texts = [made_up(rng) for _ in range(200)] + [fibonacci(n) for n in range(14)] + [thue_morse(n) for n in range(10)]
    found = periodic_runs.runs_of_texts([[c.encode() for c in text] for text in texts])
    for text, runs in zip(texts, found):
        assert [*map(tuple, runs.tolist())] == every_run(text), text


def test_very_long_texts():
    loop = [b"%d" % n for n in range(50_000)]
    texts = [[b"x"] * 1_000_000, loop * 5 + [b"end"], loop]
    assert [runs.tolist() for runs in periodic_runs.runs_of_texts(texts)] == [[[0, 1_000_000, 1]], [[0, 250_000, 50_000]], []]


def test_documents_are_cut_to_first_periods(spark):
    texts = [None, "", " \n", "one", "a " * 11, " a\tb\n" * 9 + "c  d ", "x " + "é 中 \x1c " * 30 + "é y", "a " * 11]
    rows = [(n, text, "clash", "clash") for n, text in enumerate(texts)] + [(5, texts[5], None, None), (None, "b " * 12, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(2)
    kept = {(r.doc_id, r.runs): r.text for r in periodic_runs.without_repeats(docs).collect()}
    expected = {(n, "clash"): text for n, text in enumerate(texts)}
    expected |= {(5, "clash"): " a\tb\n c  d ", (6, "clash"): "x é 中 \x1c y", (5, None): " a\tb\n c  d ", (None, None): "b "}
    assert kept == expected
    spans = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic_runs.periodic_runs(docs).collect()}
    assert spans == {**dict.fromkeys(range(8), []), 5: [(0, 18, 2)], 6: [(1, 91, 3)], None: [(0, 12, 1)]}
    for r in periodic_runs.run_digests(docs).collect():
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in spans[r.doc_id])
        left = next(text for (n, _), text in kept.items() if n == r.doc_id) or ""
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(b" ".join(left.encode().split())).hexdigest()
        longest = spans[r.doc_id][0] if spans[r.doc_id] else (None,) * 3
        assert (r.n_runs, r.start, r.length, r.period) == (len(spans[r.doc_id]), *longest)
        assert r.exponent_milli == (1000 * longest[1] // longest[2] if longest[2] else None)
    assert periodic_runs.run_digests(docs.limit(0)).count() == periodic_runs.without_repeats(docs.limit(0)).count() == 0
