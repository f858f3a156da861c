"""Removal of long word passages that an earlier document already holds.

A window is `window_words` consecutive words of one document. A word goes if a
window over it also stands in a document with a smaller `doc_id`; so of each
repeated passage the first document keeps its copy.

Every window is owned by the smallest hash among its `ANCHOR_WORDS`-word grams,
its anchor, which equal windows share wherever they stand. Neighbouring windows
with the same anchor form a segment, about one per 22 words. Two steps find
every repeated window:

1. Equal segments: all but those of the first document go as a whole.
2. Where an anchor has segments of different documents that are not equal (at the
   ends of a passage, or around an edit), the first documents' windows are
   compared one by one.

Both steps are aggregates that combine in the map tasks, so a passage that a
third of all documents share costs a row per task. Windows are compared by two
64-bit hashes. A null text has no words. Rows with the same `doc_id` count as
one document: they never remove each other's words.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.storage import stored
from blotter.session import table_path

WINDOW_WORDS = 50
SPANS = "__repeated_spans"
ANCHOR_WORDS = 8
WHITE_SPACE = re.compile(rb"([\x20\x09-\x0d]+)")
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class RollingHash:
    """Hashes of any word spans of one text, from prefix sums of a polynomial."""

    def __init__(self, words: np.ndarray, base: int):
        powers, self.inverses = (
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(words), x, np.uint64)]))
            for x in (base, pow(base, -1, 1 << 64))
        )
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per span; equal words give equal hashes wherever the span starts."""
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def segments(text: bytes | None, window: int) -> tuple[np.ndarray, ...]:
    """Segments of one text: first window, number of windows, anchor, and two hashes."""
    words = _word_hashes((text or b"").split())
    n_windows = len(words) - window + 1
    if n_windows < 1:
        return (np.zeros(0, np.int64),) * 5
    rolling = [RollingHash(words, base) for base in BASES]
    gram = min(ANCHOR_WORDS, window)
    at = np.arange(len(words) - gram + 1)
    least, width, wanted = rolling[0].spans(at, at + gram), 1, window - gram + 1
    while width < wanted:  # the minimum over twice the width, then over exactly `wanted` grams
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    end = np.append(first[1:], n_windows)
    hashes = (r.spans(first, end + window - 1).view(np.int64) for r in rolling)
    return first, end - first, least[first].view(np.int64), *hashes


def windows(text: bytes | None, spans: list[dict], window: int) -> tuple[np.ndarray, ...]:
    """Position and two hashes of every window in `spans` of one text."""
    words = _word_hashes((text or b"").split())
    at = np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in spans])
    at = at[at <= len(words) - window]
    return at, *(RollingHash(words, base).spans(at, at + window).view(np.int64) for base in BASES)


def _rows_of(docs: DataFrame, columns: list[str], names: str, compute) -> DataFrame:
    """Rows `(doc_id, *names)` from the arrays that `compute` gives for each document."""

    def run(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            found = [compute(t, *more) for t, *more in zip(texts, *(batch[c].to_pylist() for c in columns))]
            counts = [len(x[0]) for x in found]
            ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), counts)))
            arrays = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)]
            if arrays:
                yield pa.RecordBatch.from_arrays([ids, *arrays], ["doc_id", *names.split()])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *(f"{name} long" for name in names.split())])
    return docs.select("doc_id", "text", *columns).mapInArrow(run, schema)


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """`(doc_id, spans)`: runs of windows, as `first` and `n`, that an earlier document holds."""
    found = stored(_rows_of(docs, [], "first n anchor h1 h2", lambda t: segments(t, window)), "segments")
    # Aggregates are stored before they are joined, so that Spark can split the joins' hot keys.
    by_anchor = found.groupBy("anchor").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y"))
    shared = stored(by_anchor.filter("x < y").select("anchor"), "shared-anchors")
    found = stored(found.join(shared, "anchor"), "shared-segments")
    owners = stored(found.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.min("anchor").alias("anchor")), "owners")
    by_anchor = owners.groupBy("anchor").agg(F.min("owner").alias("x"), F.max("owner").alias("y"))
    mixed = stored(by_anchor.filter("x < y").select("anchor"), "mixed-anchors")
    judged = found.join(owners.drop("anchor"), ["h1", "h2"])
    copies = judged.filter("owner < doc_id").select("doc_id", "first", "n")
    unsure = judged.filter("owner = doc_id").join(mixed, "anchor").select("doc_id", "first", "n")
    spans = F.collect_list(F.struct("first", "n")).alias("spans")
    single = stored(
        _rows_of(
            docs.join(unsure.groupBy("doc_id").agg(spans), "doc_id"),
            ["spans"],
            "first h1 h2",
            lambda t, s: windows(t, s, window),
        ),
        "windows",
    )
    first = single.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    repeated = stored(first.filter("owner < last").drop("last"), "repeated-windows")
    late = single.join(repeated, ["h1", "h2"]).filter("owner < doc_id")
    return copies.union(late.select("doc_id", "first", F.lit(1).cast("long"))).groupBy("doc_id").agg(spans)


def _prune(text: bytes, spans: list[dict] | None, window: int) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the text without them; white space between
    kept words stays as it was."""
    n_words = len(text.split())
    if not spans:
        return n_words, 0, text
    parts = WHITE_SPACE.split(text)
    start = 0 if parts[0] else 1  # parts are words and white space in turn; the ends may be empty
    words, gaps = parts[2 * start :: 2], parts[2 * start + 1 :: 2] + [b""]
    gone = np.zeros(n_words + 1, np.int64)
    for span in spans:
        gone[min(span["first"], n_words)] += 1
        gone[min(span["first"] + span["n"] + window - 1, n_words)] -= 1
    kept = np.cumsum(gone[:-1]) == 0
    lead = parts[1] if start else b""
    rest = b"".join(word + gap for word, gap, keep in zip(words, gaps, kept.tolist()) if keep)
    return n_words, n_words - int(kept.sum()), lead + rest


def _pruned(docs: DataFrame, window: int, schema: str | StructType, finish) -> DataFrame:
    """`finish(batch, rows)` for every batch of `docs`, rows being what `_prune` returns."""
    spans = repeated_spans(docs.select("doc_id", "text"), window).withColumnRenamed("spans", SPANS)

    def run(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            yield finish(batch, [_prune(t or b"", s, window) for t, s in zip(texts, batch[SPANS].to_pylist())])

    return docs.join(spans, "doc_id", "left").mapInArrow(run, schema)


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """`docs` with repeated passages cut out of `text`; other columns stay. Documents that
    consist of such passages alone go."""
    names = docs.columns

    def finish(batch, rows):
        kept = pa.array([text.decode() for _, _, text in rows], pa.string())
        left = pa.array([n_removed == 0 or n_removed < n_words for n_words, n_removed, _ in rows], pa.bool_())
        columns = [kept if name == "text" else batch[name] for name in names]
        return pa.RecordBatch.from_arrays(columns, names).filter(left)

    return _pruned(docs, window, docs.schema, finish)


def removal_digests(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: `n_words`, `n_removed`, and `kept_sha256`, the SHA-256 of the remaining
    words joined by single spaces."""

    def finish(batch, rows):
        kept = [hashlib.sha256(b" ".join(text.split())).hexdigest() for _, _, text in rows]
        counts = [pa.array([row[n] for row in rows], pa.int64()) for n in (0, 1)]
        names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *counts, pa.array(kept, pa.string())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string"
    return _pruned(docs.select("doc_id", "text"), window, schema, finish)


def repeated_passages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words kept of every document after removal of passages that earlier documents hold."""
    return removal_digests(spark.read.parquet(table_path(sf_dir, "documents")))
