"""Detection of periodic runs: stretches in which a text repeats itself word for word.

A run is a stretch of words with a smallest period p (words p apart are equal)
that is at least two periods and `least_words` long and that no neighbouring word
extends. All runs of a text are found, in three steps:

1. Periods below `SCANNED` come from comparing the text with itself, shifted.
2. For longer ones, a string synchronising set is drawn at each scale t = 4, 8,
   16, ...: the positions where a window of t words has the least hash of its
   surroundings. Whether a position is in the set depends on the 2t words from it
   alone, so a run of period p from 3t to 6t holds two positions of the set that
   are p apart and stand before the same 2t words. Such pairs propose periods,
   and comparing outwards from them gives the runs.
3. Highly periodic stretches (period up to t / 3), known from smaller scales, are
   left out of the set, or it would be dense there. What this omits are runs whose
   period is itself such a stretch; they lie where two stretches of one period meet
   out of step, and the shifts that bring these in step propose their periods.

Windows are named by 64-bit hashes at every power of two, so two stretches are
compared in logarithmic time. A task works on `WORDS_AT_ONCE` words of several
texts at once, or on one longer text, and needs about 200 bytes a word for it.

Null, empty and short texts have no runs. Rows are judged one by one, so repeated
rows get equal results; other columns stay or are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

LEAST_WORDS = 12
SCANNED = 12
LEAST_STRETCH = 9
WORDS_AT_ONCE = 1 << 18
NEVER = np.uint64((1 << 64) - 1)
WHITE_SPACE = re.compile(rb"([\x20\x09-\x0d]+)")


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of windows from the names of their halves."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    both = (both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


class Words:
    """Word hashes of several texts in one array, longest text first, each followed by a
    value that stands nowhere else; `names[k]` names all windows of 2**k words."""

    def __init__(self, texts: list[np.ndarray]):
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        ends = _joined(np.arange(len(texts), dtype=np.uint64), np.full(len(texts), NEVER))
        self.names = [np.concatenate([part for text, end in zip(texts, ends) for part in (text, [end])])]
        size = 1
        while 2 * size <= self.lengths[0]:
            last = self.names[-1][: self.size(2 * size) - size + 1]
            self.names.append(_joined(last[:-size], last[size:]))
            size *= 2

    def size(self, least: int) -> int:
        """Words in the texts of at least `least` words."""
        count = int(np.searchsorted(-self.lengths, -least, "right"))
        return int(self.starts[count - 1] + self.lengths[count - 1] + 1) if count else 0

    def widened(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Rows (start, end, period) of the stretches around `at` that repeat after `period`,
        if they hold two periods."""
        left, right = at.copy(), at.copy()
        for level, names in reversed([*enumerate(self.names)]):
            size = 1 << level
            fits = np.flatnonzero(right + period < len(names))
            right[fits[names[right[fits]] == names[right[fits] + period[fits]]]] += size
            fits = np.flatnonzero((left >= size) & (left - size + period < len(names)))
            left[fits[names[left[fits] - size] == names[left[fits] - size + period[fits]]]] -= size
        found = np.stack([left, right + period, period], axis=1)
        return np.unique(found[right - left >= period], axis=0)


def scanned_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    """Rows (start, end, period) of the runs with periods below `SCANNED`."""
    for period in range(1, min(SCANNED, len(words))):
        equal = np.flatnonzero(words[period:] == words[:-period])
        if len(equal):
            first = np.flatnonzero(np.diff(equal, prepend=-2) > 1)
            start, end = equal[first], equal[np.append(first[1:], len(equal)) - 1] + 1 + period
            long = end - start >= max(2 * period, LEAST_STRETCH)
            yield np.stack([start, end, np.full(len(start), period)], axis=1)[long]


def synchronising_positions(names: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose window, or the one `scale` further on, has the least name of those
    that start between both; windows inside the stretches `periodic (start, end)` don't count."""
    if len(periodic):
        change = np.zeros(len(names) + 1, np.int64)
        np.add.at(change, np.minimum(periodic[:, 0], len(names)), 1)
        np.add.at(change, np.minimum(periodic[:, 1] - scale + 1, len(names)), -1)
        names = np.where(np.cumsum(change[:-1]) > 0, NEVER, names)
    least, width = names, 1
    while width <= scale:
        step = min(width, scale + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return np.flatnonzero(((least == names[: len(least)]) | (least == names[scale:])) & (least != NEVER))


def equal_context_pairs(at: np.ndarray, contexts: np.ndarray, least: int, most: int) -> Iterator[tuple]:
    """Positions and distances of all pairs in equal contexts, `least` to `most` - 1 apart."""
    order = np.argsort(contexts, kind="stable")
    at, contexts = at[order], contexts[order]
    for step in range(1, len(at)):
        apart = at[step:] - at[:-step]
        near = (contexts[step:] == contexts[:-step]) & (apart < most)
        if not near.any():
            return
        far = near & (apart >= least)
        yield at[:-step][far], apart[far]


def meeting_pairs(words: Words, stretches: np.ndarray, least: int, most: int) -> Iterator[tuple]:
    """Positions and shifts (`least` to `most` - 1) that bring two stretches of one period,
    of which the second starts before or where the first ends, in step."""
    stretches = stretches[np.lexsort((stretches[:, 0], stretches[:, 2]))]
    meets = (stretches[1:, 2] == stretches[:-1, 2]) & (stretches[1:, 0] <= stretches[:-1, 1])
    for n in np.flatnonzero(meets):
        (start, end, period), (later, last, _) = stretches[n : n + 2].tolist()
        names = words.names[(period - 1).bit_length()]
        phases = [names[x : x + period] for x in (start, later)]
        if phases[0].min() == phases[1].min():
            step = (later + int(phases[1].argmin()) - start - int(phases[0].argmin())) % period
            shift = np.arange(least + (step - least) % period, most, period)
            at = np.maximum(start, later - shift)
            inside = at < np.minimum(end, last - shift)
            yield at[inside], shift[inside]


def find_runs(words: Words) -> np.ndarray:
    """Rows (start, end, period) of all runs of `LEAST_STRETCH` words or more, by start."""
    runs = np.concatenate([np.zeros((0, 3), np.int64), *scanned_runs(words.names[0])])
    scale = SCANNED // 3
    while (size := words.size(6 * scale)) > 0:
        level = scale.bit_length() - 1
        periodic = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        at = synchronising_positions(words.names[level][: size - scale + 1], scale, periodic)
        pairs = [
            *equal_context_pairs(at, words.names[level + 1][at], 3 * scale, 6 * scale),
            *meeting_pairs(words, periodic[periodic[:, 1] - periodic[:, 0] >= 3 * scale], 3 * scale, 6 * scale),
        ]
        if pairs:
            runs = np.concatenate([runs, words.widened(*(np.concatenate(x) for x in zip(*pairs)))])
        scale *= 2
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]  # a stretch that also repeats after several periods counts once
    same = np.all(runs[1:, :2] == runs[:-1, :2], axis=1)
    return runs[np.concatenate([[True], ~same])] if len(runs) else runs


def runs_of_texts(texts: list[list[bytes]], least_words: int = LEAST_WORDS) -> list[np.ndarray]:
    """For each text, given as its words, rows (start, length, period) by start and length."""
    none = np.zeros((0, 3), np.int64)
    found = [none] * len(texts)
    order = sorted((n for n, text in enumerate(texts) if len(text) >= least_words), key=lambda n: -len(texts[n]))
    while order:
        taken, total = 0, 0
        while taken < len(order) and (not taken or total + len(texts[order[taken]]) <= WORDS_AT_ONCE):
            total += len(texts[order[taken]])
            taken += 1
        part, order = order[:taken], order[taken:]
        words = Words([np.fromiter(map(xxhash.xxh64_intdigest, texts[n]), np.uint64, len(texts[n])) for n in part])
        runs = find_runs(words)
        runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
        of = np.searchsorted(words.starts, runs[:, 0], "right") - 1
        rows = np.stack([runs[:, 0] - words.starts[of], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
        bounds = np.searchsorted(of, np.arange(len(part) + 1))
        for n, start, end in zip(part, bounds, bounds[1:]):
            if start < end:
                found[n] = rows[start:end]
    return found


def repeats(n_words: int, runs: np.ndarray) -> np.ndarray:
    """One flag per word: whether a run holds it after the run's first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _per_text(batch: pa.RecordBatch, least_words: int) -> Iterator[tuple[bytes, list[bytes], np.ndarray]]:
    """Text, words and runs of every row of a batch."""
    texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
    words = [text.split() for text in texts]
    yield from zip(texts, words, runs_of_texts(words, least_words))


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """`(doc_id, runs)`: every text's runs as `start`, `length` and `period` in words, by start."""
    names = ("start", "length", "period")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))

    def run(batches):
        for batch in batches:
            rows = [[dict(zip(names, r)) for r in runs.tolist()] for _, _, runs in _per_text(batch, least_words)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "runs"])

    of_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {of_id}, runs array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def collapsed(text: bytes, gone: np.ndarray) -> bytes:
    """`text` without the words flagged in `gone` and the white space after each."""
    if not gone.any():
        return text
    parts = WHITE_SPACE.split(text)
    first = 0 if parts[0] else 2  # parts are words and white space in turn; the ends may be empty
    words, gaps = parts[first::2], [*parts[first + 1 :: 2], b""]
    return b"".join(parts[:first]) + b"".join(w + g for w, g, drop in zip(words, gaps, gone.tolist()) if not drop)


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` with only the first period of every run left in `text`; other columns stay."""

    def run(batches):
        for batch in batches:
            rows = _per_text(batch, least_words)
            kept = [collapsed(text, repeats(len(words), runs)).decode() for text, words, runs in rows]
            at = batch.schema.get_field_index("text")
            kept = pc.if_else(batch["text"].is_null(), None, pa.array(kept, pa.string()))
            yield batch.set_column(at, batch.schema.field(at), kept)

    return docs.mapInArrow(run, docs.schema)


DIGESTS = (
    "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
)


def run_digests(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document: the number of runs; start, length, period and exponent (in thousandths)
    of the longest, or nulls; and SHA-256 digests of all runs, as lines
    `start,length,period`, and of the words that are left if every run is cut to its
    first period, joined by single spaces."""

    def digests(words: list[bytes], runs: np.ndarray) -> tuple:
        rows, longest = runs[np.lexsort((runs[:, 2], runs[:, 0]))].tolist(), (None,) * 4
        if rows:
            start, length, period = min(rows, key=lambda r: (-r[1], r[0], r[2]))
            longest = start, length, period, 1000 * length // period
            words = [w for w, drop in zip(words, repeats(len(words), runs).tolist()) if not drop]
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in rows)
        return len(rows), *longest, *(hashlib.sha256(x).hexdigest() for x in (listed.encode(), b" ".join(words)))

    names = [column.split()[0] for column in DIGESTS.split(", ")]

    def run(batches):
        for batch in batches:
            rows = [digests(words, runs) for _, words, runs in _per_text(batch, least_words)]
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            columns = [pa.array([row[n] for row in rows], k) for n, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {DIGESTS}")
