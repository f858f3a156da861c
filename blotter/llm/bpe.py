"""Byte-level BPE as a streaming transducer, and the incremental decoder.

A merge can only be undone by bytes that follow it within a bounded distance.
`sufficient_lookahead` computes that distance from the merge list: while merges
are applied in rank order, text that is not known yet can change the
segmentation to its left only through a chain of merges of rising rank, each
one starting where the previous one ended. The longest such chain is the
lookahead. The encoder therefore holds a buffer of a few lookaheads, emits
every token that ends before it, and goes on from there, so even a word of
many megabytes needs constant memory and linear time.

Null text counts as empty text and gives no tokens. Rows are encoded one by
one, so repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from blotter.session import table_path

# White space as Unicode defines it; Python's own class also holds U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
# The published split pattern of this family of vocabularies.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
SLICE_CHARS = 1 << 16
CACHE_ENTRIES = 250_000
ROWS_AT_ONCE = 1024
CACHED_CHARS = 64
NO_RANK = 1 << 30


def byte_symbols() -> dict[str, int]:
    """The vocabulary file's printable character for each byte: printable Latin-1
    bytes stand for themselves, the others take the characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How far, in bytes, text to come can still change the tokens before it."""
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        chain = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), chain + len(left))
        longest = max(longest, reach[left])
    return longest


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    ids = [*ids]
    return struct.pack(f"<{len(ids)}I", *ids)


class _Cache(dict):
    """Results of short, frequent strings; emptied when full, so memory is bounded."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= CACHED_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class BpeCodec:
    """Encoder and decoder of one byte-level BPE vocabulary.

    `vocab` maps token bytes to ids, `merges` lists token pairs by rank, and
    `special` maps strings that are one token wherever they stand in a text.
    """

    def __init__(self, vocab: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.vocab, self.merges, self.special = vocab, merges, special

    @classmethod
    def from_file(cls, path: str) -> BpeCodec:
        """Read a `tokenizers` JSON file of the byte-level BPE kind."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        return cls(vocab, [(as_bytes(a), as_bytes(b)) for a, b in pairs], special)

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("vocab", "merges", "special")}

    @cached_property
    def lookahead(self) -> int:
        return sufficient_lookahead(self.merges)

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self.vocab[bytes([b])] for b in range(256)]

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(self.merges)}

    @cached_property
    def _merged(self) -> list[int]:
        return [self.vocab[a + b] for a, b in self.merges]

    @cached_property
    def _token_bytes(self) -> dict[int, bytes]:
        return {i: t for t, i in self.vocab.items()} | {i: t.encode() for t, i in self.special.items()}

    @cached_property
    def _special_pattern(self) -> regex.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None

    @cached_property
    def _patterns(self) -> tuple[regex.Pattern, regex.Pattern, regex.Pattern]:
        return (
            regex.compile(WORDS),
            re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"),
            re.compile(rf"(?<=[^{SPACE}])[{SPACE}]"),
        )

    @cached_property
    def _word_cache(self) -> _Cache:
        return _Cache(lambda word: b"".join(self._word_tokens(word.encode())))

    @cached_property
    def _run_cache(self) -> _Cache:
        words = self._patterns[0]
        return _Cache(lambda run: b"".join(map(self._word_cache.__getitem__, words.findall(run))))

    def _segment(self, word: bytes) -> list[int]:
        """Apply the merges to `word` in rank order, leftmost first."""
        byte_ids, ranks, merged = self._byte_ids, self._ranks, self._merged
        ids = [byte_ids[b] for b in word]
        waiting = [ranks.get(pair, NO_RANK) for pair in zip(ids, ids[1:])]
        while waiting and (rank := min(waiting)) < NO_RANK:
            at = waiting.index(rank)
            ids[at : at + 2] = [merged[rank]]
            del waiting[at]
            if at < len(waiting):
                waiting[at] = ranks.get((ids[at], ids[at + 1]), NO_RANK)
            if at:
                waiting[at - 1] = ranks.get((ids[at - 1], ids[at]), NO_RANK)
        return ids

    def _word_tokens(self, word: bytes) -> Iterator[bytes]:
        """Ids of one word as 32-bit integers, emitted once no later byte can change them."""
        start, window = 0, 4 * self.lookahead
        while len(word) - start > window:
            ids, stable, end = self._segment(word[start : start + window]), [], start
            for token in ids:
                size = len(self._token_bytes[token])
                if end + size > start + window - self.lookahead:
                    break
                stable.append(token)
                end += size
            yield _packed(stable)
            start = end
        yield _packed(self._segment(word[start:]))

    def _slices(self, text: str) -> Iterator[str]:
        """Parts of bounded size, cut where white space follows other text: no word spans that."""
        start, cut = 0, self._patterns[2]
        while start < len(text):
            found = cut.search(text, start + SLICE_CHARS)
            end = found.start() if found else len(text)
            yield text[start:end]
            start = end

    def _plain(self, text: str) -> Iterator[bytes]:
        runs, cache = self._patterns[1], self._run_cache
        for part in self._slices(text):
            yield b"".join(map(cache.__getitem__, runs.findall(part)))

    def encode_stream(self, text: str | None) -> Iterator[bytes]:
        """The ids of `text` as little-endian 32-bit integers, part by part."""
        text, start = text or "", 0
        for found in self._special_pattern.finditer(text) if self._special_pattern else ():
            yield from self._plain(text[start : found.start()])
            yield _packed([self.special[found[0]]])
            start = found.end()
        yield from self._plain(text[start:] if start else text)

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(b"".join(self.encode_stream(text)), "<u4").tolist()

    def decode_stream(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text of a stream of ids. A character whose bytes are spread over tokens is
        held back until it is complete; bytes that form no character become U+FFFD."""
        state, token_bytes = codecs.getincrementaldecoder("utf-8")("replace"), self._token_bytes
        for part in parts:
            yield state.decode(b"".join(map(token_bytes.__getitem__, np.frombuffer(part, "<u4").tolist())))
        yield state.decode(b"", final=True)

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.decode_stream([_packed(ids)]))


def round_trip_digests(docs: DataFrame, codec: BpeCodec, keep_ids: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Encode and decode every document in one pass; per document the number of tokens
    and the SHA-256 of its ids (32-bit little-endian) and of its decoded text (UTF-8).
    With `keep_ids` the ids follow as `ids`, and then the columns of `docs` named in `carry`."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    names, kinds = ["n_tokens", "ids_sha256", "decoded_sha256"], [pa.int64(), pa.string(), pa.string()]
    if keep_ids:
        schema, names, kinds = f"{schema}, ids binary", [*names, "ids"], [*kinds, pa.binary()]

    schema = ", ".join([schema, *(f"{c} {docs.schema[c].dataType.simpleString()}" for c in carry)])

    def digests(text: str | None) -> tuple:
        count, of_ids, of_text, kept = 0, hashlib.sha256(), hashlib.sha256(), []

        def parts():
            nonlocal count
            for part in shared.value.encode_stream(text):
                count += len(part) // 4
                of_ids.update(part)
                if keep_ids:
                    kept.append(part)
                yield part

        for decoded in shared.value.decode_stream(parts()):
            of_text.update(decoded.encode())
        return count, of_ids.hexdigest(), of_text.hexdigest(), b"".join(kept)

    def run(batches):
        for batch in (b.slice(n, ROWS_AT_ONCE) for b in batches for n in range(0, len(b), ROWS_AT_ONCE)):
            rows = [digests(text.as_py()) for text in batch["text"]]
            columns = [pa.array([row[n] for row in rows], k) for n, k in enumerate(kinds)]
            kept = [batch[c] for c in carry]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, *kept], ["doc_id", *names, *carry])

    return docs.select("doc_id", "text", *carry).mapInArrow(run, schema)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return round_trip_digests(docs, BpeCodec.from_file(default_vocabulary()))
