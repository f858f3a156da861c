"""Packing of token ids into fixed rows for training.

Documents are tokenised, those longer than a row are split without loss, and the
pieces are packed best fit first: longest piece first, each into the fullest row
it still fits. A segment tree over the rows' free space, ordered by how full they
are, finds that row in logarithmic time. Each task packs the documents it reads
in groups of `GROUP_TOKENS` tokens, so memory is bounded and nothing is shuffled;
only the last rows of a group may stay part empty.

A packed row holds its ids as 16- or 32-bit little-endian integers (the least that
suffices) padded with `pad_id`, the cumulative lengths of its segments (from 0), each segment's
document and offset in it, and the position ids, which start again from 0 at
each segment. Documents without tokens (null or empty text) take no room and
appear in no row. Rows with the same `doc_id` are packed separately. The fast tokeniser
fails on extremely long runs of white space; texts with one of `LONG_SPACE` characters or
more are encoded by the streaming transducer, which gives the same ids.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import BpeCodec
from blotter.llm.storage import stored
from blotter.session import table_path

ROW_TOKENS = 2048
GROUP_TOKENS = 1 << 22
END_OF_TEXT = 50256
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PACKED = "ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<{}>, offsets array<long>"
LONG_SPACE = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a `.tiktoken` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_list(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The merges behind the ranks: each longer token's last two parts."""
    merges = []
    for token in sorted(ranks, key=ranks.get):
        parts = [bytes([b]) for b in token]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda n: ranks.get(parts[n] + parts[n + 1], len(ranks)))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges


class FreeSpace:
    """Rows by free space: a segment tree over 0..size that finds the least space that is
    at least as large as wanted."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._count(space, 1)

    def take(self, wanted: int) -> tuple[int, int] | None:
        """Remove and return the fullest row with `wanted` free, and its free space."""
        node = wanted + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        self._count(node - self.leaves, -1)
        return self.rows[node - self.leaves].pop(), node - self.leaves


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces of the given lengths (1 to `capacity`), longest first; the rows' pieces."""
    rows: list[list[int]] = []
    free = FreeSpace(capacity)
    for piece in sorted(range(len(lengths)), key=lambda n: (-lengths[n], n)):
        row, space = free.take(lengths[piece]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.add(row, space - lengths[piece])
    return rows


def _packed(pieces: list[tuple], row_tokens: int, pad_id: int, kind: np.dtype, of_id: pa.DataType) -> pa.RecordBatch:
    columns: list[list] = [[], [], [], [], []]
    places = "<u2" if row_tokens <= 1 << 16 else "<u4"
    for row in best_fit([len(ids) for _, _, ids in pieces], row_tokens):
        ids, positions, ends = np.full(row_tokens, pad_id, kind), np.zeros(row_tokens, places), [0]
        for piece in (pieces[n] for n in row):
            start, end = ends[-1], ends[-1] + len(piece[2])
            ids[start:end], positions[start:end] = piece[2], np.arange(end - start)
            ends.append(end)
        of_row = ids.tobytes(), positions.tobytes(), ends, [pieces[n][0] for n in row], [pieces[n][1] for n in row]
        for column, value in zip(columns, of_row):
            column.append(value)
    kinds = pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(of_id), pa.list_(pa.int64())
    names = [column.split()[0] for column in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(
    docs: DataFrame, ranks: dict[bytes, int], row_tokens: int = ROW_TOKENS, pad_id: int = END_OF_TEXT
) -> DataFrame:
    """Tokenise `docs (doc_id, text)` and pack the ids; columns as in `PACKED`."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = np.dtype("<u2" if max(pad_id, *ranks.values()) < 1 << 16 else "<u4")

    def run(batches):
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        long_space = re.compile(r"\s{%d}" % LONG_SPACE)
        codec = cache(lambda: BpeCodec(shared.value, merge_list(shared.value), special={}))
        pieces, held = [], 0
        for batch in batches:
            of_id = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                ids = codec().encode(text) if long_space.search(text) else encoding.encode_ordinary(text)
                ids = np.array(ids, kind)
                for start in range(0, len(ids), row_tokens):
                    pieces.append((doc_id, start, ids[start : start + row_tokens]))
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield _packed(pieces, row_tokens, pad_id, kind, of_id)
                    pieces, held = [], 0
        if pieces:
            yield _packed(pieces, row_tokens, pad_id, kind, of_id)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED.format(docs.schema["doc_id"].dataType.simpleString()))


def packed_rows_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed rows; per row its tokens, segments and documents, and a
    digest of its ids."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    packed = stored(pack_documents(spark.read.parquet(table_path(sf_dir, "documents")), ranks), "packed-rows")
    return packed.select(
        F.element_at("cu_seqlens", -1).alias("n_tokens"),
        F.size("doc_ids").alias("n_segments"),
        "cu_seqlens",
        "doc_ids",
        "offsets",
        F.sha2("ids", 256).alias("ids_sha256"),
    )
