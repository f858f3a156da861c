"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
document's word shingles. Documents are linked if their fingerprints differ
in at most `max_bits` bits, and a group is everything linked, in one or many
steps. Equal fingerprints are merged first, so exact copies cost one row.

Candidate pairs agree on two of four 16-bit blocks, as any two fingerprints do
that differ in two bits. A table of Hamming distances to reference fingerprints
(pivots) then discards pairs: if one distance differs by more than `max_bits`,
so does the pair. Survivors are verified bit by bit. Where so many fingerprints
agree on a block pair that their pairs would grow with the square of their
number, links are found through common neighbours instead: two fingerprints
within two bits have one in the middle, at most one bit from either, and at most
65 fingerprints share it. Both ways find every link.

A null or empty text, and one of white space only, has the fingerprint zero and
is linked like any other. Rows with the same `doc_id` count as one document. Rows
of null `doc_id` cannot be told apart by it, so none of them is dropped as a copy.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.storage import stored
from blotter.operators.staging import staged
from blotter.session import table_path

SEED = 42
PIVOTS = 16
CROWDED = 200
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[n:] for n in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        octets = hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """`(doc_id, fingerprint)` of every document."""

    def run(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            values = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _block_keys(value: str) -> Column:
    """One key for each pair of 16-bit blocks: which pair, and what both blocks hold."""
    blocks = [F.shiftrightunsigned(value, 16 * n).bitwiseAND(0xFFFF) for n in range(4)]
    return F.array(
        *(F.lit(n << 32) + F.shiftleft(blocks[i], 16) + blocks[j] for n, (i, j) in enumerate(combinations(range(4), 2)))
    )


def fingerprint_links(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links `(a, b)` between the members of `classes (fingerprint, id)`, whose fingerprints
    are distinct, such that those within `max_bits` bits (2 at most) are connected."""
    if not 0 <= max_bits <= 2:
        raise ValueError("two equal blocks of four are only certain for up to 2 differing bits")
    references = [xxhash.xxh64_intdigest(b"pivot %d" % n) - (1 << 63) for n in range(PIVOTS)]
    pivots = F.array(*(_distance(F.col("fingerprint"), F.lit(r)).cast("tinyint") for r in references))
    keyed = classes.withColumn("key", F.explode(_block_keys("fingerprint")))
    crowded = stored(keyed.groupBy("key").count().filter(F.col("count") > CROWDED).select("key"), "crowded-keys")
    rows = keyed.withColumn("pivots", pivots)
    if not crowded.isEmpty():
        rows = rows.join(crowded, "key", "left_anti")
    x, y = rows.alias("x"), rows.alias("y")
    apart = F.greatest(*(F.abs(F.col("x.pivots")[n] - F.col("y.pivots")[n]) for n in range(PIVOTS)))
    pairs = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.fingerprint") < F.col("y.fingerprint"))
        & (apart <= max_bits)
        & (_distance(F.col("x.fingerprint"), F.col("y.fingerprint")) <= max_bits),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    if crowded.isEmpty():
        return pairs
    return pairs.union(_links_by_neighbour(keyed.join(crowded, "key", "left_semi"), max_bits))


def _links_by_neighbour(members: DataFrame, max_bits: int) -> DataFrame:
    """Links through fingerprints that two members are each one bit from at most. With
    `max_bits` 1, one of the two must be the member itself; with 0 there are no links."""
    flips = [F.col("fingerprint").bitwiseXOR(F.lit((1 << n) - (1 << 64 if n == 63 else 0))) for n in range(64)]
    near = (
        members.select("fingerprint", "id")
        .distinct()
        .select("id", "fingerprint", F.explode(F.array("fingerprint", *flips)).alias("middle"))
        .groupBy("middle")
        .agg(F.collect_list(F.struct((F.col("fingerprint") != F.col("middle")).alias("moved"), "id")).alias("ids"))
        .filter(F.size("ids") > 1)
    )
    first = F.array_min("ids")
    links = near.select(first.alias("first"), F.explode("ids").alias("other"))
    if max_bits < 2:
        links = links.filter(F.lit(max_bits == 1) & ~F.col("first.moved"))
    return links.select(F.col("first.id").alias("a"), F.col("other.id").alias("b")).filter("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document its `fingerprint` and `component_id`, the smallest `doc_id` that can be
    reached over links of at most `max_bits` differing bits."""
    prints = staged(fingerprints(docs, shingle_words))
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).filter("id IS NOT NULL"))
    found = connected_components(fingerprint_links(classes, max_bits))
    groups = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest `doc_id`,
    and all rows of null `doc_id`."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns).union(docs.filter("doc_id IS NULL"))


def simhash_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(sf_dir, "documents")))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
