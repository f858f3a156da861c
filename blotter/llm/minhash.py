"""Near-duplicate documents by MinHash, with links confirmed on whole shingle sets.

A document is the set of its distinct word shingles, ASCII letters in lower case; one
with fewer words than a shingle has its whole text as the only one. Two documents are
linked if their sets' Jaccard similarity reaches a threshold, and a group is everything
linked, in one or many steps. Equal sets are merged first, so exact copies cost one row.

1. `MINIMA` universal hashes give each set as many minima, in `BANDS` bands. Sets that
   agree on a band are candidates, unless the rest of their signatures differ by more
   than any similar pair's do. A pair of similarity 0.8 is missed with a chance of
   about 1 in 10 million, and one of 0.85 with 1 in 10 billion. Bands shared by over
   `CROWDED` sets propose no pairs; all their members are candidates of one another.
2. Candidates that hang together form a crowd. Each member is written as its difference
   from the crowd's centre: its first member, or in a large crowd what most members have. Differences of near
   copies are short, however long the texts, and decide the similarity exactly.
3. Members close enough to the member nearest to the centre are linked to it. Others
   can only be linked where differences overlap. How much they must follows from their
   sizes, so only the rarest elements of each difference need to be looked up (a prefix
   filter). Elements that still have over `CROWDED` holders make crowds of their own,
   with their own centres, each about half as large at most.

So no group, however large, is compared pair by pair, and no link is lost to its size.

A null or empty text, and one of white space only, has no shingles and is linked with
nothing. Rows that repeat a `doc_id` go by their own texts; where that id is the first of
two texts' copies, both groups become one. Rows of null `doc_id` cannot be told apart by
it: they join their copies' group but are always kept.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.storage import stored
from blotter.session import table_path

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
MINIMA = 128
BANDS = 32
CROWDED = 50
CENTRE_MEMBERS = 64
SHINGLES_AT_ONCE = 1 << 11
LINKS_A_TASK = 1_000_000
SPREAD = np.random.default_rng(42).integers(0, 1 << 64, (2, MINIMA, 1), np.uint64) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _folded(rows: np.ndarray) -> np.ndarray:
    """One hash for each column of `rows`, which depends on their order."""
    return _mixed(reduce(lambda sum, row: sum * np.uint64(0x9E3779B97F4A7C15) + row, rows))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of a UTF-8 text's distinct shingles, in ascending order."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    return np.unique(_folded([hashes[n : len(words) - size + 1 + n] for n in range(size)])) if words else hashes


def signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A set's band keys, and four bits of each of its minima, 16 to an integer."""
    multiply, add = SPREAD
    parts = [found[n : n + SHINGLES_AT_ONCE] for n in range(0, len(found), SHINGLES_AT_ONCE)]
    least = np.min([(multiply * part + add).min(axis=1) for part in parts], axis=0) >> np.uint64(32)
    bands = _folded([np.arange(BANDS, dtype=np.uint64), *least.reshape(BANDS, -1).T])
    nibbles = (least & np.uint64(15)).astype(np.uint8)
    return bands.view(np.int64), (nibbles[::2] << 4 | nibbles[1::2]).view(np.int64)


def most_differing(percent: int) -> int:
    """Minima that differ between sets of the given similarity, but for a chance of 1 in a billion."""
    share = (1 - percent / 100) * 15 / 16  # four bits of different minima agree once in 16 times
    return int(MINIMA * share + 6.5 * (MINIMA * share * (1 - share)) ** 0.5) + 1


def _differing(a: str, b: str) -> Column:
    """Number of minima that differ between two signatures."""
    found = F.lit(0)
    for n in range(MINIMA // 16):
        bits = F.col(a)[n].bitwiseXOR(F.col(b)[n])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        found = found + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return found


def set_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: `n_shingles`, `content` (equal for equal sets), `bands` and `minima`."""

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                found = shingles(text.as_py(), shingle_words)
                rows.append((len(found), xxhash.xxh128_digest(found), *(signature(found) if len(found) else (None, None))))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "content", "bands", "minima"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, content binary, bands array<long>, minima array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def candidate_crowds(sets: DataFrame, percent: int) -> DataFrame:
    """`(id, crowd)`: sets `(id, bands, minima)` that may be similar to others, by what hangs together."""
    keyed = sets.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter("n > 1")
    keyed = stored(keyed.join(stored(shared, "shared-bands"), "key"), "band-members")
    keyed = keyed.join(sets.select("id", "minima"), "id")
    few = keyed.filter(F.col("n") <= CROWDED)
    x, y = few.alias("x"), few.alias("y")
    similar = _differing("x.minima", "y.minima") <= most_differing(percent)
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")) & similar)
    crowded = keyed.filter(F.col("n") > CROWDED).select("id", "first")
    edges = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).union(crowded)
    return connected_components(edges, LINKS_A_TASK).withColumnRenamed("component", "crowd")


def _difference(a: str | Column, b: str | Column) -> Column:
    """What only one of two sets holds."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def _from_centres(members: DataFrame) -> DataFrame:
    """`members (crowd, n, first, id, minima, shingles)` with `size`, and with `shingles` replaced by
    `changes`, the difference from the crowd's centre. That is the first member in crowds of up to
    `CROWDED`, else the shingles that most of about `CENTRE_MEMBERS` members have."""
    small = members.filter(F.col("first") & (F.col("n") <= CROWDED)).select("crowd", F.col("shingles").alias("centre"))
    parts = F.ceil(F.col("n") / CENTRE_MEMBERS)
    some = members.filter((F.col("n") > CROWDED) & (F.pmod(F.xxhash64("id"), parts) == 0))
    bases = stored(some.groupBy("crowd").agg(F.count("*").alias("asked"), F.min_by("shingles", "id").alias("base")), "bases")
    # Members vote on where to depart from one of them, which takes far fewer rows than all their shingles.
    departures = (
        some.join(bases, "crowd")
        .select("crowd", "asked", F.explode(_difference("shingles", "base")).alias("shingle"))
        .groupBy("crowd", "shingle")
        .agg(F.count("*").alias("votes"), F.first("asked").alias("asked"))
        .filter("2 * votes > asked")
        .groupBy("crowd")
        .agg(F.collect_list("shingle").alias("departures"))
    )
    centre = F.coalesce(_difference("base", "departures"), "base")
    large = bases.join(departures, "crowd", "left").select("crowd", centre.alias("centre"))
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    changes = _difference("shingles", centre)
    return members.join(stored(small.union(large), "centres"), "crowd", "left").select(
        "crowd", "id", "minima", F.size("shingles").cast("long").alias("size"), changes.alias("changes")
    )


def _links_in_crowds(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links `(a, b)` within each crowd, and `(crowd, n, id)` of the crowds that are left to search.

    With differences X and Y from the centre, two sets are similar if
    (100 + percent) * |X ^ Y| <= (100 - percent) * (sum of both sets' sizes), that is, if
    distance(x) + distance(y) <= 2 * (100 + percent) * |X & Y|, where distance is
    (100 + percent) * |X| - (100 - percent) * size."""
    more, less = 100 + percent, 100 - percent
    distance = more * F.size("changes") - less * F.col("size")
    sets = stored(_from_centres(members).withColumn("distance", distance.cast("long")), "differences")

    def similar(a: str, b: str) -> Column:
        common = F.size(F.array_intersect(f"{a}changes", f"{b}changes"))
        return F.col(f"{a}distance") + F.col(f"{b}distance") <= 2 * more * common

    first = sets.groupBy("crowd").agg(F.min(F.struct("distance", "id")).alias("hub")).select("crowd", "hub.*")
    hubs = sets.join(first, ["crowd", "distance", "id"]).select("crowd", F.struct("id", "distance", "changes").alias("hub"))
    judged = sets.join(stored(hubs, "hubs"), "crowd").withColumn("near", similar("", "hub."))
    judged = judged.withColumns({"nearest": F.col("hub.distance"), "hub": F.col("hub.id")})
    judged = stored(judged.drop("minima"), "judged")
    links = judged.filter("near AND id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))

    # What is left are pairs with at least one far member, whose differences must overlap.
    far = stored(judged.filter("NOT near").groupBy("crowd").agg(F.min("distance").alias("nearest_far")), "far")
    partner = F.when(F.col("near"), F.col("nearest_far")).otherwise(F.col("nearest"))
    overlap = F.greatest(
        F.lit(1),
        F.ceil((F.col("distance") + partner) / (2 * more)),
        F.ceil((F.col("distance") - less * F.floor(100 * F.col("size") / percent)) / more),
    )
    held = judged.join(far, "crowd").select("crowd", "id", "near", overlap.alias("overlap"), F.explode("changes").alias("element"))
    shared = held.groupBy("crowd", "element").agg(F.count("*").alias("n"), F.min("near").alias("all_near"))
    shared = stored(shared.filter("n > 1 AND NOT all_near").drop("all_near"), "shared-elements")
    rarest = F.sort_array(F.collect_list(F.struct("n", "element")))
    prefixes = (
        held.join(shared, ["crowd", "element"])
        .groupBy("crowd", "id", "near", "overlap")
        .agg(rarest.alias("rarest"))
        .filter(F.size("rarest") >= F.col("overlap"))
        .withColumn("prefix", F.slice("rarest", F.lit(1), (F.size("rarest") - F.col("overlap") + 1).cast("int")))
        .select("crowd", "id", "near", F.explode("prefix.element").alias("element"))
    )
    prefixes = stored(prefixes, "prefixes")
    holders = prefixes.groupBy("crowd", "element").agg(F.count("*").alias("n"), F.min("near").alias("all_near"))
    holders = stored(holders.filter("n > 1 AND NOT all_near").drop("all_near"), "holders")
    prefixes = prefixes.join(holders, ["crowd", "element"])
    few = prefixes.filter(F.col("n") <= CROWDED)
    x, y = few.alias("x"), few.alias("y")
    here = (F.col("x.crowd") == F.col("y.crowd")) & (F.col("x.element") == F.col("y.element"))
    pairs = x.join(y, here & (F.col("x.id") < F.col("y.id")) & ~(F.col("x.near") & F.col("y.near")))
    pairs = pairs.select("x.crowd", F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    of = lambda name: sets.select("crowd", F.col("id").alias(name), F.struct("minima", "distance", "changes").alias(f"of_{name}"))
    confirmed = (
        pairs.join(of("a"), ["crowd", "a"])
        .join(of("b"), ["crowd", "b"])
        .filter((_differing("of_a.minima", "of_b.minima") <= most_differing(percent)) & similar("of_a.", "of_b."))
    )
    left = prefixes.filter(F.col("n") > CROWDED).select(F.xxhash64("crowd", "element").alias("crowd"), "n", "id")
    return links.union(confirmed.select("a", "b")), stored(left.distinct(), "crowds-left")


def similar_links(docs: DataFrame, crowds: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links `(a, b)` between documents that connect all similar ones among `crowds (id, crowd)`."""

    def run(batches):
        for batch in batches:
            sets = [shingles(text.as_py(), shingle_words) for text in batch["text"].cast(pa.binary())]
            columns = [pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))]
            columns.append(pa.array([signature(x)[1] for x in sets], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "shingles", "minima"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").alias("id"), "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    chosen = texts.join(crowds.select("id"), "id", "left_semi")  # ids alone, so that texts stay in place if they are few
    sets = chosen.mapInArrow(run, f"id {kind}, shingles array<long>, minima array<long>")
    sizes = crowds.groupBy("crowd").agg(F.count("*").alias("n"))
    places = crowds.join(sizes, "crowd").select("id", F.xxhash64("crowd").alias("crowd"), "n", (F.col("id") == F.col("crowd")).alias("first"))
    sets = members = stored(sets.join(places, "id"), "shingle-sets")
    found = []
    while not members.isEmpty():
        links, left = _links_in_crowds(members, percent)
        found.append(stored(links, "links"))
        members = sets.drop("crowd", "n").join(left, "id")
    return reduce(DataFrame.union, found) if found else docs.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document: `n_shingles`, `component_id` (the smallest `doc_id` that can be reached over
    links of at least `percent` similarity), and `kept`, true for the group's first document."""
    if not 80 <= percent <= 100:
        raise ValueError("the bands find pairs of 80 percent similarity or more")
    prints = stored(set_signatures(docs, shingle_words), "set-signatures")
    first = F.min(F.struct(F.col("doc_id").alias("id"), "bands", "minima")).alias("first")
    classes = prints.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content").agg(first).select("content", "first.*")
    classes = stored(classes, "distinct-sets")
    crowds = stored(candidate_crowds(classes, percent), "crowds")
    groups = connected_components(similar_links(docs, crowds, shingle_words, percent), LINKS_A_TASK)
    groups = classes.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return prints.join(stored(groups, "groups"), "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def similar_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_groups(spark.read.parquet(table_path(sf_dir, "documents")))
