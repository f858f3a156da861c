"""From raw documents to token ids: the training-data pipeline.

Every stage reads what the one before it kept, as Parquet, and all but the last
return the columns of `documents` (the first adds `text_lang` and the mix `mix_position`, and
the last stage keeps both):

1. documents without a letter go, the language of each text is identified as `text_lang`,
   and missing languages are filled in;
2. of near copies, the document with the smallest id stays;
3. passages of 50 words and more that an earlier document holds are cut out;
4. sources are mixed to their target weights, each language of a source as a source of its
   own: documents of small sources and of rare languages appear more than once, and `mix_position` is the order in which the mix is to be read;
5. texts become token ids, checked by decoding them again. Read them by `mix_position`.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, language_id, simhash, source_mixing, substring_dedup
from blotter.llm.storage import stored
from blotter.session import build_session, table_path


def determine_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.with_known_language(docs, language_id.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.first_of_each_group(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    kept = substring_dedup.without_repeats(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # A block's documents share a position; the hash spreads them evenly over the files.
    columns = [c for c in docs.columns if c != "mix_position"]
    if "text_lang" in columns:
        docs = docs.withColumns({"own_source": F.col("source"), "source": F.struct("source", "text_lang")})
    mixed = source_mixing.mix_sources(docs).orderBy("mix_position", F.xxhash64("doc_id"))
    if "text_lang" in columns:
        mixed = mixed.withColumn("source", F.col("own_source"))
    return mixed.select(*columns, "mix_position")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    codec = bpe.BpeCodec.from_file(bpe.default_vocabulary())
    carry = tuple(c for c in ("text_lang", "mix_position") if c in docs.columns)
    return bpe.round_trip_digests(docs, codec, keep_ids=True, carry=carry)


STAGES = [
    ("language", determine_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
