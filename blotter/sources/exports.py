"""Sources of incident export lines.

An export arrives either as a table of `(line_no, line)` rows or as plain CSV
text files. Both give the same two columns, so every report reads either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)


def read_export_table(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """An export stored as a Parquet table of `(line_no, line)`; only those columns.

    The table is read as it is split. For an export of few very large row groups,
    `min_partitions` spreads the lines over that many tasks before they are
    parsed, which sends all of them over the network once.
    """
    lines = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path)
    return lines.repartition(min_partitions, "line_no") if min_partitions else lines


def stream_export_table(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet files of `(line_no, line)` at `path` as a stream; new files are new lines."""
    return spark.readStream.schema(EXPORT_LINES_SCHEMA).parquet(path)


def stream_export_text(spark: SparkSession, folder: str) -> DataFrame:
    """The `line`s of CSV text files as they arrive in `folder`. A file must be complete when
    it appears there (write it elsewhere and move it)."""
    return spark.readStream.text(folder).select(F.col("value").alias("line"))


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """An export as CSV text files, one row per physical line.

    `line_no` is unique and grows within each file, but is not a dense count:
    the position of a line in a split file is not known without reading the
    splits before it.
    """
    text = spark.read.text(path, wholetext=False)
    return text.select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
