"""The four questions as they stand now: historical counts joined with the live totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.batch_reports import all_counts_query
from blotter.sources.messages import TopicNames
from blotter.streaming.jobs import stream_state_counts_query


def totals_to_date(history: DataFrame, live: DataFrame, topics: TopicNames = TopicNames()) -> DataFrame:
    """(dimension, label, n_history, n_live, n): every label of either side, 0 where one lacks it.

    `history` is what `all_counts` returns, `live` the state of the topics. Both
    sides are small next to their inputs, and one keyed sum puts them together,
    which also matches missing labels.
    """
    dimensions = {topics.flag: "domestic", topics.type: "type", topics.row: "block", topics.date: "year"}
    dimension = F.create_map(*(F.lit(x) for pair in dimensions.items() for x in pair))[F.col("topic")]
    none = F.lit(0).cast("long")
    past = history.where(F.col("dimension") != "total").select(
        "dimension", "label", F.col("n").alias("n_history"), none.alias("n_live")
    )
    now = live.select(dimension.alias("dimension"), "label", none.alias("n_history"), F.col("n").alias("n_live"))
    return (
        past.unionByName(now)
        .groupBy("dimension", "label")
        .agg(F.sum("n_history").alias("n_history"), F.sum("n_live").alias("n_live"))
        .withColumn("n", F.col("n_history") + F.col("n_live"))
    )


def totals_to_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of `incident_lines` together with the final totals of `topic_messages`."""
    return totals_to_date(all_counts_query(spark, tables_dir), stream_state_counts_query(spark, tables_dir))
