"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _dealt(rows: DataFrame, tasks: int | None) -> DataFrame:
    return rows.coalesce(tasks) if tasks else rows


def _with_least(edges: DataFrame, tasks: int | None) -> DataFrame:
    """Every edge with the least neighbour of its end `a`. The aggregate is stored, so that
    Spark can split the join where one end has very many neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(stored(_dealt(least, tasks), "least-neighbours"), "a")


def connected_components(edges: DataFrame, links_a_task: int | None = None) -> DataFrame:
    """`(id, component)` for every id in the links `(a, b)`; the component is its least id.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least one, then its smaller neighbours. The links never
    grow in number and become one star per component after a few steps, also
    where documents form long chains. Each step is stored in the shared folder.
    With `links_a_task`, few links make few files, but a task needs more memory.
    """
    edges, before = stored(_tidy(edges), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before, tasks = state, links_a_task and state[0] // links_a_task + 1
        both = edges.union(edges.select("b", "a"))
        larger = _with_least(both, tasks).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        smaller = _dealt(_tidy(larger.union(edges.groupBy("a").agg(F.min("b").alias("b")))), tasks)
        smaller = _with_least(smaller, tasks)
        edges = _tidy(smaller.select("a", F.col("least").alias("b")).union(smaller.select("b", "least")))
        edges = stored(_dealt(edges, tasks), "links")
