"""Session settings and the shared folder jobs write to.

Jobs that write results, snapshots or stream checkpoints put them under the
folder the cluster names in `spark.checkpoint.dir`, which every executor can
reach and which outlives a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and partition counts from measured sizes, and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# For long-running streams with many keys, keep state in RocksDB instead of
# the executor heap.
STREAMING_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "blotter", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: `spark.checkpoint.dir`, or the
    checkpoint folder set on the SparkContext."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` inside the shared folder."""
    return f"{shared_folder(spark)}/blotter-runs/{job}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table `name` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
