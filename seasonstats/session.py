"""Session settings and the shared work folder.

Jobs that write tables, checkpoint lineage or keep streaming checkpoints put
their output below the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage (HDFS, S3, ...) so that any executor can
read what another one wrote and a lost executor never takes data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins and shuffle sizes from
# runtime statistics, which covers skewed keys and small join sides; the UTC
# session zone keeps calendar days of timestamps stable across clusters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (the revision ids seen by the exact dedupe, windows of
    # the hourly counts) lives in RocksDB on local disk, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "seasonstats", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied.

    ``master`` is left to ``spark-submit`` unless given, so the same code runs
    on a cluster and in local mode.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster"
                )
            root = tempfile.mkdtemp(prefix="seasonstats-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one written table of job ``name``."""
    return f"{checkpoint_root(spark)}/seasonstats/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    Cuts the lineage like ``DataFrame.checkpoint()`` does, in one columnar
    Parquet write instead of a job that computes the rows and a second one
    that serializes them. A lost executor then recomputes from this table,
    not from the start of an iterative job.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
