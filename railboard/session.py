"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "railboard",
                  **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    Extra settings are keyword arguments with dots written as double
    underscores, e.g. ``spark__driver__memory="8g"``.

    Times are read as UTC, adaptive execution may re-plan joins and coalesce
    small partitions at run time, streaming state lives in RocksDB (on local
    disk, checkpointed to the shared folder) rather than the JVM heap, and the
    web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    When the session names none, a local session gets a fresh temporary
    folder (for tests and single-machine runs); a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="railboard-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For a small intermediate (such as the station-by-slot grid) that a job
    reads from several branches: without it each branch would scan and
    aggregate the raw input again, since branches prune columns differently
    and their shuffles cannot be reused.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/railboard/{job}-{uuid.uuid4().hex[:12]}"
