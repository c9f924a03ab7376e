"""Session and working-folder helpers shared by every job.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach.  They take it from ``spark.checkpoint.dir``, the setting a
cluster uses for its shared checkpoint storage.  Only a local session
without that setting gets a fresh private folder, so tests and single-host
runs need no configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "logweave", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way every job here expects it.

    Times are read and written in UTC, adaptive execution re-plans joins
    and coalesces small shuffle partitions, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings results depend on: UTC wall clock for all times.

    Parsing wall-clock text, truncating to hours, taking the day of an
    epoch time and formatting report times all follow the session time
    zone, and every job here defines them in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An object that repeats a key is still an object; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and stream state.

    This is the session's checkpoint folder, which a cluster names with
    ``spark.checkpoint.dir``.  A local session without the setting gets a
    private temporary folder; a cluster session without it is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get(CHECKPOINT_KEY, None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-"))
        else:
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder before running jobs on a cluster")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used by iterative jobs so a long chain of steps is not recomputed
    after a lost executor and plans stay small.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder as a table and read from there.

    Unlike a checkpoint, the result does not inherit what the optimizer had
    derived about ``df``; over many steps that grows beyond measure.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
