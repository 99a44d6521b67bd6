"""Session helpers: a tuned local session and a shared scratch area.

Jobs that write intermediate or published tables need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the helpers here read it from the session and only pick a private temporary
folder when the session runs in local mode and none is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "spokes") -> SparkSession:
    """A local-mode session sized for ``cores`` threads, with AQE on and the UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, streaming state and job outputs.

    Uses the session's checkpoint directory.  When none is set and the session
    runs in local mode, a fresh temporary folder is set as the checkpoint
    directory; on a cluster an unset directory is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder shared by all "
            "executors (for example on HDFS or object storage)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokes-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder; whatever reads it restarts from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table to a new shared folder and read back.

    For tables that grow with the trips and are read several times: columns take less room than the rows
    of ``saved`` and are read much faster.
    """
    path = scratch_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root for ``name``."""
    root = checkpoint_root(spark)
    return f"{root}/spokes/{name}-{uuid.uuid4().hex[:12]}"
