"""Session defaults and the shared scratch location for written tables."""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", app: str = "tallyspark", shuffle_partitions: int = 8, driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI.

    `driver_memory` only takes effect when this call starts the JVM; in
    local mode the driver is also the only executor.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Where the setting is absent, it is the checkpoint folder that the session
    was given; a local session without one gets a fresh temporary folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tallyspark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id: UTC time to the microsecond plus a random tail."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/tallyspark/{job}/{new_run_id()}"


def table_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which a job keeps its tables for one source; every run of the job finds it again."""
    return f"{scratch_root(spark)}/tallyspark/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df, job: str):
    """Write df once to a fresh table under the scratch root and read it back.

    Later branches of a plan then share the written rows instead of each
    recomputing them, and a lost executor re-reads the table rather than
    redoing the lineage.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
