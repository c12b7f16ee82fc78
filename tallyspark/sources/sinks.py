"""Versioned table sink.

A write never replaces files in place: every write lands in a fresh
`version=<run id>` folder below the table path, and Spark's commit protocol
writes `_SUCCESS` only after all tasks committed.  Readers take the greatest
committed version, so a rerun replaces what readers see, a failed run leaves
no partial output visible, and nothing that another run wrote is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.session import new_run_id

VERSION_PREFIX = "version="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    version: str | None = None,
) -> str:
    """Write df as a new committed version of the table at `path`.

    Returns the version folder.  CSV output carries a header row.
    """
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{version or new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Keep label texts exactly: Spark's CSV writer trims cells by default.
        (
            writer.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(target)
        )
    elif fmt == "parquet":
        writer.parquet(target)
    else:
        raise ValueError(f"unsupported table format {fmt!r}")
    return target


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    jvm, fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return [f"{path.rstrip('/')}/{n}" for n in sorted(found)]


def latest_version(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def read_table(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """Read the latest committed version of the table at `path`."""
    target = latest_version(spark, path)
    if target is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(target)
    return reader.parquet(target)
