"""Streaming ingestion of delivered sheet files, in arrival order.

The stream carries one row per sheet record together with its file's
metadata (sheet_id, sheet_name, revision, file_name, exported_at,
arrived_at); a file's records always arrive in the same micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.plans.revisions import CURRENT_FACT_COLUMNS, file_preference
from tallyspark.plans.sheets import normalize, rejected_files, sheet_validation
from tallyspark.sources.sinks import committed_versions, write_table
from tallyspark.sources.tables import RECORD_SCHEMA, SHEET_SCHEMA
from tallyspark.streaming.common import append_tagged, path_exists, read_file_stream, start_available_now

DELIVERY_SCHEMA = T.StructType(SHEET_SCHEMA.fields + [f for f in RECORD_SCHEMA.fields if f.name != "sheet_id"])
SHEET_COLUMNS = [f.name for f in SHEET_SCHEMA.fields]
FILE_COLUMNS = ["sheet_name", "sheet_id", "revision", "exported_at"]


def read_delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Delivered sheet records with file metadata, oldest staged file first; None reads all that have arrived as one batch."""
    return read_file_stream(spark, DELIVERY_SCHEMA, source_dir, max_files_per_trigger)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    sheets = batch.select(*SHEET_COLUMNS).dropDuplicates(["sheet_id"])
    records = batch.select("sheet_id", "record_no", "cells")
    return sheets, records


def _winners(files: DataFrame) -> DataFrame:
    return files.groupBy("sheet_name").agg(F.max_by(F.col("sheet_id"), file_preference()).alias("sheet_id"))


COMPACT_EVERY = 10


def start_sheet_ingest(stream: DataFrame, output: str, checkpoint: str, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Validate, quarantine and merge each batch of files into the master.

    Per batch: rejected files and their problems are appended to
    `rejected` and `problems`; valid files are appended to `files`; only
    valid files that can still be current for their name (not beaten by a
    file already ingested) are normalized and appended to `facts`, a log
    partitioned by batch id.  Every `compact_every` batches the master is
    written as a snapshot, so a read covers one snapshot plus at most
    `compact_every` batches of log.  `master_facts` keeps, per sheet_name,
    the facts of the preferred file.
    """
    return start_available_now(stream, checkpoint, sheet_ingest_writer(stream.sparkSession, output, compact_every))


def sheet_ingest_writer(spark: SparkSession, output: str, compact_every: int = COMPACT_EVERY):
    """The per-batch step of `start_sheet_ingest`, as (batch, batch_id) -> None."""
    files_log, facts_log, snapshots = f"{output}/files", f"{output}/facts", f"{output}/snapshot"

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        try:
            sheets, records = _split(batch)
            problems = sheet_validation(sheets, records).cache()
            rejected = rejected_files(problems)
            append_tagged(problems, batch_id, f"{output}/problems")
            append_tagged(rejected, batch_id, f"{output}/rejected")
            valid = sheets.join(rejected.select("sheet_id"), "sheet_id", "left_anti").select(*FILE_COLUMNS)
            candidates = valid
            if path_exists(spark, files_log):
                known = spark.read.parquet(files_log).select(*FILE_COLUMNS)
                best = _winners(known.unionByName(valid))
                candidates = valid.join(best.select("sheet_id"), "sheet_id", "left_semi")
            facts = (
                normalize(records.join(candidates.select("sheet_id"), "sheet_id", "left_semi"), None)
                .join(candidates.select("sheet_id", "sheet_name", "revision"), "sheet_id")
                .select(*CURRENT_FACT_COLUMNS)
            )
            facts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
                "batch_id"
            ).parquet(facts_log)
            append_tagged(valid, batch_id, files_log)
            problems.unpersist()
        finally:
            batch.unpersist()
        if (batch_id + 1) % compact_every == 0:
            version = f"{batch_id:012d}"
            if not any(v.endswith(f"={version}") for v in committed_versions(spark, snapshots)):
                write_table(master_facts(spark, output, upto=batch_id), snapshots, version=version)

    return step


def master_facts(spark: SparkSession, output: str, upto: int | None = None) -> DataFrame:
    """The master table: facts of the current file of every report name,
    from the latest snapshot and the log batches after it (up to batch
    `upto` when given).  A file that lost at a snapshot cannot win later,
    so the snapshot plus newer candidates hold every current file."""
    files = spark.read.parquet(f"{output}/files")
    facts = spark.read.parquet(f"{output}/facts")
    if upto is not None:
        files, facts = files.filter(F.col("batch_id") <= upto), facts.filter(F.col("batch_id") <= upto)
    snaps = [(int(v.rsplit("=", 1)[1]), v) for v in committed_versions(spark, f"{output}/snapshot")]
    snaps = [x for x in snaps if upto is None or x[0] <= upto]
    facts = facts.drop("batch_id") if not snaps else (
        facts.filter(F.col("batch_id") > snaps[-1][0]).drop("batch_id").unionByName(
            spark.read.parquet(snaps[-1][1]).select(*CURRENT_FACT_COLUMNS)
        )
    )
    files = files.select(*FILE_COLUMNS)
    return (
        facts.join(_winners(files).select("sheet_id"), "sheet_id", "left_semi")
        .select(*CURRENT_FACT_COLUMNS)
        # A replayed batch appends exact copies of its rows.
        .distinct()
    )


def rejected_deliveries(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/problems").drop("batch_id").distinct()


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def start_sheet_arrivals(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Per UTC arrival day: files, rejected files and facts of valid files."""

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        try:
            sheets, records = _split(batch)
            rejected = rejected_files(sheet_validation(sheets, records)).select("sheet_id", F.lit(1).alias("bad"))
            facts = normalize(records, rejected).groupBy("sheet_id").agg(F.count(F.lit(1)).alias("facts"))
            per_file = (
                sheets.select("sheet_id", utc_day(F.col("arrived_at")).alias("arrival_day"))
                .join(rejected, "sheet_id", "left")
                .join(facts, "sheet_id", "left")
            )
            daily = per_file.groupBy("arrival_day").agg(
                F.count(F.lit(1)).alias("files"),
                F.count("bad").alias("rejected"),
                F.coalesce(F.sum("facts"), F.lit(0)).cast("long").alias("facts"),
            )
            append_tagged(daily, batch_id, output)
        finally:
            batch.unpersist()

    return start_available_now(stream, checkpoint, step)


def arrivals_per_day(spark: SparkSession, output: str) -> DataFrame:
    partials = spark.read.parquet(output).distinct()
    return partials.groupBy("arrival_day").agg(
        F.sum("files").alias("files"), F.sum("rejected").alias("rejected"), F.sum("facts").alias("facts")
    )
