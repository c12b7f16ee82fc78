import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyspark.session import run_folder
from tallyspark.sources.sinks import committed_versions
from tallyspark.sources.tables import FACT_COLUMNS, read_billing_facts


def stage(df, folder, chunks, first, last):
    """Write facts as `chunks` files of consecutive loaded_at ranges."""
    bounds = df.select(F.unix_micros("loaded_at").cast("double").alias("t")).approxQuantile(
        "t", [i / chunks for i in range(1, chunks)], 0.0
    )
    chunk = F.lit(0)
    for b in bounds:
        chunk = chunk + F.when(F.unix_micros("loaded_at").cast("double") > b, 1).otherwise(0)
    tagged = df.withColumn("_c", chunk)
    for i in range(first, last):
        tagged.filter(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(f"{folder}/chunk-{i:04d}")


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_billing_facts(spark, f"{data_root}/sf0.001").cache()


def _facts(rows):
    base = dict(fact_id=1, bill_date=None, segment="S", period="P1", bill_type="Market", subtype="DE", value=1.0, loaded_at=None)
    return [tuple({**base, **r}[c] for c in FACT_COLUMNS) for r in rows]


def test_sheet_ingest_snapshots_keep_the_master(spark, data_root):
    from tallyspark.plans.revisions import sheet_current_facts
    from tallyspark.sources.tables import read_sheet_records, read_sheets
    from tallyspark.streaming import sheets as ss

    d = f"{data_root}/sf0.01"
    sheets_df, records = read_sheets(spark, d), read_sheet_records(spark, d)
    rows = records.join(sheets_df, "sheet_id").select(*ss.DELIVERY_SCHEMA.fieldNames())
    ids = [r.sheet_id for r in sheets_df.orderBy("arrived_at").select("sheet_id").collect()]
    out = run_folder(spark, "test_ingest_snapshots")
    step = ss.sheet_ingest_writer(spark, out, compact_every=2)
    chunks = [ids[i : i + 4] for i in range(0, len(ids), 4)]
    for i, chunk in enumerate(chunks):
        step(rows.filter(F.col("sheet_id").isin(chunk)), i)
    step(rows.filter(F.col("sheet_id").isin(chunks[1])), 1)
    assert committed_versions(spark, f"{out}/snapshot")
    got = ss.master_facts(spark, out)
    expected = sheet_current_facts(sheets_df, records)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    from tallyspark.plans.sheets import sheet_validation

    listed = ss.rejected_deliveries(spark, out)
    problems = sheet_validation(sheets_df, records)
    assert listed.exceptAll(problems).count() == 0 and problems.exceptAll(listed).count() == 0
