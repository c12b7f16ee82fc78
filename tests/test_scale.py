"""Behaviour that must not change when inputs are split into many pieces."""

import random

import pytest
from pyspark.sql import functions as F
from tallyspark.operators import quality, stats, sums
from tallyspark.session import run_folder
from tallyspark.sources.csv_sheets import read_sheet_files, write_sheet_files


def test_csv_record_numbers_survive_many_splits(spark):
    # Invented sheets of different widths, long enough to span many splits.
    rng = random.Random(1)
    rows = []
    for sid, width in ((1, 3), (2, 40), (3, 7)):
        for no in range(400):
            n = rng.randint(1, width)
            rows.append((sid, no, [f"r{no}c{j}" + ("," if j == 1 else "") for j in range(n)]))
    records = spark.createDataFrame(rows, "sheet_id long, record_no int, cells array<string>")
    dest = run_folder(spark, "test_splits")
    write_sheet_files(records, dest)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(f"{dest}/*/*.txt").rdd.getNumPartitions() > 3
        sheets_df, back = read_sheet_files(spark, f"{dest}/*/*.txt")
        origin = sheets_df.select("sheet_id", F.regexp_extract("file_name", r"sheet_id=([0-9]+)", 1).cast("long").alias("o"))
        restored = back.join(origin, "sheet_id").select(F.col("o").alias("sheet_id"), "record_no", "cells")
        assert restored.exceptAll(records).count() == 0 and records.exceptAll(restored).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def test_restated_facts_need_no_hash_table_of_all_facts(spark, data_root):
    plan = quality.restated_facts_job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_results_do_not_depend_on_partitioning(spark, data_root):
    facts = spark.read.parquet(f"{data_root}/sf0.001/billing_facts.parquet")
    one = stats.segment_statistics(facts.coalesce(1)).collect()
    many = stats.segment_statistics(facts.repartition(13)).collect()
    assert [r.Segment for r in one] == [r.Segment for r in many]
    for a, b in zip(one, many):
        for c in stats.STAT_COLUMNS:
            assert (a[c] is None and b[c] is None) or a[c] == pytest.approx(b[c], rel=1e-9, abs=1e-9)
