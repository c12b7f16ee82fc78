import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.quality import label_variants
from tallyspark.operators.stats import segment_statistics
from tallyspark.plans.exports import export_wide_sheets, wide_sheet_records
from tallyspark.plans.sheets import normalize_sheets
from tallyspark.session import run_folder
from tallyspark.sources.csv_sheets import read_sheet_files, write_sheet_files
from tallyspark.sources.tables import read_billing_facts, read_sheet_records
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return read_billing_facts(spark, f"{data_root}/sf0.001")


def test_csv_sheet_files_round_trip_exactly(spark, data_root):
    records = read_sheet_records(spark, f"{data_root}/sf0.001")
    dest = run_folder(spark, "test_csv_sheets")
    write_sheet_files(records, dest)
    sheets, back = read_sheet_files(spark, f"{dest}/*/*.txt")
    origin = sheets.select("sheet_id", F.regexp_extract("file_name", r"sheet_id=([0-9]+)", 1).cast("long").alias("orig"))
    restored = back.join(origin, "sheet_id").select(F.col("orig").alias("sheet_id"), "record_no", "cells")
    assert records.exceptAll(restored).count() == 0 and restored.exceptAll(records).count() == 0


def test_csv_reader_quotes_and_blank_lines(spark, tmp_path):
    # An invented sheet file with quoted commas, doubled quotes and an empty line.
    path = tmp_path / "one.csv"
    path.write_text('a,"b,c",""\n\n"say ""hi""",,x\n', encoding="utf-8")
    _, records = read_sheet_files(spark, str(path))
    rows = sorted((r.record_no, list(r.cells)) for r in records.collect())
    assert rows == [(0, ["a", "b,c", ""]), (1, ['say "hi"', "", "x"])]


def test_wide_export_reads_back_as_the_same_cells(spark, facts):
    from tallyspark.operators.facts import current_facts

    dest = run_folder(spark, "test_wide")
    written = export_wide_sheets(spark, facts, dest)
    files = glob.glob(f"{dest}/sheets/*/*.txt")
    assert len(files) == written.select("segment").distinct().count() > 0
    sheets, records = read_sheet_files(spark, f"{dest}/sheets/*/*.txt")
    back = normalize_sheets(sheets, records)
    key = ["segment", "period", "bill_type", "subtype", "bill_date"]
    got = back.groupBy(*key).agg(F.sum("value").alias("amount"))
    _, skipped = wide_sheet_records(facts)
    cur = current_facts(facts).filter(
        "value IS NOT NULL AND NOT isnan(value) AND segment IS NOT NULL AND bill_type IS NOT NULL"
    )
    kept = cur.join(skipped.select("fact_id"), "fact_id", "left_anti").withColumn(
        "bill_date", F.to_date("bill_date").cast("timestamp_ntz")
    )
    expected = kept.groupBy(*key).agg(F.sum("value").alias("amount"))
    # Amounts travel as their shortest decimal text, so each cell reads back exactly.
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_wide_export_lists_facts_without_segment_or_type(spark):
    day = dt.datetime(2016, 1, 1)
    rows = [(1, day, "A", "P1", "Market", "DE", 1.0, day), (2, day, None, "P1", "Market", "DE", 2.0, day), (3, day, "A", "P1", None, "DE", 3.0, day)]
    columns = "fact_id long, bill_date timestamp_ntz, segment string, period string, bill_type string, subtype string, value double, loaded_at timestamp"
    _, skipped = wide_sheet_records(spark.createDataFrame(rows, columns))
    assert {r.fact_id for r in skipped.collect()} == {2, 3}


def test_labels_are_compared_case_folded(spark):
    rows = [("Straße", "P1", "Market", "DE"), ("STRASSE ", "P1", "Market", "DE"), ("Other", "P1", "Market", "DE")]
    facts = spark.createDataFrame(rows, "segment string, period string, bill_type string, subtype string")
    assert {(r.canonical, r.raw_value) for r in label_variants(facts).collect()} == {("strasse", "Straße"), ("strasse", "STRASSE ")}
