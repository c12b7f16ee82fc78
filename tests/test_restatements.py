"""Laws of the ledger, of double bookings and of merged labels, on small made-up facts; jobs whose input changes."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import canonical_label, is_decimal_text, parse_date_label
from tallyspark.operators.facts import current_facts, current_facts_job
from tallyspark.operators.label_merge import merge_labels
from tallyspark.operators.restatements import CONTENT, country_billings_rollforward, double_booked_facts
from tallyspark.operators.sums import billings_by_country
from tallyspark.plans.date_repair import repair_dates
from tallyspark.plans.revisions import sheet_current_facts_job
from tallyspark.plans.sheets import forward_fill_type
from tallyspark.session import run_folder
from tallyspark.sources.tables import FACT_SCHEMA

DAY = dt.datetime(2017, 3, 1)
UTC = dt.timezone.utc


def fact(fact_id, value, month=1, label="DE", segment="Retail"):
    return (fact_id, DAY, segment, "P1", "Market", label, value, dt.datetime(2017, month, 15, tzinfo=UTC))


def test_ledger_takes_back_what_a_restatement_replaces(spark):
    rows = [fact(1, 10.0), fact(1, 4.0, 2), fact(1, 4.0, 2), fact(2, 5.0), fact(2, 5.0, 3, "FR"), fact(3, math.nan), fact(3, 2.0, 4), fact(4, 7.0), fact(4, None, 4)]
    found = {(r.Countries, r.load_month.month): tuple(r)[2:] for r in country_billings_rollforward(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert found == {
        ("DE", 1): (0.0, 22.0, 0.0, 22.0),
        ("DE", 2): (22.0, 0.0, -6.0, 16.0),
        ("DE", 3): (16.0, 0.0, -5.0, 11.0),
        ("FR", 3): (0.0, 0.0, 5.0, 5.0),
        ("DE", 4): (11.0, 0.0, -5.0, 6.0),
    }


def test_last_closing_total_is_the_current_total(spark, data_root):
    facts = spark.read.parquet(f"{data_root}/sf0.001/billing_facts.parquet")
    ledger = country_billings_rollforward(facts).groupBy("Countries").agg(F.max_by("closing", "load_month").alias("closing"))
    closing = {r.Countries: r.closing for r in ledger.collect()}
    current = {r.Countries: r.Billings for r in billings_by_country(current_facts(facts)).collect()}
    assert set(current) <= set(closing)
    assert all(closing[k] == pytest.approx(current.get(k, 0.0), abs=1e-4) for k in closing)


def test_no_facts_match_after_double_bookings_are_left_out(spark):
    rows = [fact(1, 0.0), fact(2, -0.0), fact(3, 5.0, 2), fact(4, 5.0, 1), fact(5, 5.0, 1), fact(6, None), fact(7, None), fact(8, math.nan), fact(9, math.nan)]
    rows += [fact(10, 5.0, segment=None), fact(11, 5.0, segment=None), fact(12, 9.0), fact(12, 5.0, 5), fact(13, 9.0)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    found = double_booked_facts(facts)
    assert sorted((r.fact_id, r.original_fact_id) for r in found.collect()) == [(2, 1), (3, 4), (5, 4), (12, 4)]
    left = facts.join(found.select("fact_id"), "fact_id", "left_anti")
    assert double_booked_facts(left).count() == 0 and "value" in CONTENT


def test_merging_labels_again_changes_nothing(spark, data_root):
    rows = [fact(i, 1.0, segment=s) for i, s in enumerate(["Retail", "Retail", "retail ", None, "SMB", "smb", "Straße", "STRASSE"])]
    once = merge_labels(spark.createDataFrame([*rows, rows[0]], FACT_SCHEMA))
    assert sorted(str(r.segment) for r in once.collect()) == ["None", *["Retail"] * 4, "SMB", "SMB", "STRASSE", "STRASSE"]
    merged = merge_labels(spark.read.parquet(f"{data_root}/sf0.001/billing_facts.parquet"))
    again = merge_labels(merged)
    assert merged.exceptAll(again).count() == again.exceptAll(merged).count() == 0


def test_case_is_folded_as_unicode_says(spark):
    labels = ["Straße", "STRASSE", "ẞ", "ΟΔΟΣ", "οδός", "İzmir", "Kırık", "ﬁn", "    Élan\t", "K", "ŉ", "ſ", ""]
    found = spark.createDataFrame([(x,) for x in labels], "x string").select("x", canonical_label(F.col("x")).alias("y")).collect()
    assert [r.y for r in found] == [x.strip().casefold() for x in labels]


def test_a_line_break_makes_numbers_and_dates_invalid(spark):
    texts = ["12", "12\n", "2017-01-01", "2017-01-01\n", "1/2/2017\n", "01-Feb-17\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_decimal_text(F.col("t")), parse_date_label(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, False), (False, True), (False, False), (False, False), (False, False)]


def made_sheet(sheet_id, dates, amounts=("1",), types=("Countries",)):
    head = [["x"], [], [], [], ["", "", "Retail - P1"], ["", "", *types], ["", "", "DE"]]
    return [(sheet_id, no, cells) for no, cells in enumerate([*head, *([d, "", *amounts] for d in dates)])]


RECORDS = "sheet_id long, record_no int, cells array<string>"


def test_types_end_with_the_header(spark):
    records = spark.createDataFrame(made_sheet(1, ["2017-01-01"], amounts=("1", "2")), RECORDS)
    assert [tuple(r) for r in forward_fill_type(records).collect()] == [(1, 7, 2, "Countries")]


def test_dates_are_repaired_in_day_first_files_only(spark):
    records = [
        *made_sheet(1, ["1/2/2017", "1/3/2017", "1/13/2017", "1/1/2017", "13/4/2017"]),
        *made_sheet(2, ["2/1/2017", "3/1/2017", "1/4/2017"]),
        *made_sheet(3, ["1/2/2017", "2/1/2017", "2017-05-01"]),
    ]
    found = repair_dates(spark.createDataFrame(records, RECORDS)).collect()
    assert sorted((r.sheet_id, r.date_text, r.read_date, r.repaired_date) for r in found) == [
        (1, "1/2/2017", dt.datetime(2017, 1, 2), dt.datetime(2017, 2, 1)),
        (1, "1/3/2017", dt.datetime(2017, 1, 3), dt.datetime(2017, 3, 1)),
    ]


def test_jobs_return_what_the_tables_hold_now(spark):
    folder = run_folder(spark, "test_changing_input")
    for ids in ([1, 2], [2]):
        spark.createDataFrame([fact(i, 1.0) for i in ids], FACT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/billing_facts.parquet")
        sheets = [(i, f"report {i}", 1, f"{i}.csv", DAY, DAY) for i in ids]
        columns = "sheet_id long, sheet_name string, revision int, file_name string, exported_at timestamp, arrived_at timestamp"
        spark.createDataFrame(sheets, columns).write.mode("overwrite").parquet(f"{folder}/sheets.parquet")
        records = [r for i in ids for r in made_sheet(i, ["2017-01-01"])]
        spark.createDataFrame(records, RECORDS).write.mode("overwrite").parquet(f"{folder}/sheet_records.parquet")
        assert sorted(r.fact_id for r in current_facts_job(spark, folder).collect()) == ids
        assert sorted(r.sheet_id for r in sheet_current_facts_job(spark, folder).collect()) == ids
