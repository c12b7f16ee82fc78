"""Histories merged from batches, billings by region and estimates of blank amounts; small facts are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.operators.facts import facts_as_of
from tallyspark.operators.history import fact_history, write_fact_history
from tallyspark.operators.regions import assigned_billings, region_billings, unassigned_labels
from tallyspark.operators.sums import billings_by_country
from tallyspark.plans.missing_amounts import missing_amount_estimates
from tallyspark.plans.sheets import unpivot_cells
from tallyspark.session import run_folder
from tallyspark.sources.tables import FACT_SCHEMA, RECORD_SCHEMA, SHEET_SCHEMA

UTC = dt.timezone.utc


def load(month):
    return dt.datetime(2017, month, 15, tzinfo=UTC)


def fact(fact_id, value, month=1, label="DE", date=dt.datetime(2017, 3, 1)):
    return (fact_id, date, "Retail", "P1", "Market", label, value, load(month))


def test_late_batches_give_the_same_history(spark):
    rows = [fact(1, 5.0, 1), fact(1, 5.0, 3), fact(1, 7.0, 2), fact(2, float("nan"), 1), fact(2, float("nan"), 2), fact(2, None, 3)]
    batches = [spark.createDataFrame([row], FACT_SCHEMA) for row in rows]
    folder = run_folder(spark, "history-test")
    for batch in (*batches, batches[0]):
        merged = write_fact_history(spark, batch, folder)
    spans = [(r.fact_id, str(r.value), r.valid_from, r.valid_to) for r in merged.orderBy("fact_id", "valid_from").collect()]
    at = {m: load(m).replace(tzinfo=None) for m in (1, 2, 3)}
    assert [(i, v) for i, v, *_ in spans] == [(1, "5.0"), (1, "7.0"), (1, "5.0"), (2, "nan"), (2, "None")]
    assert [(a, b) for *_, a, b in spans] == [(at[1], at[2]), (at[2], at[3]), (at[3], None), (at[1], at[3]), (at[3], None)]


def test_history_shuffles_the_feed_once(spark):
    plan = fact_history(spark.createDataFrame([fact(1, 5.0)], FACT_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_history_gives_the_report_of_any_earlier_time(spark, data_root):
    facts = spark.read.parquet(f"{data_root}/sf0.001/billing_facts.parquet")
    then = F.lit("2016-07-01 00:00:00").cast("timestamp")
    spans = fact_history(facts).filter((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    expected = {r.Countries: round(r.Billings, 2) for r in billings_by_country(facts_as_of(facts, "2016-07-01")).collect()}
    assert expected and {r.Countries: round(r.Billings, 2) for r in billings_by_country(spans).collect()} == expected


def test_assignments_apply_from_their_date_and_corrections_win(spark):
    day = dt.datetime(2017, 3, 1)
    rows = [fact(1, 1.0), fact(2, 2.0, date=dt.datetime(2017, 1, 1)), fact(3, 4.0, label="de"), fact(4, 8.0, label=None), fact(5, 16.0, date=None)]
    assignments = [(1, "DE", "DE", "West", day, load(1)), (2, "DE", None, "Central", day, load(2)), (3, None, "X", "X", day, load(1)), (4, "DE", "X", "X", None, load(1))]
    schema = "assignment_id long, label string, country string, region string, valid_from timestamp_ntz, recorded_at timestamp"
    assigned = assigned_billings(spark.createDataFrame([*rows, rows[0]], FACT_SCHEMA), spark.createDataFrame(assignments, schema))
    found = {(r.assigned, r.region, r.country, r.month and r.month.month): (r.facts, r.Billings) for r in region_billings(assigned).collect()}
    assert found == {
        (True, "Central", None, 3): (1, 1.0),
        (False, None, None, 1): (1, 2.0),
        (False, None, None, 3): (2, 12.0),
        (False, None, None, None): (1, 16.0),
    }
    assert {r.label: r.Billings for r in unassigned_labels(assigned).collect()} == {"DE": 18.0, "de": 4.0, None: 8.0}


def test_estimates_beat_the_mean_of_their_file(spark, data_root):
    sheets, records = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("sheets", "sheet_records"))
    estimates = missing_amount_estimates(sheets, records).cache()
    key = ["sheet_id", "record_no", "col_idx"]
    assert estimates.count() == estimates.select(key).distinct().count()
    assert estimates.filter("estimate is null or isnan(estimate) or abs(estimate) = double('inf')").isEmpty()
    cells = unpivot_cells(records.join(estimates, "sheet_id", "left_semi")).withColumn("amount", F.col("cell").try_cast("double"))
    assert estimates.filter("not held_out").count() == cells.filter("cell is null").count()
    held_out = (F.col("record_no") + F.col("col_idx")) % 10 == 0
    means = cells.filter(~held_out).groupBy("sheet_id").agg(F.avg("amount").alias("mean"))
    errors = cells.join(estimates.filter("held_out"), key).join(means, "sheet_id")
    errors = errors.agg(F.avg(F.abs(F.col("estimate") - F.col("amount"))).alias("model"), F.avg(F.abs(F.col("mean") - F.col("amount"))).alias("mean")).first()
    assert errors.model < 0.8 * errors.mean, errors


def test_no_sheets_need_no_estimates(spark):
    assert missing_amount_estimates(spark.createDataFrame([], SHEET_SCHEMA), spark.createDataFrame([], RECORD_SCHEMA)).isEmpty()
