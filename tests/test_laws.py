"""Relations that must hold between the results of different jobs."""

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import is_country_label
from tallyspark.operators.facts import current_facts, facts_as_of, has_value, upsert_facts
from tallyspark.operators.sums import billings_by_country, billings_by_country_period
from tallyspark.sources.tables import read_billing_facts


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return read_billing_facts(spark, f"{data_root}/odd").cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_periods_plus_null_period_give_country_totals(facts):
    by_period = billings_by_country_period(facts).groupBy("Countries").agg(F.sum("Billings").alias("b"))
    null_period = (
        facts.filter(has_value() & is_country_label(F.col("subtype")) & F.col("period").isNull())
        .groupBy(F.col("subtype").alias("Countries"))
        .agg(F.sum("value").alias("n"))
    )
    parts = by_period.join(null_period, "Countries", "full_outer").select(
        "Countries", (F.coalesce("b", F.lit(0.0)) + F.coalesce("n", F.lit(0.0))).alias("t")
    )
    got, expected = as_dict(parts, "Countries", "t"), as_dict(billings_by_country(facts), "Countries", "Billings")
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-9, abs=1e-6) for k, v in expected.items())


def test_as_of_after_last_load_equals_current(facts):
    late = facts.agg(F.max("loaded_at")).first()[0]
    got = as_dict(billings_by_country(facts_as_of(facts, late.replace(tzinfo=None))), "Countries", "Billings")
    expected = as_dict(billings_by_country(current_facts(facts)), "Countries", "Billings")
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-12) for k, v in expected.items())


def test_country_label_survives_lowercase_suffix(spark):
    labels = ["DE", "Non-EU", "DE FR", " NL", "EU"]
    df = spark.createDataFrame([(x + " abc",) for x in labels], "x string")
    assert df.filter(is_country_label(F.col("x"))).count() == len(labels)


def test_upsert_batches_in_any_order(facts):
    a, b, c = facts.randomSplit([0.4, 0.3, 0.3], seed=2)
    empty = facts.limit(0)
    forward = upsert_facts(upsert_facts(upsert_facts(empty, a), b), c)
    backward = upsert_facts(upsert_facts(upsert_facts(empty, c), b), a)
    twice = upsert_facts(forward, b)
    expected = current_facts(facts)
    for got in (forward, backward, twice):
        assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_as_of_accepts_aware_times(facts):
    import datetime as dt

    aware = dt.datetime(2017, 1, 1, 1, 0, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    a = facts_as_of(facts, aware).count()
    b = facts_as_of(facts, "2017-01-01 00:00:00").count()
    assert a == b
