"""Data-quality views of the fact feed.

These jobs report problems; none of them changes the facts.  All but one are
grouped aggregations or row filters, so they keep Spark's partial
aggregation and never gather a hot key in one task.  Restated facts are found
by sorting, which gathers the loads of one fact; a sort can spill them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import canonical_label, is_country_label, month_start, next_month_start_utc
from tallyspark.operators.facts import has_value
from tallyspark.sources.tables import FACT_COLUMNS, read_billing_facts

# Problems that keep a fact out of the reports, in the order they are tested.
QUARANTINE_REASONS = (
    ("value_null", "value IS NULL"),
    ("value_nan", "isnan(value)"),
    ("value_infinite", "value IN (double('inf'), double('-inf'))"),
    ("segment_null", "segment IS NULL"),
    ("period_null", "period IS NULL"),
    ("type_null", "bill_type IS NULL"),
    ("subtype_null", "subtype IS NULL"),
    ("date_null", "bill_date IS NULL"),
)
DEFAULT_MAX_DELAY_DAYS = 60
HEAVY_SHARE = 0.01
SERIES_RSD = 0.01
LABEL_COLUMNS = ("segment", "bill_type", "subtype")


def quarantine_reason() -> F.Column:
    """The first problem of a fact row, or null for a usable row."""
    expr = None
    for reason, cond in QUARANTINE_REASONS:
        expr = F.when(F.expr(cond), F.lit(reason)) if expr is None else expr.when(F.expr(cond), F.lit(reason))
    return expr


def split_quarantine(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, problem rows with `reason`), each row as often as delivered."""
    tagged = facts.withColumn("reason", quarantine_reason())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def duplicate_fact_rows(facts: DataFrame) -> DataFrame:
    """(fact_id, loaded_at, copies) for rows delivered more than once.

    Rows equal in fact_id and loaded_at are equal in every column, so the
    pair identifies a row."""
    return (
        facts.groupBy("fact_id", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def restated_facts(facts: DataFrame) -> DataFrame:
    """Facts delivered again with a later load: versions, first and latest
    load, the values at those loads and their difference.

    Most facts come once, so grouping would hold nearly every row in hash
    tables, on both sides of the shuffle.  One sort by fact and load takes less.
    """
    by_load = Window.partitionBy("fact_id").orderBy(F.col("loaded_at").asc_nulls_last())
    load = F.when(F.col("loaded_at").isNotNull(), F.struct("loaded_at", "value"))
    loads = facts.select(
        "fact_id",
        F.dense_rank().over(by_load).cast("long").alias("versions"),
        F.first(load).over(by_load).alias("first"),
        F.last(load, ignorenulls=True).over(by_load).alias("last"),
        F.lead(F.lit(True)).over(by_load).isNull().alias("ends"),
    )
    return loads.filter(F.col("ends") & (F.col("versions") >= 2)).select(
        "fact_id",
        "versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("last_value"),
        (F.col("last.value") - F.col("first.value")).alias("delta"),
    )


def late_facts(facts: DataFrame, max_delay_days: int = DEFAULT_MAX_DELAY_DAYS) -> DataFrame:
    """Rows loaded more than `max_delay_days` after their billing month ended
    (month end read as UTC), with the whole days of delay."""
    month_end = next_month_start_utc(F.col("bill_date"))
    delay_us = F.unix_micros("loaded_at") - F.unix_micros(month_end)
    limit_us = max_delay_days * 86_400_000_000
    return (
        facts.filter(F.col("bill_date").isNotNull())
        .withColumn("_delay_us", delay_us)
        .filter(F.col("_delay_us") > limit_us)
        .select("fact_id", "bill_date", "loaded_at", F.floor(F.col("_delay_us") / 86_400_000_000).cast("long").alias("delay_days"))
    )


def fact_column_profile(facts: DataFrame) -> DataFrame:
    """(column_name, rows, nulls, distinct_values) for every fact column.

    NaN is a value, not a null, and all NaNs count as one distinct value.
    Each column is profiled by its own single-distinct aggregation over a
    one-column scan; the eight are unioned.  One aggregation with eight
    distinct counts would copy every row eight times before shuffling.
    """
    parts = [
        facts.select(c).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias("nulls"),
            F.countDistinct(F.col(c)).alias("distinct_values"),
        ).select(F.lit(c).alias("column_name"), "rows", "nulls", "distinct_values")
        for c in FACT_COLUMNS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def label_variants(facts: DataFrame) -> DataFrame:
    """Raw label values that differ from another only by case or surrounding
    white space, per label column, with their row counts."""
    # One aggregation per label column over a one-column scan, unioned.
    per_column = [
        facts.filter(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(c).alias("column_name"), "raw_value", "rows")
        for c in LABEL_COLUMNS
    ]
    counts = per_column[0]
    for part in per_column[1:]:
        counts = counts.unionByName(part)
    counts = counts.withColumn("canonical", canonical_label(F.col("raw_value")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "canonical"))
    return (
        counts.withColumn("_variants", variants)
        .filter(F.col("_variants") >= 2)
        .select("column_name", "canonical", "raw_value", "rows")
    )


def heavy_subtypes(facts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """(subtype, facts_estimate): subtypes holding at least `share` of all
    usable facts.  The per-label counts come from a partial aggregation, so
    they are exact and cost one row per label and task."""
    counts = facts.filter(has_value()).groupBy("subtype").agg(F.count(F.lit(1)).alias("facts_estimate"))
    total = facts.filter(has_value()).agg(F.count(F.lit(1)).alias("_n"))  # one row
    return (
        counts.join(F.broadcast(total))
        .filter(F.col("subtype").isNotNull() & (F.col("facts_estimate") >= F.lit(share) * F.col("_n")))
        .select("subtype", "facts_estimate")
    )


def approx_series_per_country(facts: DataFrame, rsd: float = SERIES_RSD) -> DataFrame:
    """(Countries, series_estimate): distinct (segment, period, bill_type)
    per country label from HyperLogLog++ sketches (relative error `rsd`)."""
    series = F.struct(
        F.coalesce(F.col("segment"), F.lit("\u0000")).alias("s"),
        F.col("segment").isNull().alias("sn"),
        F.coalesce(F.col("period"), F.lit("\u0000")).alias("p"),
        F.col("period").isNull().alias("pn"),
        F.coalesce(F.col("bill_type"), F.lit("\u0000")).alias("t"),
        F.col("bill_type").isNull().alias("tn"),
    )
    return (
        facts.filter(has_value() & is_country_label(F.col("subtype")))
        .groupBy(F.col("subtype").alias("Countries"))
        .agg(F.approx_count_distinct(series, rsd).alias("series_estimate"))
        .withColumn("series_estimate", F.greatest(F.col("series_estimate"), F.lit(1)).cast("long"))
    )


# ---------------------------------------------------------------- jobs

def duplicate_fact_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_fact_rows(read_billing_facts(spark, tables_dir))


def restated_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restated_facts(read_billing_facts(spark, tables_dir))


def late_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_facts(read_billing_facts(spark, tables_dir))


def fact_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_column_profile(read_billing_facts(spark, tables_dir))


def label_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_variants(read_billing_facts(spark, tables_dir))


def approx_heavy_subtypes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_subtypes(read_billing_facts(spark, tables_dir))


def approx_series_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_series_per_country(read_billing_facts(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests

FACTS_QUARANTINE_SQL = """
SELECT fact_id, loaded_at, reason FROM (
  SELECT fact_id, loaded_at, CASE
    WHEN value IS NULL THEN 'value_null' WHEN isnan(value) THEN 'value_nan'
    WHEN isinf(value) THEN 'value_infinite' WHEN segment IS NULL THEN 'segment_null'
    WHEN period IS NULL THEN 'period_null' WHEN bill_type IS NULL THEN 'type_null'
    WHEN subtype IS NULL THEN 'subtype_null' WHEN bill_date IS NULL THEN 'date_null' END AS reason
  FROM billing_facts
) WHERE reason IS NOT NULL
"""
DUPLICATE_FACT_ROWS_SQL = """
SELECT fact_id, loaded_at, count(*) AS copies FROM billing_facts GROUP BY fact_id, loaded_at HAVING count(*) > 1
"""
RESTATED_FACTS_SQL = """
WITH v AS (SELECT fact_id, loaded_at, any_value(value) AS value FROM billing_facts GROUP BY fact_id, loaded_at)
SELECT fact_id, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min_null(value, loaded_at) AS first_value, arg_max_null(value, loaded_at) AS last_value,
       arg_max_null(value, loaded_at) - arg_min_null(value, loaded_at) AS delta
FROM v GROUP BY fact_id HAVING count(*) >= 2
"""
LATE_FACTS_SQL = """
SELECT fact_id, bill_date, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(timezone('UTC', date_trunc('month', bill_date) + INTERVAL 1 MONTH))) / 86400000000) AS BIGINT) AS delay_days
FROM billing_facts
WHERE bill_date IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(timezone('UTC', date_trunc('month', bill_date) + INTERVAL 1 MONTH)) > 60 * 86400000000
"""
FACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM billing_facts"
    for c in FACT_COLUMNS
)
LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS column_name, lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS canonical, {c} AS raw_value, count(*) AS rows
  FROM billing_facts WHERE {c} IS NOT NULL GROUP BY {c}
) QUALIFY count(*) OVER (PARTITION BY canonical) >= 2"""
    for c in LABEL_COLUMNS
)
