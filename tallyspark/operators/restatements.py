"""What later deliveries do to the reported totals: a ledger of new and restated facts, and facts booked twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import is_country_label
from tallyspark.operators.facts import COUNTRY_REGEX, CURRENT_FACTS_SQL, current_facts
from tallyspark.session import materialize
from tallyspark.sources.tables import read_billing_facts

#: Facts that are equal in all of these were probably booked twice.
CONTENT = ("bill_date", "segment", "period", "bill_type", "subtype", "value")


def _usable(value: str, label: str) -> Column:
    v = F.col(value)
    return F.coalesce(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")) & is_country_label(F.col(label)), F.lit(False))


def country_billings_rollforward(facts: DataFrame) -> DataFrame:
    """How each country label's total moved from one load month (UTC) to the next.

    Every version of a fact adds its value to its label in the month it was
    loaded, and takes back the value of the version before it.  First versions
    count as new_billings, everything else as restated_billings.  A label's last
    closing total is its billings over current facts.
    """
    versions = facts.groupBy("fact_id", "loaded_at").agg(F.first(F.struct("subtype", "value")).alias("v"))  # equal rows are copies
    order = Window.partitionBy("fact_id").orderBy("loaded_at")
    versions = versions.select("loaded_at", "v.*", F.lag("v").over(order).alias("before"), (F.row_number().over(order) == 1).alias("is_new"))
    versions = versions.select("*", F.col("before.subtype").alias("old_label"), F.col("before.value").alias("old_value"))

    def entry(label: str, amount: Column, is_new: Column) -> Column:
        return F.struct(F.col(label).alias("Countries"), amount.alias("amount"), is_new.alias("is_new"))

    booked = F.when(_usable("value", "subtype"), entry("subtype", F.col("value"), F.col("is_new")))
    taken_back = F.when(_usable("old_value", "old_label"), entry("old_label", -F.col("old_value"), F.lit(False)))
    month = F.trunc(F.convert_timezone(None, F.lit("UTC"), "loaded_at"), "month").cast("timestamp_ntz").alias("load_month")
    entries = versions.select(month, F.inline(F.array_compact(F.array(booked, taken_back))))

    def total(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0.0))

    months = entries.groupBy("Countries", "load_month").agg(total(F.col("is_new")).alias("new_billings"), total(~F.col("is_new")).alias("restated_billings"))
    by_month = Window.partitionBy("Countries").orderBy("load_month")  # one row per month of a label
    months = months.withColumn("closing", F.sum(F.col("new_billings") + F.col("restated_billings")).over(by_month))
    opening = F.coalesce(F.lag("closing").over(by_month), F.lit(0.0)).alias("opening")
    return months.select("Countries", "load_month", opening, "new_billings", "restated_billings", "closing")


def double_booked_facts(facts: DataFrame) -> DataFrame:
    """Current facts that repeat another one under a new id: fact_id, original_fact_id, loaded_at, value.

    The original is the one loaded first, on a tie the one with the smallest
    id.  Facts with a null in any column compared, or without a value, match nothing.
    """
    current = current_facts(facts).dropna(subset=list(CONTENT))  # NaN goes as well
    current = materialize(current.select("fact_id", "loaded_at", *CONTENT), "double-booked")
    sets = current.groupBy(*CONTENT).agg(F.min(F.struct("loaded_at", "fact_id")).alias("original"), F.count(F.lit(1)).alias("facts"))
    sets = sets.filter("facts > 1").select(*CONTENT, F.col("original.fact_id").alias("original_fact_id"))
    return current.join(sets, list(CONTENT)).filter("fact_id != original_fact_id").select("fact_id", "original_fact_id", "loaded_at", "value")


# ---------------------------------------------------------------- jobs

def country_billings_rollforward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_billings_rollforward(read_billing_facts(spark, tables_dir))


def double_booked_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_booked_facts(read_billing_facts(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests

COUNTRY_BILLINGS_ROLLFORWARD_SQL = f"""
WITH v AS (
  SELECT *, coalesce(isfinite(value) AND regexp_matches(subtype, {COUNTRY_REGEX}), false) AS usable,
         CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS load_month,
         row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at) AS no
  FROM (SELECT DISTINCT fact_id, loaded_at, subtype, value FROM billing_facts)
), e AS (
  SELECT subtype AS "Countries", load_month, value AS amount, no = 1 AS is_new FROM v WHERE usable
  UNION ALL
  SELECT a.subtype, b.load_month, -a.value, false FROM v a JOIN v b ON a.fact_id = b.fact_id AND b.no = a.no + 1 WHERE a.usable
), m AS (
  SELECT "Countries", load_month, coalesce(sum(amount) FILTER (WHERE is_new), 0) AS new_billings,
         coalesce(sum(amount) FILTER (WHERE NOT is_new), 0) AS restated_billings
  FROM e GROUP BY ALL
), c AS (
  SELECT *, sum(new_billings + restated_billings) OVER (PARTITION BY "Countries" ORDER BY load_month) AS closing FROM m
)
SELECT "Countries", load_month, closing - new_billings - restated_billings AS opening, new_billings, restated_billings, closing FROM c
"""
DOUBLE_BOOKED_FACTS_SQL = f"""
SELECT fact_id, original_fact_id, loaded_at, value FROM (
  SELECT *, first_value(fact_id) OVER (
    PARTITION BY {', '.join(CONTENT[:-1])}, value + 0.0 ORDER BY loaded_at, fact_id) AS original_fact_id
  FROM ({CURRENT_FACTS_SQL})
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in CONTENT)} AND NOT isnan(value)
) WHERE fact_id <> original_fact_id
"""
