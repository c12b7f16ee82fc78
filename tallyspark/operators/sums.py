"""Billing totals: by country label, by period, and their breakdowns.

Every total is a `groupBy().agg(sum)` over usable facts, so Spark sums
partially on each task before the shuffle; a hot key such as subtype 'DE'
or 'Total' costs one partial row per task.  Null keys are dropped before
grouping (a null label is never a report key), and keys with no usable row
are absent rather than zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import COUNTRY_PATTERN, euro_text, is_country_label, mentions_market, month_start
from tallyspark.functions.labels import MARKET_TEXT
from tallyspark.operators.facts import (
    CURRENT_FACTS_SQL,
    DEFAULT_SINCE,
    current_facts,
    facts_as_of,
    has_value,
    since_literal,
)
from tallyspark.sources.tables import read_billing_facts

TOP_COUNTRIES = 5
DEFAULT_AS_OF = "2017-01-01 00:00:00"


def _country_facts(facts: DataFrame, pattern: str = COUNTRY_PATTERN) -> DataFrame:
    return facts.filter(has_value() & is_country_label(F.col("subtype"), pattern))


def billings_by_country(facts: DataFrame, pattern: str = COUNTRY_PATTERN) -> DataFrame:
    """Countries, Billings: the sum of usable values per subtype that reads as a country label."""
    return (
        _country_facts(facts, pattern)
        .groupBy(F.col("subtype").alias("Countries"))
        .agg(F.sum("value").alias("Billings"))
        .orderBy("Countries")
    )


def market_billings_by_period(facts: DataFrame, since: str = DEFAULT_SINCE, type_text: str = MARKET_TEXT) -> DataFrame:
    """Period, Billings: usable facts whose type contains `type_text`, billed on or after `since`."""
    return (
        facts.filter(
            has_value()
            & mentions_market(F.col("bill_type"), type_text)
            & (F.col("bill_date") >= since_literal(since))
            & F.col("period").isNotNull()
        )
        .groupBy(F.col("period").alias("Period"))
        .agg(F.sum("value").alias("Billings"))
        .orderBy("Period")
    )


def billings_by_subtype(facts: DataFrame) -> DataFrame:
    """subtype, facts, billings for every non-null subtype, no country filter."""
    return (
        facts.filter(has_value() & F.col("subtype").isNotNull())
        .groupBy("subtype")
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("value").alias("billings"))
    )


def billings_by_period_all(facts: DataFrame) -> DataFrame:
    """Period, Billings over all types and dates."""
    return (
        facts.filter(has_value() & F.col("period").isNotNull())
        .groupBy(F.col("period").alias("Period"))
        .agg(F.sum("value").alias("Billings"))
        .orderBy("Period")
    )


def billings_by_country_month(facts: DataFrame) -> DataFrame:
    """Countries, month, Billings, facts per calendar month of bill_date."""
    return (
        _country_facts(facts)
        .filter(F.col("bill_date").isNotNull())
        .groupBy(F.col("subtype").alias("Countries"), month_start(F.col("bill_date")).alias("month"))
        .agg(F.sum("value").alias("Billings"), F.count(F.lit(1)).alias("facts"))
    )


def billings_by_country_period(facts: DataFrame) -> DataFrame:
    """Countries, Period, Billings: the long form of a country x period matrix."""
    return (
        _country_facts(facts)
        .filter(F.col("period").isNotNull())
        .groupBy(F.col("subtype").alias("Countries"), F.col("period").alias("Period"))
        .agg(F.sum("value").alias("Billings"))
    )


def billings_by_segment_country(facts: DataFrame) -> DataFrame:
    """Segment, Countries, Billings, share of the segment's country billings."""
    pairs = (
        _country_facts(facts)
        .filter(F.col("segment").isNotNull())
        .groupBy(F.col("segment").alias("Segment"), F.col("subtype").alias("Countries"))
        .agg(F.sum("value").alias("Billings"))
    )
    # The window runs over the aggregated pairs: one row per country label
    # of a segment, however many facts the segment has.
    total = F.sum("Billings").over(Window.partitionBy("Segment"))
    return pairs.withColumn("share", F.when(total != 0, F.col("Billings") / total))


def top_countries_per_segment(facts: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The k country labels with the highest billings per segment."""
    pairs = billings_by_segment_country(facts).drop("share")
    order = Window.partitionBy("Segment").orderBy(F.desc("Billings"), F.asc("Countries"))
    return (
        pairs.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("Segment", "rank", "Countries", "Billings")
    )


def format_euro(country_billings: DataFrame) -> DataFrame:
    """Adds Billings_text, the euro rendering of every Billings value."""
    return country_billings.withColumn("Billings_text", euro_text(F.col("Billings")))


# ---------------------------------------------------------------- jobs

def billings_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billings_by_country(read_billing_facts(spark, tables_dir))


def market_billings_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_billings_by_period(read_billing_facts(spark, tables_dir))


def billings_by_subtype_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billings_by_subtype(read_billing_facts(spark, tables_dir))


def billings_by_period_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billings_by_period_all(read_billing_facts(spark, tables_dir))


def billings_by_country_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billings_by_country_month(read_billing_facts(spark, tables_dir))


def billings_by_country_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billings_by_country_period(read_billing_facts(spark, tables_dir))


def billings_by_segment_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billings_by_segment_country(read_billing_facts(spark, tables_dir))


def top_countries_per_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries_per_segment(read_billing_facts(spark, tables_dir))


def format_euro_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_euro(billings_by_country(read_billing_facts(spark, tables_dir)))


def current_billings_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billings_by_country(current_facts(read_billing_facts(spark, tables_dir), ["subtype", "value"]))


def current_market_billings_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_billings_by_period(
        current_facts(read_billing_facts(spark, tables_dir), ["bill_date", "period", "bill_type", "value"])
    )


def billings_as_of_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return billings_by_country(facts_as_of(read_billing_facts(spark, tables_dir), as_of, ["subtype", "value"]))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests

_COUNTRY = r"regexp_matches(subtype, '(^|[^\p{L}\p{N}_])[A-Z]{2}($|[^\p{L}\p{N}_])')"
_USABLE = "value IS NOT NULL AND NOT isnan(value)"


def _country_sql(source: str) -> str:
    return f"""
SELECT subtype AS Countries, sum(value) AS Billings FROM ({source})
WHERE {_USABLE} AND {_COUNTRY} GROUP BY subtype ORDER BY Countries
"""


def _market_sql(source: str) -> str:
    return f"""
SELECT period AS Period, sum(value) AS Billings FROM ({source})
WHERE {_USABLE} AND contains(bill_type, 'Market') AND bill_date >= TIMESTAMP '2016-01-01'
  AND period IS NOT NULL
GROUP BY period ORDER BY Period
"""


BILLINGS_BY_COUNTRY_SQL = _country_sql("SELECT * FROM billing_facts")
MARKET_BILLINGS_BY_PERIOD_SQL = _market_sql("SELECT * FROM billing_facts")
CURRENT_BILLINGS_BY_COUNTRY_SQL = _country_sql(CURRENT_FACTS_SQL)
CURRENT_MARKET_BILLINGS_BY_PERIOD_SQL = _market_sql(CURRENT_FACTS_SQL)
BILLINGS_AS_OF_SQL = _country_sql(
    """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) AS rn
  FROM billing_facts WHERE loaded_at <= TIMESTAMPTZ '2017-01-01 00:00:00+00'
) WHERE rn = 1"""
)
BILLINGS_BY_SUBTYPE_SQL = f"""
SELECT subtype, count(*) AS facts, sum(value) AS billings FROM billing_facts
WHERE {_USABLE} AND subtype IS NOT NULL GROUP BY subtype
"""
BILLINGS_BY_PERIOD_ALL_SQL = f"""
SELECT period AS Period, sum(value) AS Billings FROM billing_facts
WHERE {_USABLE} AND period IS NOT NULL GROUP BY period ORDER BY Period
"""
BILLINGS_BY_COUNTRY_MONTH_SQL = f"""
SELECT subtype AS Countries, date_trunc('month', bill_date)::TIMESTAMP AS month,
       sum(value) AS Billings, count(*) AS facts
FROM billing_facts WHERE {_USABLE} AND {_COUNTRY} AND bill_date IS NOT NULL
GROUP BY ALL
"""
BILLINGS_BY_COUNTRY_PERIOD_SQL = f"""
SELECT subtype AS Countries, period AS Period, sum(value) AS Billings
FROM billing_facts WHERE {_USABLE} AND {_COUNTRY} AND period IS NOT NULL GROUP BY ALL
"""
BILLINGS_BY_SEGMENT_COUNTRY_SQL = f"""
WITH p AS (
  SELECT segment AS Segment, subtype AS Countries, sum(value) AS Billings
  FROM billing_facts WHERE {_USABLE} AND {_COUNTRY} AND segment IS NOT NULL GROUP BY ALL
)
SELECT Segment, Countries, Billings,
       CASE WHEN sum(Billings) OVER (PARTITION BY Segment) <> 0
            THEN Billings / sum(Billings) OVER (PARTITION BY Segment) END AS share
FROM p
"""
TOP_COUNTRIES_PER_SEGMENT_SQL = f"""
WITH p AS (
  SELECT segment AS Segment, subtype AS Countries, sum(value) AS Billings
  FROM billing_facts WHERE {_USABLE} AND {_COUNTRY} AND segment IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Segment ORDER BY Billings DESC, Countries ASC) AS INTEGER) AS rank
  FROM p
)
SELECT Segment, rank, Countries, Billings FROM r WHERE rank <= 5
"""
FORMAT_EURO_SQL = f"""
WITH c AS ({BILLINGS_BY_COUNTRY_SQL.replace('ORDER BY Countries', '')})
SELECT Countries, Billings,
       '€ ' || CASE WHEN round(Billings, 2) < 0 THEN '-' ELSE '' END
            || format('{{:,.2f}}', abs(round(Billings, 2))) AS Billings_text
FROM c
"""
