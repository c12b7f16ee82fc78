"""Country billings as a cube with subtotals, and as a matrix of countries and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import is_country_label
from tallyspark.operators.facts import COUNTRY_REGEX, has_value
from tallyspark.sources.tables import read_billing_facts

PERIODS = (*(f"P{i}" for i in range(1, 13)), "YTD")


def _country_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(has_value() & is_country_label(F.col("subtype")))


def billing_cube(facts: DataFrame) -> DataFrame:
    """Country billings for every subset of segment, country label and billing year.

    by_segment, by_country and by_year say which columns a row is broken down
    by; the others are null.  Facts with a null in one of these columns count in
    the subsets without it.  Facts are summed once at the finest level, and only
    those sums are added up for the eight subsets.
    """
    finest = _country_facts(facts).groupBy("segment", "subtype", F.year("bill_date").alias("year"))
    finest = finest.agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    names = {"by_segment": "segment", "by_country": "subtype", "by_year": "year"}
    cube = finest.cube(*names.values()).agg(
        *((F.grouping(c) == 0).alias(name) for name, c in names.items()), F.sum("n").alias("facts"), F.sum("total").alias("Billings")
    )
    for name, c in names.items():
        cube = cube.filter(~F.col(name) | F.col(c).isNotNull())
    return cube.filter(F.col("facts") > 0).select(
        *names, F.col("segment").alias("Segment"), F.col("subtype").alias("Countries"), "year", "facts", "Billings"
    )


def country_period_matrix(facts: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """One row per country label: billings per named period, over all other facts, and in total."""
    value, period = F.col("value"), F.col("period")
    other = ~F.coalesce(period.isin(*periods), F.lit(False))
    columns = [F.sum(F.when(period == p, value)).alias(p) for p in periods]
    columns += [F.sum(F.when(other, value)).alias("other_periods"), F.sum(value).alias("total")]
    return _country_facts(facts).groupBy(F.col("subtype").alias("Countries")).agg(*columns).orderBy("Countries")


# ---------------------------------------------------------------- jobs

def billing_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing_cube(read_billing_facts(spark, tables_dir))


def country_period_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_period_matrix(read_billing_facts(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests

_COUNTRY_FACTS = f"""
SELECT segment AS "Segment", subtype AS "Countries", CAST(year(bill_date) AS INTEGER) AS year, period, value
FROM billing_facts WHERE value IS NOT NULL AND NOT isnan(value) AND regexp_matches(subtype, {COUNTRY_REGEX})
"""


def _subset_sql(segment: bool, country: bool, year: bool) -> str:
    wanted = {'"Segment"': segment, '"Countries"': country, "year": year}
    columns = [c if used else f"NULL AS {c}" for c, used in wanted.items()]
    present = " AND ".join(f"{c} IS NOT NULL" for c, used in wanted.items() if used) or "true"
    return f"""SELECT {segment} AS by_segment, {country} AS by_country, {year} AS by_year, {', '.join(columns)},
  count(*) AS facts, sum(value) AS "Billings" FROM ({_COUNTRY_FACTS}) WHERE {present} GROUP BY ALL HAVING count(*) > 0"""


BILLING_CUBE_SQL = " UNION ALL ".join(_subset_sql(s, c, y) for s in (True, False) for c in (True, False) for y in (True, False))
_NAMED = ", ".join(f"'{p}'" for p in PERIODS)
COUNTRY_PERIOD_MATRIX_SQL = f"""
SELECT "Countries", {', '.join(f"sum(value) FILTER (WHERE period = '{p}') AS {p}" for p in PERIODS)},
  sum(value) FILTER (WHERE period IS NULL OR period NOT IN ({_NAMED})) AS other_periods, sum(value) AS total
FROM ({_COUNTRY_FACTS}) GROUP BY "Countries"
"""
