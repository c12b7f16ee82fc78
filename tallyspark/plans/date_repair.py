"""Sheets that write the day first, and the dates that were read month first in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import SLASH_DATE
from tallyspark.plans.sheets import LAYOUT, PARSE_DATES_SQL, SheetLayout, parse_dates
from tallyspark.sources.tables import read_sheet_records


def _date(year: Column, month: Column, day: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)


def repair_dates(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """sheet_id, record_no, date_text, read_date, repaired_date of body records whose date was read in the wrong order.

    A file writes all its dates in one style.  Billing dates normally are the
    first of a month, so every slash date of a file votes for the order in which
    it is one; a file whose dates read better with the day first is day first.
    """
    dates = parse_dates(records, layout).filter(F.col("date_text").rlike(SLASH_DATE))
    a, b, year = (F.regexp_extract("date_text", SLASH_DATE, i).cast("int") for i in (1, 2, 3))
    dates = dates.withColumns({"month_first": _date(year, a, b), "day_first": _date(year, b, a)})
    votes = dates.groupBy("sheet_id").agg(*(F.count_if(F.dayofmonth(c) == 1).alias(f"{c}_votes") for c in ("month_first", "day_first")))
    day_first = votes.filter("day_first_votes > month_first_votes").select("sheet_id")
    wrong = dates.join(day_first, "sheet_id", "left_semi").filter("day_first is not null and not day_first <=> bill_date")
    return wrong.select("sheet_id", "record_no", "date_text", F.col("bill_date").alias("read_date"), F.col("day_first").alias("repaired_date"))


def sheet_date_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_dates(read_sheet_records(spark, tables_dir))


# ---------------------------------------------------------------- the same result in SQL (DuckDB), for the tests

_SLASH = r"'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
SHEET_DATE_REPAIR_SQL = f"""
WITH d AS (
  SELECT sheet_id, record_no, date_text, bill_date,
         CASE WHEN regexp_matches(date_text, '^0*1/') THEN try_strptime(date_text, '%d/%m/%Y') END AS first_as_day,
         CASE WHEN regexp_matches(date_text, '/0*1/') THEN try_strptime(date_text, '%m/%d/%Y') END AS first_as_month,
         try_strptime(date_text, '%d/%m/%Y') AS day_first
  FROM ({PARSE_DATES_SQL}) WHERE regexp_matches(date_text, {_SLASH})
), f AS (SELECT sheet_id FROM d GROUP BY sheet_id HAVING count(first_as_day) > count(first_as_month))
SELECT sheet_id, record_no, date_text, bill_date AS read_date, day_first AS repaired_date
FROM d WHERE sheet_id IN (SELECT sheet_id FROM f) AND day_first IS NOT NULL AND day_first IS DISTINCT FROM bill_date
"""
