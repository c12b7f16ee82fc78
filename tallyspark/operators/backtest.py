"""How far the straight-line forecast of monthly billings would have missed in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.timeseries import _PAIR_MONTHS, FORECAST_HORIZONS, MIN_MONTHS, PAIR, month_index, segment_country_months
from tallyspark.sources.tables import read_billing_facts


def trend_forecast_backtest(facts: DataFrame, horizons: tuple[int, ...] = FORECAST_HORIZONS) -> DataFrame:
    """Forecast errors per segment, country label and number of months ahead.

    Every month with at least MIN_MONTHS months of billings up to it is an
    origin.  Running sums over a series give the line fitted at each origin, so
    one pass over its months scores all of them.  Only months with billings are
    scored; the naive forecast repeats the origin's billings.
    """
    months = segment_country_months(facts).select(*PAIR, month_index(F.col("month")).cast("long").alias("t"), F.col("billings").alias("y"))
    order = Window.partitionBy(*PAIR).orderBy("t")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # months are counted from the series' first one, which keeps the sums small
    months = months.withColumn("x", (F.col("t") - F.first("t").over(so_far)).cast("double"))
    x, y = F.col("x"), F.col("y")
    sums = {"n": F.lit(1.0), "sx": x, "sxx": x * x, "sy": y, "sxy": x * y}
    ahead = F.array(*(F.struct(F.lit(h).alias("h"), F.sum("y").over(order.rangeBetween(h, h)).alias("billings")) for h in horizons))
    origins = months.select(*PAIR, "x", "y", ahead.alias("ahead"), *(F.sum(c).over(so_far).alias(name) for name, c in sums.items()))
    origins = origins.filter(F.col("n") >= MIN_MONTHS)
    slope = F.expr("(n * sxy - sx * sy) / (n * sxx - sx * sx)")
    origins = origins.withColumn("slope", slope).withColumn("at_origin", F.expr("(sy - slope * sx) / n + slope * x"))
    scored = origins.select(*PAIR, "y", "slope", "at_origin", F.inline("ahead")).filter("billings is not null")
    error = F.col("at_origin") + F.col("slope") * F.col("h") - F.col("billings")
    return scored.groupBy(*PAIR, "h").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(F.abs(F.col("y") - F.col("billings"))).alias("naive_abs_error"),
    )


def trend_forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_forecast_backtest(read_billing_facts(spark, tables_dir))


# ---------------------------------------------------------------- the same result in SQL (DuckDB), for the tests

TREND_FORECAST_BACKTEST_SQL = f"""
WITH m AS (
  SELECT *, CAST((year(month) - 2014) * 12 + month(month) - 1 AS DOUBLE) AS t FROM ({_PAIR_MONTHS})
), o AS (
  SELECT a."Segment", a."Countries", a.t, max_by(b.billings, b.t) AS naive,
         regr_slope(b.billings, b.t) AS slope, regr_intercept(b.billings, b.t) AS intercept
  FROM m a JOIN m b ON a."Segment" = b."Segment" AND a."Countries" = b."Countries" AND b.t <= a.t
  GROUP BY ALL HAVING count(*) >= 6
), s AS (
  SELECT o."Segment", o."Countries", CAST(m.t - o.t AS INTEGER) AS h,
         o.intercept + o.slope * m.t - m.billings AS error, o.naive - m.billings AS naive_error
  FROM o JOIN m ON o."Segment" = m."Segment" AND o."Countries" = m."Countries" AND m.t - o.t BETWEEN 1 AND 3
)
SELECT "Segment", "Countries", h, count(*) AS forecasts, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       avg(abs(naive_error)) AS naive_abs_error
FROM s GROUP BY ALL
"""
