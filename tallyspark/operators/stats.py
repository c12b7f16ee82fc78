"""Descriptive statistics of billing values per group.

Moments (count, mean, extremes, sample variance, standard deviation and
error, bias-corrected skewness and excess kurtosis) come from one
`groupBy().agg()`, which Spark aggregates partially on every task, so a hot
group costs one partial row per task.

Exact quantiles cannot be aggregated partially, and a built-in exact
`percentile` keeps every distinct value of a group in one task.  Groups here
are few and one may hold a large share of all rows, so `exact_quantiles`
never gathers a group.  It first counts values per bucket of nearly equal
values, which shows the bucket and the place in it of each wanted rank.  Only
the values of those buckets are then counted one by one and sorted, each
bucket on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import is_country_label, month_start
from tallyspark.operators.facts import CURRENT_FACTS_SQL, current_facts, has_value
from tallyspark.session import materialize
from tallyspark.sources.tables import read_billing_facts

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_COLUMNS = ("p25", "p50", "p75")
DECILES = tuple(round(i / 10, 1) for i in range(1, 10))
STAT_COLUMNS = ("count", "mean", "min", "p25", "p50", "p75", "max", "sem", "var", "std", "skew", "kurt")
APPROX_ACCURACY = 10000
#: Buckets per factor e.  At 64 a bucket spans 1.6 % of its amounts, so those around 10,000 have
#: 16,000 different values in cents, however many rows there are.
RESOLUTION = 64



def group_values(facts: DataFrame, keys: Sequence[tuple[str, str]], value: str = "value") -> DataFrame:
    """(key columns, v): usable values whose keys are all non-null.

    `keys` pairs each output key name with the fact column it comes from.
    """
    cols = [F.col(source).alias(name) for name, source in keys]
    out = facts.filter(has_value(value)).select(*cols, F.col(value).alias("v"))
    for name, _ in keys:
        out = out.filter(F.col(name).isNotNull())
    return out


def _moment_aggregates() -> list:
    return [
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.var_samp("v").alias("var"),
        F.stddev_samp("v").alias("std"),
        F.skewness("v").alias("_g1"),
        F.kurtosis("v").alias("_g2"),
    ]


def _finish_moments(agg: DataFrame) -> DataFrame:
    n = F.col("count").cast("double")
    constant = F.col("min") == F.col("max")
    sem = F.when(F.col("count") > 1, F.col("std") / F.sqrt(n))
    skew = (
        F.when(F.col("count") < 3, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    kurt = (
        F.when(F.col("count") < 4, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )
    return agg.withColumn("sem", sem).withColumn("skew", skew).withColumn("kurt", kurt).drop("_g1", "_g2")


def moments(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """count, mean, min, max, var, std, sem, skew, kurt per group of (keys, v).

    Undefined statistics are null: var, std and sem for one value, skew below
    three values, kurt below four.  A constant group has skew and kurt 0.
    """
    return _finish_moments(values.groupBy(*keys).agg(*_moment_aggregates()))


def exact_quantiles(
    values: DataFrame, keys: Sequence[str], probs: Sequence[float], resolution: int = RESOLUTION
) -> DataFrame:
    """(keys, p, quantile): exact linear-interpolated quantiles of v.

    With the n values of a group sorted ascending and r = (n-1)p, the
    quantile is v[floor r] + (r - floor r)(v[ceil r] - v[floor r]); repeated
    values count each time.

    No group is ever gathered in one task (see the module docstring); a
    greater `resolution` makes the buckets narrower.  Two equal neighbours
    give their own value, also when they are infinite.
    """
    keys = list(keys)
    ps = F.array(*[F.lit(float(p)) for p in probs])

    def rank(p):
        return (F.col("n") - 1).cast("double") * p

    # Buckets rise with their values.  Each gets its first rank, its group's
    # size and the ranks either side of (n-1)p that fall into it.
    bucketed = values.withColumn("bucket", F.floor(F.signum("v") * F.log1p(F.abs("v")) * resolution))
    buckets = bucketed.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("cnt"))
    buckets = buckets.withColumn(
        "start", F.sum("cnt").over(Window.partitionBy(*keys).orderBy("bucket")) - F.col("cnt")
    ).withColumn("n", F.sum("cnt").over(Window.partitionBy(*keys)))
    wanted = F.array_distinct(
        F.concat(F.transform(ps, lambda p: F.floor(rank(p))), F.transform(ps, lambda p: F.ceil(rank(p))))
    )
    held = F.filter(wanted, lambda k: (k >= F.col("start")) & (k < F.col("start") + F.col("cnt")))
    buckets = buckets.select(*keys, "bucket", "start", "n", held.alias("ks")).filter(F.size("ks") > 0)
    # Written, so that the planner knows how small the table is before it joins the values to it.
    buckets = materialize(buckets, "quantile_buckets")

    chosen = bucketed.join(buckets.select(*keys, "bucket"), [*keys, "bucket"], "left_semi")
    counted = chosen.groupBy(*keys, "bucket", "v").agg(F.count(F.lit(1)).alias("c"))
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    rows = counted.withColumn("upto", F.sum("c").over(in_bucket)).join(buckets, [*keys, "bucket"])
    covered = F.filter(
        "ks",
        lambda k: (k - F.col("start") >= F.col("upto") - F.col("c")) & (k - F.col("start") < F.col("upto")),
    )
    picked = rows.select(*keys, "n", "v", F.explode(covered).alias("k"))
    by_rank = picked.groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("at"))

    def interpolate(p):
        r = rank(p)
        lo, hi = F.floor(r), F.ceil(r)
        v_lo, v_hi = F.element_at(F.col("at"), lo), F.element_at(F.col("at"), hi)
        q = F.when((hi == lo) | (v_hi == v_lo), v_lo).otherwise(v_lo + (r - lo) * (v_hi - v_lo))
        return F.struct(p.alias("p"), q.alias("quantile"))

    return by_rank.select(*keys, F.inline(F.transform(ps, interpolate)))


def _wide_quantiles(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    q = exact_quantiles(values, keys, QUARTILES)
    return q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for p, name in zip(QUARTILES, QUARTILE_COLUMNS)]
    )


def describe_statistics(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The twelve report statistics per group of (keys, v), in report order.

    The quartiles are computed apart and joined to the moments by group."""
    keys = list(keys)
    table = moments(values, keys).join(_wide_quantiles(values, keys), keys, "left")
    return table.select(*keys, *STAT_COLUMNS).orderBy(*keys)


SEGMENT = [("Segment", "segment")]
COUNTRY = [("Countries", "subtype")]
SEGMENT_PERIOD = [("Segment", "segment"), ("Period", "period")]


def segment_statistics(facts: DataFrame) -> DataFrame:
    return describe_statistics(group_values(facts, SEGMENT), ["Segment"])


def statistics_by_country(facts: DataFrame) -> DataFrame:
    countries = facts.filter(is_country_label(F.col("subtype")))
    return describe_statistics(group_values(countries, COUNTRY), ["Countries"])


def statistics_by_segment_period(facts: DataFrame) -> DataFrame:
    return describe_statistics(group_values(facts, SEGMENT_PERIOD), ["Segment", "Period"])


def segment_statistics_by_month(facts: DataFrame) -> DataFrame:
    """The report statistics per segment and calendar month of the billing date."""
    dated = facts.withColumn("month", month_start(F.col("bill_date")))
    return describe_statistics(group_values(dated, [*SEGMENT, ("month", "month")]), ["Segment", "month"])


def segment_describe(facts: DataFrame) -> DataFrame:
    return segment_statistics(facts).select("Segment", "count", "mean", "min", "p25", "p50", "p75", "max", "std")


def segment_spread(facts: DataFrame) -> DataFrame:
    return moments(group_values(facts, SEGMENT), ["Segment"]).select("Segment", "var", "sem", "skew")


def segment_kurtosis(facts: DataFrame) -> DataFrame:
    return moments(group_values(facts, SEGMENT), ["Segment"]).select("Segment", "kurt")


def segment_deciles(facts: DataFrame) -> DataFrame:
    return exact_quantiles(group_values(facts, SEGMENT), ["Segment"], DECILES)


def approx_segment_quartiles(facts: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quartiles within a rank error of n/accuracy, from mergeable sketches."""
    values = group_values(facts, SEGMENT)
    q = F.percentile_approx("v", list(QUARTILES), accuracy)
    return values.groupBy("Segment").agg(q.alias("q")).select(
        "Segment", *[F.col("q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)]
    )


def sigma_clipped_means(values: DataFrame, keys: Sequence[str], k: float = 3.0) -> DataFrame:
    """Mean and sample std per group after repeated k-sigma clipping.

    Each round keeps the values within k standard deviations of the mean of
    the values kept so far; a group stops when a round removes nothing or
    fewer than two values remain.  A round is one grouped aggregation of the
    values inside each open group's interval, whatever the size of the group
    or of the cut.  The state is a table with a row per group; only the number
    of open groups reaches the driver.
    """
    keys = list(keys)
    values = materialize(values.select(*keys, "v"), "clip_values")
    figures = [F.count("v").alias("n"), F.avg("v").alias("m"), F.stddev_samp("v").alias("s")]
    is_open = (F.col("kept") >= 2) & (F.col("std") > 0) & ~F.isnan("std")
    state = values.groupBy(*keys).agg(*figures).select(
        *keys, F.col("n").alias("kept"), F.col("m").alias("mean"), F.col("s").alias("std"), F.lit(0).alias("rounds"),
        F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"),
    )
    state = materialize(state.withColumn("open", F.coalesce(is_open, F.lit(False))), "clip_state")
    while state.filter("open").count():
        bounds = state.filter("open").select(
            *keys,
            F.greatest("lo", F.col("mean") - k * F.col("std")).alias("new_lo"),
            F.least("hi", F.col("mean") + k * F.col("std")).alias("new_hi"),
        )
        inside = values.join(bounds, keys).filter((F.col("v") >= F.col("new_lo")) & (F.col("v") <= F.col("new_hi")))
        kept = inside.groupBy(*keys, "new_lo", "new_hi").agg(*figures)
        removed = F.col("open") & (F.col("n") < F.col("kept"))
        state = state.join(kept, keys, "left").withColumn("removed", F.coalesce(removed, F.lit(False)))

        def updated(new: str, old: str) -> F.Column:
            return F.when(F.col("removed"), F.col(new)).otherwise(F.col(old)).alias(old)

        state = state.select(
            *keys, updated("n", "kept"), updated("m", "mean"), updated("s", "std"), updated("new_lo", "lo"), updated("new_hi", "hi"),
            (F.col("rounds") + F.col("removed").cast("int")).alias("rounds"), "removed",
        )
        state = state.withColumn("open", F.col("removed") & F.coalesce(is_open, F.lit(False))).drop("removed")
        state = materialize(state, "clip_state")
    return state.select(*keys, "kept", "mean", "std", "rounds")


# ---------------------------------------------------------------- jobs

def segment_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_statistics(read_billing_facts(spark, tables_dir))


def current_segment_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The upsert is a full shuffle of the feed; write its (segment, value)
    # once so the moment and quantile branches read the result instead of
    # repeating it.
    current = current_facts(read_billing_facts(spark, tables_dir), ["segment", "value"]).select("segment", "value")
    return segment_statistics(materialize(current, "current_values"))


def statistics_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics_by_country(read_billing_facts(spark, tables_dir))


def statistics_by_segment_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics_by_segment_period(read_billing_facts(spark, tables_dir))


def segment_statistics_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_statistics_by_month(read_billing_facts(spark, tables_dir))


def segment_describe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_describe(read_billing_facts(spark, tables_dir))


def segment_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_spread(read_billing_facts(spark, tables_dir))


def segment_kurtosis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_kurtosis(read_billing_facts(spark, tables_dir))


def segment_deciles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_deciles(read_billing_facts(spark, tables_dir))


def approx_segment_quartiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_segment_quartiles(read_billing_facts(spark, tables_dir))


def sigma_clipped_segment_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = group_values(read_billing_facts(spark, tables_dir), SEGMENT)
    return sigma_clipped_means(values, ["Segment"])


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests

def _stats_sql(source: str, key_exprs: Sequence[tuple[str, str]], where: str = "TRUE") -> str:
    keys = ", ".join(f"{expr} AS {name}" for name, expr in key_exprs)
    not_null = " AND ".join(f"{expr} IS NOT NULL" for _, expr in key_exprs)
    return f"""
SELECT {keys}, count(value) AS count, avg(value) AS mean, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max,
  CASE WHEN count(value) > 1 THEN stddev_samp(value) / sqrt(count(value)) END AS sem,
  var_samp(value) AS var, stddev_samp(value) AS std,
  CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skew,
  CASE WHEN count(value) < 4 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE kurtosis(value) END AS kurt
FROM ({source}) WHERE value IS NOT NULL AND NOT isnan(value) AND {not_null} AND {where}
GROUP BY ALL
"""


_COUNTRY = r"regexp_matches(subtype, '(^|[^\p{L}\p{N}_])[A-Z]{2}($|[^\p{L}\p{N}_])')"
SEGMENT_STATISTICS_SQL = _stats_sql("SELECT * FROM billing_facts", [("Segment", "segment")])
CURRENT_SEGMENT_STATISTICS_SQL = _stats_sql(CURRENT_FACTS_SQL, [("Segment", "segment")])
STATISTICS_BY_COUNTRY_SQL = _stats_sql("SELECT * FROM billing_facts", [("Countries", "subtype")], _COUNTRY)
STATISTICS_BY_SEGMENT_PERIOD_SQL = _stats_sql(
    "SELECT * FROM billing_facts", [("Segment", "segment"), ("Period", "period")]
)
SEGMENT_STATISTICS_BY_MONTH_SQL = _stats_sql(
    "SELECT *, CAST(date_trunc('month', bill_date) AS TIMESTAMP) AS bill_month FROM billing_facts",
    [("Segment", "segment"), ("month", "bill_month")],
)
SEGMENT_DESCRIBE_SQL = (
    "SELECT Segment, count, mean, min, p25, p50, p75, max, std FROM (" + SEGMENT_STATISTICS_SQL + ")"
)
SEGMENT_SPREAD_SQL = "SELECT Segment, var, sem, skew FROM (" + SEGMENT_STATISTICS_SQL + ")"
SEGMENT_KURTOSIS_SQL = "SELECT Segment, kurt FROM (" + SEGMENT_STATISTICS_SQL + ")"
SEGMENT_DECILES_SQL = """
WITH q AS (
  SELECT segment AS Segment, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS qs
  FROM billing_facts WHERE value IS NOT NULL AND NOT isnan(value) AND segment IS NOT NULL
  GROUP BY segment
)
SELECT Segment, CAST(i AS DOUBLE) / 10 AS p, qs[i] AS quantile FROM q, range(1, 10) t(i)
"""
