"""Row filters over the fact feed and the current version of each fact.

Facts have the columns of `billing_facts`: fact_id, bill_date, segment,
period, bill_type, subtype, value, loaded_at.  Filters keep every column and
every repeated row; only the predicate differs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import is_country_label, mentions_market
from tallyspark.session import run_folder
from tallyspark.sources.sinks import latest_version, write_table
from tallyspark.sources.tables import FACT_COLUMNS, read_billing_facts

DEFAULT_SINCE = "2016-01-01 00:00:00"


def has_value(value: str = "value") -> Column:
    """A usable amount: neither null nor NaN (zero, negatives, infinity kept)."""
    v = F.col(value)
    return v.isNotNull() & ~F.isnan(v)


def drop_missing(facts: DataFrame, value: str = "value") -> DataFrame:
    """Facts with a usable value, repeated rows kept as often as delivered."""
    return facts.filter(has_value(value))


def country_filter(facts: DataFrame, subtype: str = "subtype") -> DataFrame:
    """Facts whose subtype reads as a country label."""
    return facts.filter(is_country_label(F.col(subtype)))


def market_filter(facts: DataFrame, bill_type: str = "bill_type") -> DataFrame:
    """Facts whose type contains 'Market' (case-sensitive)."""
    return facts.filter(mentions_market(F.col(bill_type)))


def since_literal(since: str | _dt.datetime = DEFAULT_SINCE) -> Column:
    return F.lit(str(since)).cast("timestamp_ntz")


def since_filter(facts: DataFrame, since: str | _dt.datetime = DEFAULT_SINCE, date: str = "bill_date") -> DataFrame:
    """Facts billed on or after `since` (inclusive); null dates never pass."""
    return facts.filter(F.col(date) >= since_literal(since))


def current_facts(facts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per fact_id: the version with the greatest loaded_at.

    `columns` names what to keep beside fact_id, by default everything; the
    other columns are then neither read nor shuffled.

    Rows equal in fact_id and loaded_at are copies, so the pick is
    deterministic.  `max_by` aggregates partially on every task before the
    shuffle, so a fact_id with very many versions costs one row per task.
    A restatement with a null or NaN value still replaces the earlier value.
    """
    others = [c for c in columns or FACT_COLUMNS if c != "fact_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("loaded_at")).alias("latest")
    return facts.groupBy("fact_id").agg(latest).select("fact_id", *[F.col(f"latest.{c}").alias(c) for c in others])


def upsert_facts(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a delivery batch into a current-facts table, latest load wins.

    The merge is a max over loaded_at, so it is commutative and idempotent:
    merging batches in any order, or one batch twice, gives the same table.
    """
    return current_facts(current.select(*FACT_COLUMNS).unionByName(batch.select(*FACT_COLUMNS)))


def write_current_facts(spark: SparkSession, batch: DataFrame, destination: str) -> DataFrame:
    """Merge a delivery batch into the current-facts table at `destination`; returns the table as it is then."""
    stored = latest_version(spark, destination)
    merged = upsert_facts(spark.read.parquet(stored), batch) if stored else current_facts(batch)
    return spark.read.parquet(write_table(merged, destination))


def facts_as_of(facts: DataFrame, as_of: str | _dt.datetime, columns: list[str] | None = None) -> DataFrame:
    """The current version of each fact as known at `as_of`: a UTC time, or
    an aware datetime in any zone."""
    t = _as_datetime(as_of)
    cutoff = F.make_timestamp(
        F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(t.hour), F.lit(t.minute),
        F.lit(t.second + t.microsecond / 1e6).cast("decimal(16,6)"), F.lit("UTC"),
    )
    return current_facts(facts.filter(F.col("loaded_at") <= cutoff), columns)


def _as_datetime(value: str | _dt.datetime) -> _dt.datetime:
    t = value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))
    if t.tzinfo is not None:
        t = t.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return t


# ---------------------------------------------------------------- jobs

def drop_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_missing(read_billing_facts(spark, tables_dir))


def country_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_filter(read_billing_facts(spark, tables_dir))


def market_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_filter(read_billing_facts(spark, tables_dir))


def since_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return since_filter(read_billing_facts(spark, tables_dir))


def current_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new table from this delivery alone; `write_current_facts` merges further ones into it."""
    return write_current_facts(spark, read_billing_facts(spark, tables_dir), run_folder(spark, "current_facts"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests

FACT_SELECT = "fact_id, bill_date, segment, period, bill_type, subtype, value, loaded_at"
COUNTRY_REGEX = r"'(^|[^\p{L}\p{N}_])[A-Z]{2}($|[^\p{L}\p{N}_])'"

USABLE_FACTS_SQL = f"SELECT {FACT_SELECT} FROM billing_facts WHERE value IS NOT NULL AND NOT isnan(value)"
COUNTRY_FACTS_SQL = f"SELECT {FACT_SELECT} FROM billing_facts WHERE regexp_matches(subtype, {COUNTRY_REGEX})"
MARKET_FACTS_SQL = f"SELECT {FACT_SELECT} FROM billing_facts WHERE contains(bill_type, 'Market')"
SINCE_FACTS_SQL = f"SELECT {FACT_SELECT} FROM billing_facts WHERE bill_date >= TIMESTAMP '2016-01-01 00:00:00'"
CURRENT_FACTS_SQL = f"""
SELECT {FACT_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) AS rn FROM billing_facts
) WHERE rn = 1
"""
