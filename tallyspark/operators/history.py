"""Every version of each fact with the time span in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import run_folder
from tallyspark.sources.sinks import latest_version, write_table
from tallyspark.sources.tables import FACT_COLUMNS, read_billing_facts

CONTENT = [c for c in FACT_COLUMNS if c not in ("fact_id", "loaded_at")]


def _distinct_loads(facts: DataFrame) -> DataFrame:
    """Each load of a fact once, whether it changed the fact, and when the next load that did so came.

    All steps need the loads of a fact in order, so the feed is shuffled and sorted once.
    """
    by_load = Window.partitionBy("fact_id").orderBy("loaded_at")
    time, content = F.struct("loaded_at"), F.struct(*CONTENT)
    loads = facts.select(*FACT_COLUMNS, F.lag(time).over(by_load).eqNullSafe(time).alias("copy"))  # equal in both means equal rows
    loads = loads.filter("not copy").drop("copy").withColumn("changed", ~F.lag(content).over(by_load).eqNullSafe(content))
    next_change = "lead(if(changed, loaded_at, null)) ignore nulls over (partition by fact_id order by loaded_at)"
    return loads.withColumn("next_change", F.expr(next_change))


def _versions(loads: DataFrame) -> DataFrame:
    return loads.filter("changed").select("fact_id", *CONTENT, F.col("loaded_at").alias("valid_from"), F.col("next_change").alias("valid_to"))


def fact_history(facts: DataFrame) -> DataFrame:
    """The columns of each version of a fact, with valid_from and valid_to.

    A version is valid from its load until the next one that differs from it;
    valid_to is null for the last.  Loads that change nothing give no row.
    """
    return _versions(_distinct_loads(facts))


def write_fact_history(spark: SparkSession, batch: DataFrame, destination: str) -> DataFrame:
    """Merge a delivery batch into the history at `destination`; returns the history as it is then.

    All loads are kept beside the history, also those that changed nothing: a
    late batch may put another version before one of them.  Batches in any
    order, or one of them twice, give the same table.
    """
    loads = batch.select(*FACT_COLUMNS)
    stored = latest_version(spark, f"{destination}/loads")
    if stored:
        loads = spark.read.parquet(stored).select(*FACT_COLUMNS).unionByName(loads)
    loads = spark.read.parquet(write_table(_distinct_loads(loads), f"{destination}/loads"))
    return spark.read.parquet(write_table(_versions(loads), f"{destination}/history"))


def fact_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new history from this delivery alone; `write_fact_history` merges further ones into it."""
    return write_fact_history(spark, read_billing_facts(spark, tables_dir), run_folder(spark, "fact_history"))


# The same result in SQL (DuckDB), for the tests.
FACT_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, lag(loaded_at) OVER w IS NOT NULL AND {' AND '.join(f'{c} IS NOT DISTINCT FROM lag({c}) OVER w' for c in CONTENT)} AS same
  FROM (SELECT DISTINCT ON (fact_id, loaded_at) * FROM billing_facts)
  WINDOW w AS (PARTITION BY fact_id ORDER BY loaded_at)
)
SELECT fact_id, {', '.join(CONTENT)}, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY fact_id ORDER BY loaded_at) AS valid_to
FROM v WHERE NOT same
"""
