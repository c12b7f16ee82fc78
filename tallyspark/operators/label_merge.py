"""The fact feed with spelling variants of its labels merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import canonical_label
from tallyspark.operators.quality import LABEL_COLUMNS
from tallyspark.session import materialize, run_folder
from tallyspark.sources.sinks import write_table
from tallyspark.sources.tables import FACT_COLUMNS, read_billing_facts


def label_replacements(facts: DataFrame) -> DataFrame:
    """column_name, raw_value, merged: for each label to replace, the most frequent spelling of its variants.

    Of equally frequent spellings the first in code point order is taken.  Only
    counts of distinct labels are compared, so a frequent label costs one row.
    """
    labels = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in LABEL_COLUMNS))).alias("label")
    counts = facts.select(*LABEL_COLUMNS).groupBy(*LABEL_COLUMNS).count().select("count", labels).select("label.*", "count")
    counts = counts.filter("raw_value is not null").groupBy("column_name", "raw_value").agg(F.sum("count").alias("rows"))
    counts = counts.withColumn("canonical", canonical_label(F.col("raw_value")))
    best = counts.groupBy("column_name", "canonical").agg(F.min(F.struct((-F.col("rows")).alias("rank"), "raw_value")).alias("best"))
    merged = counts.join(best, ["column_name", "canonical"]).select("column_name", "raw_value", F.col("best.raw_value").alias("merged"))
    return merged.filter("raw_value != merged")


def merge_labels(facts: DataFrame) -> DataFrame:
    """All facts, as often as delivered, with every segment, type and subtype in its most frequent spelling.

    The list of replacements is written first, so Spark knows its size and sends
    it to the executors only where it is small.
    """
    replacements = materialize(label_replacements(facts), "label-replacements")
    for column in LABEL_COLUMNS:
        mine = replacements.filter(F.col("column_name") == column).select(F.col("raw_value").alias(column), "merged")
        facts = facts.join(mine, column, "left").withColumn(column, F.coalesce("merged", column)).drop("merged")
    return facts.select(*FACT_COLUMNS)


def write_merged_facts(spark: SparkSession, facts: DataFrame, destination: str) -> DataFrame:
    """Write the merged facts as a table at `destination`; returns the table."""
    return spark.read.parquet(write_table(merge_labels(facts), destination))


def merged_label_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_merged_facts(spark, read_billing_facts(spark, tables_dir), run_folder(spark, "merged_label_facts"))


# ---------------------------------------------------------------- the same result in SQL (DuckDB), for the tests

def _best_sql(column: str) -> str:
    """Each delivered spelling with the one that replaces it."""
    return f"""(
  SELECT raw, first_value(raw) OVER (PARTITION BY lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) ORDER BY n DESC, raw) AS merged
  FROM (SELECT {column} AS raw, count(*) AS n FROM billing_facts WHERE {column} IS NOT NULL GROUP BY ALL))"""


MERGED_LABEL_FACTS_SQL = f"""
SELECT fact_id, bill_date, s.merged AS segment, period, t.merged AS bill_type, u.merged AS subtype, value, loaded_at
FROM billing_facts f
LEFT JOIN {_best_sql("segment")} s ON f.segment = s.raw
LEFT JOIN {_best_sql("bill_type")} t ON f.bill_type = t.raw
LEFT JOIN {_best_sql("subtype")} u ON f.subtype = u.raw
"""
