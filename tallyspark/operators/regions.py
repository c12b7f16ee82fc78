"""Billings by sales region and country, as labels were assigned at the billing date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import month_start
from tallyspark.operators.facts import CURRENT_FACTS_SQL, current_facts, has_value
from tallyspark.session import materialize, run_folder
from tallyspark.sources.sinks import write_table
from tallyspark.sources.tables import read_billing_facts, read_table_file


def assigned_billings(facts: DataFrame, assignments: DataFrame) -> DataFrame:
    """(label, bill_date, facts, Billings, assignment): sums of current facts with the assignment that applied.

    An assignment applies to its label, exactly as written, from valid_from to
    the label's next one; of several for one date the last recorded counts.
    Facts without label, date or assignment have a null one.

    Facts are summed per label and date first, so that the search for each
    date's assignment sees a row per date of a label, not its facts.
    """
    current = current_facts(facts, ["bill_date", "subtype", "value"]).filter(has_value())
    sums = current.groupBy(F.col("subtype").alias("label"), F.col("bill_date").alias("at")).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("value").alias("Billings")
    )
    latest = F.max_by(F.struct("region", "country"), F.struct("recorded_at", "assignment_id"))
    valid = assignments.filter("label is not null and valid_from is not null")
    valid = valid.groupBy("label", F.col("valid_from").alias("at")).agg(latest.alias("assignment"))
    timeline = sums.unionByName(valid, allowMissingColumns=True)
    until = Window.partitionBy("label").orderBy("at", F.col("assignment").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    dated = timeline.withColumn("assignment", F.last("assignment", ignorenulls=True).over(until)).filter("facts is not null")
    return dated.withColumnRenamed("at", "bill_date")


def region_billings(assigned: DataFrame) -> DataFrame:
    """Number and sum of facts per region, country and month; those without an assignment apart."""
    return assigned.groupBy(
        F.col("assignment").isNotNull().alias("assigned"),
        F.col("assignment.region").alias("region"),
        F.col("assignment.country").alias("country"),
        month_start(F.col("bill_date")).alias("month"),
    ).agg(F.sum("facts").alias("facts"), F.sum("Billings").alias("Billings"))


def unassigned_labels(assigned: DataFrame) -> DataFrame:
    """Labels with facts that no assignment covers, with the number and sum of these facts."""
    open_facts = assigned.filter("assignment is null")
    return open_facts.groupBy("label").agg(F.sum("facts").alias("facts"), F.sum("Billings").alias("Billings"))


def write_region_report(spark: SparkSession, facts: DataFrame, assignments: DataFrame, destination: str) -> DataFrame:
    """Write the tables `regions` and `unassigned_labels` under `destination`; returns the first."""
    assigned = materialize(assigned_billings(facts, assignments), "assigned-billings")
    write_table(unassigned_labels(assigned), f"{destination}/unassigned_labels")
    return spark.read.parquet(write_table(region_billings(assigned), f"{destination}/regions"))


def region_billing_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    assignments = read_table_file(spark, tables_dir, "label_assignments")
    return write_region_report(spark, read_billing_facts(spark, tables_dir), assignments, run_folder(spark, "region_report"))


# The same result in SQL (DuckDB), for the tests.
REGION_BILLING_REPORT_SQL = f"""
WITH f AS (
  SELECT fact_id, subtype, bill_date, value FROM ({CURRENT_FACTS_SQL}) WHERE value IS NOT NULL AND NOT isnan(value)
), m AS (
  SELECT f.*, a.assignment_id IS NOT NULL AS assigned, a.region, a.country,
         row_number() OVER (PARTITION BY fact_id ORDER BY a.valid_from DESC, a.recorded_at DESC, a.assignment_id DESC) AS no
  FROM f LEFT JOIN label_assignments a ON a.label = f.subtype AND a.valid_from <= f.bill_date
)
SELECT assigned, region, country, CAST(date_trunc('month', bill_date) AS TIMESTAMP) AS month,
       count(*) AS facts, sum(value) AS "Billings"
FROM m WHERE no = 1 GROUP BY ALL
"""
