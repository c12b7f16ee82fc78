"""Series columns that came or went between revisions of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.revisions import REVISION_FILES_SQL, compared_files
from tallyspark.plans.sheets import LAYOUT, SHEET_SERIES_SQL, SheetLayout, sheet_series, sheet_validation
from tallyspark.sources.tables import read_sheet_records, read_sheets

SERIES = ["label", "bill_type", "subtype"]


def sheet_layout_drift(sheets: DataFrame, records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """Series whose number of columns differs between consecutive valid revisions of a name.

    Columns that changed places, and amounts, make no difference.  A renamed
    column is one series removed and one added.
    """
    files = compared_files(sheets, sheet_validation(sheets, records, layout).select("sheet_id").distinct())
    series = sheet_series(records.join(files, "sheet_id", "left_semi"), layout).join(files, "sheet_id")
    columns = series.select("sheet_name", *SERIES, F.inline("roles")).groupBy("sheet_name", "revision", "previous_revision", *SERIES)
    counted = columns.agg(F.count_if(~F.col("is_new")).alias("old_columns"), F.count_if("is_new").alias("new_columns"))
    change = F.when(F.col("new_columns") > F.col("old_columns"), "added").otherwise("removed")
    return counted.filter("old_columns != new_columns").select(
        "sheet_name", "revision", *SERIES, change.alias("change"), "previous_revision", "old_columns", "new_columns"
    )


def sheet_layout_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_layout_drift(read_sheets(spark, tables_dir), read_sheet_records(spark, tables_dir))


# The same result in SQL (DuckDB), for the tests.
SHEET_LAYOUT_DRIFT_SQL = f"""
WITH r AS ({REVISION_FILES_SQL}),
p AS (SELECT *, lag(revision) OVER w AS previous_revision, lag(sheet_id) OVER w AS previous_id
      FROM r WINDOW w AS (PARTITION BY sheet_name ORDER BY revision)),
c AS (
  SELECT sheet_name, revision, previous_revision, label, bill_type, subtype, 0 AS old, 1 AS new
  FROM p JOIN ({SHEET_SERIES_SQL}) s ON s.sheet_id = p.sheet_id WHERE previous_id IS NOT NULL
  UNION ALL
  SELECT sheet_name, revision, previous_revision, label, bill_type, subtype, 1, 0
  FROM p JOIN ({SHEET_SERIES_SQL}) s ON s.sheet_id = p.previous_id
)
SELECT sheet_name, revision, label, bill_type, subtype, CASE WHEN sum(new) > sum(old) THEN 'added' ELSE 'removed' END AS change,
       previous_revision, CAST(sum(old) AS BIGINT) AS old_columns, CAST(sum(new) AS BIGINT) AS new_columns
FROM c GROUP BY sheet_name, revision, previous_revision, label, bill_type, subtype HAVING sum(old) <> sum(new)
"""
