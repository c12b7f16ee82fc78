"""Report revisions: which delivered file represents each report name.

A report name (`sheet_name`) is delivered as revisions 1, 2, 3 ...; a
later revision restates the whole sheet, files may arrive out of order, and
some files are delivered twice.  The current file of a name is its highest
revision that passes validation; among equal revisions the latest export
wins, then the smallest sheet_id.  The choice is a max over a total order,
so applying files in any order, or one file twice, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import is_country_label, month_start
from tallyspark.operators.facts import current_facts, has_value
from tallyspark.plans import sheets as _sheet_sql
from tallyspark.plans.sheets import (
    FACT_COLUMNS,
    LAYOUT,
    SheetLayout,
    body_records,
    normalize,
    parse_dates,
    rejected_files,
    sheet_headers,
    sheet_validation,
)
from tallyspark.session import materialize, new_run_id, run_folder
from tallyspark.sources.sinks import latest_version, write_table
from tallyspark.sources.tables import read_billing_facts, read_sheet_records, read_sheets


def file_preference() -> F.Column:
    """Order of preference among files of one name: higher is better."""
    return F.struct(F.col("revision"), F.col("exported_at"), (-F.col("sheet_id")).alias("neg_id"))


def valid_files(sheets: DataFrame, rejected: DataFrame) -> DataFrame:
    return sheets.join(rejected.select("sheet_id"), "sheet_id", "left_anti")


def current_files(sheets: DataFrame, rejected: DataFrame) -> DataFrame:
    """(sheet_name, sheet_id, revision): the chosen file of every name with
    at least one valid file."""
    best = valid_files(sheets, rejected).groupBy("sheet_name").agg(
        F.max_by(F.struct("sheet_id", "revision"), file_preference()).alias("f")
    )
    return best.select("sheet_name", F.col("f.sheet_id").alias("sheet_id"), F.col("f.revision").alias("revision"))


CURRENT_FACT_COLUMNS = ["sheet_name", "revision", *FACT_COLUMNS]


def sheet_current_facts(sheets: DataFrame, records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """Facts of the current file of every report name, with sheet_name and
    revision.  Only the chosen files' records are exploded."""
    rejected = sheet_validation(sheets, records, layout).select("sheet_id").distinct()
    chosen = current_files(sheets, rejected)
    chosen_records = records.join(chosen.select("sheet_id"), "sheet_id", "left_semi")
    return normalize(chosen_records, None, layout).join(chosen, "sheet_id").select(*CURRENT_FACT_COLUMNS)


def merge_current_facts(master: DataFrame, master_files: DataFrame, incoming: DataFrame, incoming_files: DataFrame):
    """Upsert the facts of newly delivered valid files into a master table.

    `*_files` hold (sheet_name, sheet_id, revision, exported_at) of the files
    whose facts are in the matching fact table.  Per name the preferred file
    of both sides wins and all rows of the other files of that name go,
    including cells that became blank.  A file on both sides counts once.
    Returns (facts, files).
    """
    files = master_files.unionByName(incoming_files).dropDuplicates(["sheet_id"])
    winners = files.groupBy("sheet_name").agg(F.max_by(F.col("sheet_id"), file_preference()).alias("sheet_id")).select("sheet_id")
    held = winners.join(incoming_files, "sheet_id", "left_anti")
    facts = master.join(held, "sheet_id", "left_semi").unionByName(incoming.join(winners, "sheet_id", "left_semi"))
    return facts, files.join(winners, "sheet_id", "left_semi")


def write_current_sheets(
    spark: SparkSession, sheets: DataFrame, records: DataFrame, destination: str, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Merge delivered files into the master fact table at `destination`; returns the table as it is then.

    The list of files is written after the facts, under the same version, so a
    run that stops in between leaves the earlier table in place.
    """
    rejected = materialize(sheet_validation(sheets, records, layout).select("sheet_id").distinct(), "rejected-files")
    chosen = current_files(sheets, rejected).select("sheet_id")
    files = materialize(sheets.join(chosen, "sheet_id", "left_semi").select("sheet_name", "sheet_id", "revision", "exported_at"), "current-files")
    facts = normalize(records.join(files.select("sheet_id"), "sheet_id", "left_semi"), None, layout)
    facts = facts.join(files, "sheet_id").select(*CURRENT_FACT_COLUMNS)
    stored = latest_version(spark, f"{destination}/files")
    if stored:
        master = spark.read.parquet(f"{destination}/facts/{stored.rsplit('/', 1)[1]}")
        facts, files = merge_current_facts(master, spark.read.parquet(stored), facts, files)
    version = new_run_id()
    written = write_table(facts.select(*CURRENT_FACT_COLUMNS), f"{destination}/facts", version=version)
    write_table(files, f"{destination}/files", version=version)
    return spark.read.parquet(written)


def revision_history(sheets: DataFrame, records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """Per report name: files, revisions, export span, the current file and
    how many files arrived after a file of the same name with a higher
    revision."""
    rejected = sheet_validation(sheets, records, layout).select("sheet_id").distinct()
    chosen = current_files(sheets, rejected).select(
        "sheet_name", F.col("revision").alias("current_revision"), F.col("sheet_id").alias("current_sheet_id")
    )
    # Highest revision among strictly earlier arrivals of the same name; the
    # window holds the files of one name (metadata rows, one per file).
    earlier = (
        Window.partitionBy("sheet_name")
        .orderBy(F.unix_micros("arrived_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = sheets.withColumn("prev_max_rev", F.max("revision").over(earlier)).withColumn(
        "late", F.coalesce(F.col("prev_max_rev") > F.col("revision"), F.lit(False))
    )
    summary = flagged.groupBy("sheet_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.countDistinct("revision").alias("revisions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.sum(F.col("late").cast("long")).alias("out_of_order_arrivals"),
    )
    return summary.join(chosen, "sheet_name", "left").select(
        "sheet_name",
        "files",
        "revisions",
        "first_exported_at",
        "last_exported_at",
        "current_revision",
        "current_sheet_id",
        "out_of_order_arrivals",
    )


def sheet_inventory(sheets: DataFrame, records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """One line per delivered file: shape, date range, fact count, validity."""
    problems = sheet_validation(sheets, records, layout)
    rejected = rejected_files(problems)
    widths = sheet_headers(records, layout).select("sheet_id", "width")
    bodies = body_records(records, layout).groupBy("sheet_id").agg(F.count(F.lit(1)).alias("body_records"))
    dates = (
        parse_dates(records, layout)
        .filter(F.col("valid") & F.col("bill_date").isNotNull())
        .groupBy("sheet_id")
        .agg(F.min("bill_date").alias("first_date"), F.max("bill_date").alias("last_date"))
    )
    facts = normalize(records, rejected, layout).groupBy("sheet_id").agg(F.count(F.lit(1)).alias("facts"))
    width = F.coalesce(F.col("width"), F.lit(0))
    return (
        sheets.select("sheet_id", "sheet_name", "revision")
        .join(widths, "sheet_id", "left")
        .join(bodies, "sheet_id", "left")
        .join(dates, "sheet_id", "left")
        .join(facts, "sheet_id", "left")
        .join(rejected.select("sheet_id", F.lit(False).alias("ok")), "sheet_id", "left")
        .select(
            "sheet_id",
            "sheet_name",
            "revision",
            width.cast("int").alias("width"),
            F.coalesce(F.col("body_records"), F.lit(0)).alias("body_records"),
            F.greatest(width - 2, F.lit(0)).cast("int").alias("series"),
            "first_date",
            "last_date",
            F.coalesce(F.col("facts"), F.lit(0)).alias("facts"),
            F.coalesce(F.col("ok"), F.lit(True)).alias("valid"),
        )
    )


SERIES_KEY = ["segment", "period", "bill_type", "subtype"]


def series_catalog(current: DataFrame) -> DataFrame:
    """Per series (segment, period, bill_type, subtype; nulls form their own
    key): reports carrying it, facts, date span and billings."""
    return current.groupBy(*SERIES_KEY).agg(
        F.countDistinct("sheet_name").alias("reports"),
        F.count(F.lit(1)).alias("facts"),
        F.min("bill_date").alias("first_date"),
        F.max("bill_date").alias("last_date"),
        F.sum("value").alias("billings"),
    )


def market_total_reconciliation(current: DataFrame) -> DataFrame:
    """Market Total column against the sum of country columns per sheet,
    segment, period and date."""
    keys = ["sheet_name", "segment", "period", "bill_date"]
    market = (F.col("bill_type") == "Market") & (F.col("subtype") == "Total")
    countries = (F.col("bill_type") == "Countries") & is_country_label(F.col("subtype"))
    out = (
        current.filter(F.col("segment").isNotNull() & F.col("period").isNotNull() & F.col("bill_date").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(F.when(market, F.col("value"))).alias("market_total"),
            F.sum(F.when(countries, F.col("value"))).alias("countries_sum"),
        )
        .filter(F.col("market_total").isNotNull() | F.col("countries_sum").isNotNull())
    )
    return out.withColumn("difference", F.col("market_total") - F.col("countries_sum"))


def redelivered_sheets(sheets: DataFrame, records: DataFrame) -> DataFrame:
    """Names and revisions delivered as two or more files, and whether all
    copies hold exactly the same records.

    Identity is exact: every distinct (record_no, cells) of the group must
    occur in all of its files.  Only the records of repeated deliveries are
    read, and they are grouped by content, never collected per file.
    """
    groups = sheets.groupBy("sheet_name", "revision").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    ).filter(F.col("files") >= 2)
    members = sheets.select("sheet_id", "sheet_name", "revision").join(
        groups.select("sheet_name", "revision", "files"), ["sheet_name", "revision"]
    )
    contents = (
        records.join(members, "sheet_id")
        .groupBy("sheet_name", "revision", "files", "record_no", "cells")
        .agg(F.countDistinct("sheet_id").alias("holders"))
        .groupBy("sheet_name", "revision")
        .agg(F.min(F.col("holders") == F.col("files")).alias("identical"))
    )
    return groups.join(contents, ["sheet_name", "revision"], "left").select(
        "sheet_name",
        "revision",
        "files",
        # Copies without any record are identical to each other.
        F.coalesce(F.col("identical"), F.lit(True)).alias("identical"),
        "first_arrived_at",
        "last_arrived_at",
    )


DIFF_KEY = ["segment", "period", "bill_type", "subtype", "bill_date"]


def compared_files(sheets: DataFrame, rejected: DataFrame) -> DataFrame:
    """(sheet_name, sheet_id, roles): one valid file per revision, for names with several.

    Each revision is compared with the valid one before it.  A role names the
    revision, the previous one and whether this file is the new side; most
    files are the new side once and the old side of the next revision.
    """
    per_rev = (
        valid_files(sheets, rejected)
        .groupBy("sheet_name", "revision")
        .agg(F.max_by(F.col("sheet_id"), F.struct(F.col("exported_at"), -F.col("sheet_id"))).alias("sheet_id"))
    )
    by_revision = Window.partitionBy("sheet_name").orderBy("revision")

    def role(revision: F.Column, previous: F.Column, is_new: bool) -> F.Column:
        both = F.struct(revision.alias("revision"), previous.alias("previous_revision"), F.lit(is_new).alias("is_new"))
        return F.when(revision.isNotNull() & previous.isNotNull(), both)

    revision = F.col("revision")
    as_new = role(revision, F.lag("revision").over(by_revision), True)
    as_old = role(F.lead("revision").over(by_revision), revision, False)
    return per_rev.select("sheet_name", "sheet_id", F.array_compact(F.array(as_new, as_old)).alias("roles")).filter(F.size("roles") > 0)


def sheet_revision_diff(sheets: DataFrame, records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """Amounts that changed between consecutive valid revisions of a name.

    A file's cells count as new amounts of its revision and as old amounts of
    the next one, so a single grouping per (segment, period, bill_type,
    subtype, bill_date) compares them.
    """
    roles = compared_files(sheets, sheet_validation(sheets, records, layout).select("sheet_id").distinct())
    cells = normalize(records.join(roles, "sheet_id", "left_semi"), None, layout).join(roles, "sheet_id")
    cells = cells.select("sheet_name", *DIFF_KEY, "value", F.inline("roles"))

    def total(side: F.Column) -> F.Column:
        # added in order of size, so that moved cells of equal amounts give equal sums; a key has few cells in one file
        amounts = F.array_sort(F.collect_list(F.when(side, F.col("value"))))
        return F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0.0), lambda so_far, v: so_far + v))

    out = cells.groupBy("sheet_name", "revision", *DIFF_KEY).agg(
        total(~F.col("is_new")).alias("old_value"), total(F.col("is_new")).alias("new_value")
    )
    return out.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, tables_dir: str):
    return read_sheets(spark, tables_dir), read_sheet_records(spark, tables_dir)


def sheet_current_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new master table from these files alone; `write_current_sheets` merges further ones into it."""
    return write_current_sheets(spark, *_tables(spark, tables_dir), run_folder(spark, "current_sheets"))


def revision_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_history(*_tables(spark, tables_dir))


def sheet_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_inventory(*_tables(spark, tables_dir))


def series_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_catalog(sheet_current_facts(*_tables(spark, tables_dir)))


def market_total_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_total_reconciliation(sheet_current_facts(*_tables(spark, tables_dir)))


def redelivered_sheets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivered_sheets(*_tables(spark, tables_dir))


def sheet_revision_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_revision_diff(*_tables(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests

_REJECTED = f"SELECT DISTINCT sheet_id FROM ({_sheet_sql.SHEET_VALIDATION_SQL})"
_CHOSEN = f"""
SELECT sheet_name, sheet_id, revision FROM (
  SELECT *, row_number() OVER (PARTITION BY sheet_name ORDER BY revision DESC, exported_at DESC, sheet_id ASC) AS rn
  FROM sheets WHERE sheet_id NOT IN ({_REJECTED})
) WHERE rn = 1
"""
SHEET_CURRENT_FACTS_SQL = f"""
SELECT c.sheet_name, c.revision, f.* FROM ({_sheet_sql.SHEET_NORMALIZE_SQL}) f JOIN ({_CHOSEN}) c USING (sheet_id)
"""
REVISION_HISTORY_SQL = f"""
WITH f AS (
  SELECT s.*, (SELECT max(e.revision) FROM sheets e
               WHERE e.sheet_name = s.sheet_name AND e.arrived_at < s.arrived_at) AS prev_max
  FROM sheets s
)
SELECT sheet_name, count(*) AS files, count(DISTINCT f.revision) AS revisions,
       min(f.exported_at) AS first_exported_at, max(f.exported_at) AS last_exported_at,
       any_value(c.revision) AS current_revision, any_value(c.sheet_id) AS current_sheet_id,
       sum(CASE WHEN prev_max > f.revision THEN 1 ELSE 0 END) AS out_of_order_arrivals
FROM f LEFT JOIN ({_CHOSEN}) c USING (sheet_name)
GROUP BY sheet_name
"""
SHEET_INVENTORY_SQL = f"""
WITH w AS (SELECT sheet_id, width FROM ({_sheet_sql._WIDTHS_SQL})),
b AS (SELECT sheet_id, count(*) AS body_records FROM sheet_records WHERE record_no >= 7 GROUP BY sheet_id),
d AS (SELECT sheet_id, min(bill_date) AS first_date, max(bill_date) AS last_date
      FROM ({_sheet_sql.PARSE_DATES_SQL}) WHERE valid AND bill_date IS NOT NULL GROUP BY sheet_id),
n AS (SELECT sheet_id, count(*) AS facts FROM ({_sheet_sql.SHEET_NORMALIZE_SQL}) GROUP BY sheet_id),
r AS ({_REJECTED})
SELECT s.sheet_id, s.sheet_name, s.revision, CAST(coalesce(w.width, 0) AS INTEGER) AS width,
       coalesce(b.body_records, 0) AS body_records,
       CAST(greatest(coalesce(w.width, 0) - 2, 0) AS INTEGER) AS series,
       d.first_date, d.last_date, coalesce(n.facts, 0) AS facts,
       s.sheet_id NOT IN (SELECT sheet_id FROM r) AS valid
FROM sheets s LEFT JOIN w USING (sheet_id) LEFT JOIN b USING (sheet_id)
LEFT JOIN d USING (sheet_id) LEFT JOIN n USING (sheet_id)
"""
SERIES_CATALOG_SQL = f"""
SELECT segment, period, bill_type, subtype, count(DISTINCT sheet_name) AS reports, count(*) AS facts,
       min(bill_date) AS first_date, max(bill_date) AS last_date, sum(value) AS billings
FROM ({SHEET_CURRENT_FACTS_SQL}) GROUP BY segment, period, bill_type, subtype
"""
_COUNTRY = r"regexp_matches(subtype, '(^|[^\p{L}\p{N}_])[A-Z]{2}($|[^\p{L}\p{N}_])')"
MARKET_TOTAL_RECONCILIATION_SQL = f"""
SELECT *, market_total - countries_sum AS difference FROM (
  SELECT sheet_name, segment, period, bill_date,
         sum(CASE WHEN bill_type = 'Market' AND subtype = 'Total' THEN value END) AS market_total,
         sum(CASE WHEN bill_type = 'Countries' AND {_COUNTRY} THEN value END) AS countries_sum
  FROM ({SHEET_CURRENT_FACTS_SQL})
  WHERE segment IS NOT NULL AND period IS NOT NULL AND bill_date IS NOT NULL
  GROUP BY ALL
) WHERE market_total IS NOT NULL OR countries_sum IS NOT NULL
"""
REDELIVERED_SHEETS_SQL = """
WITH g AS (
  SELECT sheet_name, revision, count(*) AS files, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM sheets GROUP BY ALL HAVING count(*) >= 2
), c AS (
  SELECT s.sheet_name, s.revision, g.files, r.record_no, r.cells, count(DISTINCT r.sheet_id) AS holders
  FROM sheet_records r JOIN sheets s USING (sheet_id) JOIN g USING (sheet_name, revision)
  GROUP BY ALL
)
SELECT g.sheet_name, g.revision, g.files,
       coalesce((SELECT bool_and(holders = c.files) FROM c WHERE c.sheet_name = g.sheet_name AND c.revision = g.revision), TRUE) AS identical,
       g.first_arrived_at, g.last_arrived_at
FROM g
"""
REVISION_FILES_SQL = f"""
SELECT sheet_name, revision, sheet_id FROM (
  SELECT *, row_number() OVER (PARTITION BY sheet_name, revision ORDER BY exported_at DESC, sheet_id) AS rn
  FROM sheets WHERE sheet_id NOT IN ({_REJECTED})
) WHERE rn = 1
"""
SHEET_REVISION_DIFF_SQL = f"""
WITH v AS ({REVISION_FILES_SQL}), v2 AS (
  SELECT *, lag(revision) OVER (PARTITION BY sheet_name ORDER BY revision) AS prev_revision FROM v
), s AS (
  SELECT v2.sheet_name, v2.revision, v2.prev_revision, segment, period, bill_type, subtype, bill_date, sum(value) AS amount
  FROM ({_sheet_sql.SHEET_NORMALIZE_SQL}) f JOIN v2 USING (sheet_id) GROUP BY ALL
), pairs AS (SELECT sheet_name, revision, prev_revision FROM v2 WHERE prev_revision IS NOT NULL),
n AS (SELECT s.* FROM s JOIN pairs USING (sheet_name, revision)),
o AS (SELECT p.sheet_name, p.revision, s.segment, s.period, s.bill_type, s.subtype, s.bill_date, s.amount
      FROM s JOIN pairs p ON s.sheet_name = p.sheet_name AND s.revision = p.prev_revision)
SELECT coalesce(n.sheet_name, o.sheet_name) AS sheet_name, coalesce(n.revision, o.revision) AS revision,
       CASE WHEN n.sheet_name IS NOT NULL THEN n.segment ELSE o.segment END AS segment,
       CASE WHEN n.sheet_name IS NOT NULL THEN n.period ELSE o.period END AS period,
       CASE WHEN n.sheet_name IS NOT NULL THEN n.bill_type ELSE o.bill_type END AS bill_type,
       CASE WHEN n.sheet_name IS NOT NULL THEN n.subtype ELSE o.subtype END AS subtype,
       CASE WHEN n.sheet_name IS NOT NULL THEN n.bill_date ELSE o.bill_date END AS bill_date,
       o.amount AS old_value, n.amount AS new_value
FROM n FULL OUTER JOIN o
  ON n.sheet_name = o.sheet_name AND n.revision = o.revision
 AND n.segment IS NOT DISTINCT FROM o.segment AND n.period IS NOT DISTINCT FROM o.period
 AND n.bill_type IS NOT DISTINCT FROM o.bill_type AND n.subtype IS NOT DISTINCT FROM o.subtype
 AND n.bill_date IS NOT DISTINCT FROM o.bill_date
WHERE o.amount IS NULL OR n.amount IS NULL OR o.amount <> n.amount
"""


# ---------------------------------------------------------------- sheets against the feed

RECONCILE_KEY = ["segment", "period", "bill_type", "subtype", "month"]
CENT = 0.005


def sheet_feed_reconciliation(sheet_facts: DataFrame, feed_facts: DataFrame, tolerance: float = CENT) -> DataFrame:
    """Where the sheets and the fact feed disagree.

    Both sides are summed per (segment, period, bill_type, subtype, calendar
    month of bill_date), nulls being keys of their own: the sheet side from
    the current file of every report name, the feed side from the current
    version of every fact with a usable value.  One row per key present on
    one side only, or whose sums differ by more than `tolerance`.
    """
    def summed(df: DataFrame, name: str) -> DataFrame:
        return (
            df.filter(has_value())
            .withColumn("month", month_start(F.col("bill_date")))
            .groupBy(*RECONCILE_KEY)
            .agg(F.sum("value").alias(name))
        )

    s = summed(sheet_facts, "sheet_billings").alias("s")
    f = summed(current_facts(feed_facts), "feed_billings").alias("f")
    joined = s.join(f, [F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}")) for k in RECONCILE_KEY], "full_outer")
    present = F.col("s.sheet_billings").isNotNull()
    out = joined.select(
        *[F.when(present, F.col(f"s.{k}")).otherwise(F.col(f"f.{k}")).alias(k) for k in RECONCILE_KEY],
        F.col("s.sheet_billings").alias("sheet_billings"),
        F.col("f.feed_billings").alias("feed_billings"),
    ).withColumn("difference", F.col("sheet_billings") - F.col("feed_billings"))
    return out.filter(F.col("difference").isNull() | (F.abs(F.col("difference")) > tolerance))


def sheet_feed_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_feed_reconciliation(sheet_current_facts(*_tables(spark, tables_dir)), read_billing_facts(spark, tables_dir))


SHEET_FEED_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT segment, period, bill_type, subtype, date_trunc('month', bill_date)::TIMESTAMP AS month, sum(value) AS sheet_billings
  FROM ({SHEET_CURRENT_FACTS_SQL}) WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), f AS (
  SELECT segment, period, bill_type, subtype, date_trunc('month', bill_date)::TIMESTAMP AS month, sum(value) AS feed_billings
  FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) AS rn FROM billing_facts)
    WHERE rn = 1
  ) WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
)
SELECT
  CASE WHEN s.sheet_billings IS NOT NULL THEN s.segment ELSE f.segment END AS segment,
  CASE WHEN s.sheet_billings IS NOT NULL THEN s.period ELSE f.period END AS period,
  CASE WHEN s.sheet_billings IS NOT NULL THEN s.bill_type ELSE f.bill_type END AS bill_type,
  CASE WHEN s.sheet_billings IS NOT NULL THEN s.subtype ELSE f.subtype END AS subtype,
  CASE WHEN s.sheet_billings IS NOT NULL THEN s.month ELSE f.month END AS month,
  s.sheet_billings, f.feed_billings, s.sheet_billings - f.feed_billings AS difference
FROM s FULL OUTER JOIN f
  ON s.segment IS NOT DISTINCT FROM f.segment AND s.period IS NOT DISTINCT FROM f.period
 AND s.bill_type IS NOT DISTINCT FROM f.bill_type AND s.subtype IS NOT DISTINCT FROM f.subtype
 AND s.month IS NOT DISTINCT FROM f.month
WHERE s.sheet_billings IS NULL OR f.feed_billings IS NULL OR abs(s.sheet_billings - f.feed_billings) > 0.005
"""


def revision_restatement_summary(diff: DataFrame) -> DataFrame:
    """Per report name and revision, from `sheet_revision_diff`: how many
    amounts changed, appeared and vanished against the previous valid
    revision, and the net change of billings."""
    old, new = F.col("old_value"), F.col("new_value")
    return diff.groupBy("sheet_name", "revision").agg(
        F.count(F.when(old.isNotNull() & new.isNotNull(), 1)).alias("changed"),
        F.count(F.when(old.isNull(), 1)).alias("appeared"),
        F.count(F.when(new.isNull(), 1)).alias("vanished"),
        F.sum(F.coalesce(new, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))).alias("net_change"),
    )


def revision_restatement_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_restatement_summary(sheet_revision_diff(*_tables(spark, tables_dir)))


REVISION_RESTATEMENT_SUMMARY_SQL = f"""
SELECT sheet_name, revision,
       count(*) FILTER (WHERE old_value IS NOT NULL AND new_value IS NOT NULL) AS changed,
       count(*) FILTER (WHERE old_value IS NULL) AS appeared,
       count(*) FILTER (WHERE new_value IS NULL) AS vanished,
       sum(coalesce(new_value, 0) - coalesce(old_value, 0)) AS net_change
FROM ({SHEET_REVISION_DIFF_SQL}) GROUP BY sheet_name, revision
"""
