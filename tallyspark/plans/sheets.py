"""From delivered sheet files to long billing facts.

A sheet file is stored as `sheet_records` rows (sheet_id, record_no, cells):

* records 0-3 are a free-text preamble;
* record 4 holds series labels '<Segment> - <Period>' from cell 2 on,
  record 5 the Type (blank means "same as the column to the left"),
  record 6 the Subtype;
* records 7 on hold a date label in cell 0, an unused marker in cell 1 and
  amounts from cell 2 on.

Cell j of the three header records and of every body record belong to the
same series.  The header is small (three records per file), so the per-file
series description is built once and joined to the body records by
sheet_id; the body is never transposed, grouped or sorted as a whole, so a
file's records are processed wherever their Parquet splits are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    is_decimal_text,
    null_if_token,
    parse_date_label,
    parse_decimal,
    split_label,
)
from tallyspark.functions.labels import LABEL_DELIMITER
from tallyspark.session import new_run_id, table_folder
from tallyspark.sources.sinks import write_table
from tallyspark.sources.tables import read_sheet_records, read_sheets


@dataclass(frozen=True)
class SheetLayout:
    """Record and cell positions of the delivered sheet layout, and how its labels and dates are written."""

    label_record: int = 4
    type_record: int = 5
    subtype_record: int = 6
    first_body_record: int = 7
    first_series_cell: int = 2
    date_cell: int = 0
    # Leading untyped columns take the sheet's last type on body records
    # after the first one; False leaves them untyped.
    wrap_fill: bool = True
    label_delimiter: str = LABEL_DELIMITER
    # One date layout such as "d-MMM-yyyy"; None accepts the usual ones.
    date_format: str | None = None


LAYOUT = SheetLayout()


# ---------------------------------------------------------------- scan

def sheet_cells(records: DataFrame) -> DataFrame:
    """(sheet_id, record_no, col_idx, cell): every present cell, 0-based,
    missing-value tokens turned into nulls."""
    return records.select(
        "sheet_id", "record_no", F.posexplode("cells").alias("col_idx", "raw")
    ).select("sheet_id", "record_no", F.col("col_idx").cast("int").alias("col_idx"), null_if_token(F.col("raw")).alias("cell"))


def skip_preamble(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """Header and body records: record_no from the label record on."""
    return records.filter(F.col("record_no") >= layout.label_record).select("sheet_id", "record_no", "cells")


def sheet_headers(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """One row per file with its three header records and header width.

    width is the longest of the label, type and subtype records in cells.
    Files without any header record have no row.
    """
    def pick(no: int):
        return F.first(F.when(F.col("record_no") == no, F.col("cells")), ignorenulls=True)

    head = (
        records.filter(F.col("record_no").isin(layout.label_record, layout.type_record, layout.subtype_record))
        .groupBy("sheet_id")
        .agg(
            pick(layout.label_record).alias("labels"),
            pick(layout.type_record).alias("types"),
            pick(layout.subtype_record).alias("subtypes"),
        )
    )
    def size(c: str) -> F.Column:
        return F.coalesce(F.size(c), F.lit(0))

    return head.withColumn("width", F.greatest(size("labels"), size("types"), size("subtypes")).cast("int"))


def _series_positions(width: str, layout: SheetLayout) -> F.Column:
    first = layout.first_series_cell
    return F.when(F.col(width) > first, F.sequence(F.lit(first), F.col(width) - 1)).otherwise(
        F.array().cast("array<int>")
    )


def sheet_series(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """(sheet_id, col_idx, label, segment, period, raw_type, bill_type,
    subtype, wrapped_type): one row per series column of each file.

    bill_type fills a blank type from the nearest typed column to the left;
    wrapped_type also gives leading untyped columns the file's last type,
    which is what body records after the first one carry.  The window runs
    over one file's header columns only.
    """
    head = sheet_headers(records, layout).select(
        "sheet_id", "labels", "types", "subtypes", F.explode(_series_positions("width", layout)).alias("col_idx")
    )
    label = null_if_token(F.get(F.col("labels"), F.col("col_idx")))
    segment, period, _ = split_label(label, layout.label_delimiter)
    series = head.select(
        "sheet_id",
        F.col("col_idx").cast("int").alias("col_idx"),
        label.alias("label"),
        segment.alias("segment"),
        period.alias("period"),
        null_if_token(F.get(F.col("types"), F.col("col_idx"))).alias("raw_type"),
        null_if_token(F.get(F.col("subtypes"), F.col("col_idx"))).alias("subtype"),
    )
    left = Window.partitionBy("sheet_id").orderBy("col_idx")
    whole = left.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.last("raw_type", ignorenulls=True).over(left.rowsBetween(Window.unboundedPreceding, 0))
    last_type = F.last("raw_type", ignorenulls=True).over(whole)
    return (
        series.withColumn("bill_type", filled)
        .withColumn("wrapped_type", F.coalesce(F.col("bill_type"), last_type))
        .select("sheet_id", "col_idx", "label", "segment", "period", "raw_type", "bill_type", "subtype", "wrapped_type")
    )


def split_labels(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """(label, segment, period, parts) for every distinct series label."""
    labels = (
        sheet_cells(records.filter(F.col("record_no") == layout.label_record))
        .filter((F.col("col_idx") >= layout.first_series_cell) & F.col("cell").isNotNull())
        .select(F.col("cell").alias("label"))
        .distinct()
    )
    segment, period, parts = split_label(F.col("label"), layout.label_delimiter)
    return labels.select("label", segment.alias("segment"), period.alias("period"), parts.cast("int").alias("parts"))


# ---------------------------------------------------------------- body

def body_records(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """Body records with their date label (null tokens applied)."""
    return records.filter(F.col("record_no") >= layout.first_body_record).select(
        "sheet_id",
        "record_no",
        "cells",
        null_if_token(F.get(F.col("cells"), layout.date_cell)).alias("date_text"),
    )


def parse_dates(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """(sheet_id, record_no, date_text, bill_date, valid) per body record."""
    body = body_records(records, layout)
    parsed = parse_date_label(F.col("date_text"), layout.date_format)
    return body.select(
        "sheet_id",
        "record_no",
        "date_text",
        parsed.alias("bill_date"),
        (F.col("date_text").isNull() | parsed.isNotNull()).alias("valid"),
    )


def unpivot_cells(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """(sheet_id, record_no, col_idx, date_text, cell): one row per body
    record and series column of the file's header width, blank cells kept."""
    widths = sheet_headers(records, layout).select("sheet_id", "width")
    body = body_records(records, layout).join(widths, "sheet_id")
    return body.select(
        "sheet_id", "record_no", "date_text", "cells", F.explode(_series_positions("width", layout)).alias("col_idx")
    ).select(
        "sheet_id",
        "record_no",
        F.col("col_idx").cast("int").alias("col_idx"),
        "date_text",
        null_if_token(F.get(F.col("cells"), F.col("col_idx"))).alias("cell"),
    )


def _series_arrays(records: DataFrame, layout: SheetLayout) -> DataFrame:
    """Per file: its series as one array ordered by col_idx plus its first
    body record number.

    The array runs to the file's widest body record: cells past the header
    have no label and no subtype, and the type to their left.
    """
    series = sheet_series(records, layout)
    packed = series.groupBy("sheet_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("col_idx", "segment", "period", "bill_type", "wrapped_type", "subtype")
            )
        ).alias("series")
    )
    first_body = (
        records.filter(F.col("record_no") >= layout.first_body_record)
        .groupBy("sheet_id")
        .agg(F.min("record_no").alias("first_body"), F.max(F.size("cells")).alias("widest"))
    )
    first = layout.first_series_cell
    end = F.coalesce(F.element_at("series", -1)["col_idx"] + 1, F.lit(first))
    last_type = F.element_at("series", -1)["bill_type"]
    none = F.lit(None).cast("string")
    past = F.transform(
        F.sequence(end, F.col("widest") - 1),
        lambda i: F.struct(
            i.alias("col_idx"), none.alias("segment"), none.alias("period"),
            last_type.alias("bill_type"), last_type.alias("wrapped_type"), none.alias("subtype"),
        ),
    )
    known = F.coalesce("series", F.array().cast(packed.schema["series"].dataType))
    series = F.when(F.col("widest") > end, F.concat(known, past)).otherwise(known)
    return first_body.join(packed, "sheet_id", "left").select("sheet_id", series.alias("series"), "first_body")


def _body_series_cells(records: DataFrame, layout: SheetLayout) -> DataFrame:
    """Body cells in series columns, with their series attributes."""
    body = body_records(records, layout).join(_series_arrays(records, layout), "sheet_id")
    # The date label is parsed once per record, before the record is
    # exploded into its series cells.
    exploded = body.select(
        "sheet_id",
        "record_no",
        "date_text",
        parse_date_label(F.col("date_text"), layout.date_format).alias("bill_date"),
        "cells",
        "first_body",
        F.explode("series").alias("s"),
    )
    on_first = F.lit(True) if not layout.wrap_fill else F.col("record_no") == F.col("first_body")
    return exploded.select(
        "sheet_id",
        "record_no",
        F.col("s.col_idx").alias("col_idx"),
        "date_text",
        "bill_date",
        null_if_token(F.get(F.col("cells"), F.col("s.col_idx"))).alias("cell"),
        F.col("s.segment").alias("segment"),
        F.col("s.period").alias("period"),
        F.when(on_first, F.col("s.bill_type")).otherwise(F.col("s.wrapped_type")).alias("bill_type"),
        F.col("s.subtype").alias("subtype"),
    )


def forward_fill_type(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """(sheet_id, record_no, col_idx, bill_type) for every body cell under the file's header."""
    series = sheet_series(records, layout).select("sheet_id", "col_idx", "bill_type", "wrapped_type")
    body = body_records(records, layout).select("sheet_id", "record_no")
    first = body.groupBy("sheet_id").agg(F.min("record_no").alias("first_body"))
    on_first = (F.col("record_no") == F.col("first_body")) | F.lit(not layout.wrap_fill)
    filled = F.when(on_first, F.col("bill_type")).otherwise(F.col("wrapped_type")).alias("bill_type")
    return body.join(first, "sheet_id").join(series, "sheet_id").select("sheet_id", "record_no", "col_idx", filled)


def cast_values(records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """(sheet_id, record_no, col_idx, cell, value, valid) for every present,
    non-missing body amount cell."""
    cells = sheet_cells(body_records(records, layout).select("sheet_id", "record_no", "cells")).filter(
        (F.col("col_idx") >= layout.first_series_cell) & F.col("cell").isNotNull()
    )
    return cells.select(
        "sheet_id",
        "record_no",
        "col_idx",
        "cell",
        parse_decimal(F.col("cell")).alias("value"),
        F.coalesce(is_decimal_text(F.col("cell")), F.lit(False)).alias("valid"),
    )


# ---------------------------------------------------------------- validation

PROBLEM_COLUMNS = ["sheet_id", "record_no", "col_idx", "cell", "problem"]


def sheet_validation(sheets: DataFrame, records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """(sheet_id, record_no, col_idx, cell, problem): every cell or label
    that makes a file unusable.

    'label': a series label with two or more ' - ' delimiters;
    'amount': a non-missing body cell from position 2 that is no plain number;
    'date': a non-missing date label that parses in none of the formats;
    'layout': the file has no subtype record (record_no 6).

    Label, date and amount checks share one pass over the exploded label
    and body records; only the layout check reads the subtype records.
    """
    no, col, cell = F.col("record_no"), F.col("col_idx"), F.col("cell")
    in_body = no >= layout.first_body_record
    problem = (
        F.when(cell.isNull(), F.lit(None).cast("string"))
        .when(
            (no == layout.label_record) & (col >= layout.first_series_cell) & (split_label(cell, layout.label_delimiter)[2] >= 3),
            F.lit("label"),
        )
        .when(in_body & (col == layout.date_cell) & parse_date_label(cell, layout.date_format).isNull(), F.lit("date"))
        .when(
            in_body & (col >= layout.first_series_cell) & ~F.coalesce(is_decimal_text(cell), F.lit(False)),
            F.lit("amount"),
        )
    )
    checked = sheet_cells(records.filter((F.col("record_no") == layout.label_record) | (F.col("record_no") >= layout.first_body_record)))
    cells = checked.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    with_subtypes = records.filter(F.col("record_no") == layout.subtype_record).select("sheet_id")
    layouts = sheets.select("sheet_id").join(with_subtypes, "sheet_id", "left_anti").select(
        "sheet_id",
        F.lit(layout.subtype_record).alias("record_no"),
        F.lit(None).cast("int").alias("col_idx"),
        F.lit(None).cast("string").alias("cell"),
        F.lit("layout").alias("problem"),
    )
    return cells.select(*PROBLEM_COLUMNS).unionByName(layouts).select(
        "sheet_id",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("col_idx").cast("int").alias("col_idx"),
        "cell",
        "problem",
    )


def rejected_files(problems: DataFrame) -> DataFrame:
    """(sheet_id, problems, reasons): one row per file with a problem."""
    return problems.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("problems"), F.array_sort(F.collect_set("problem")).alias("reasons")
    )


def write_validation(
    spark: SparkSession, sheets: DataFrame, records: DataFrame, destination: str, layout: SheetLayout = LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Write every problem to `problems` and the files to leave out, with their reasons, to `rejected`; returns both."""
    version = new_run_id()
    problems = spark.read.parquet(write_table(sheet_validation(sheets, records, layout), f"{destination}/problems", version=version))
    rejected = spark.read.parquet(write_table(rejected_files(problems), f"{destination}/rejected", version=version))
    return problems, rejected


# ---------------------------------------------------------------- normalize

FACT_COLUMNS = ["sheet_id", "record_no", "col_idx", "bill_date", "segment", "period", "bill_type", "subtype", "value"]


def normalize(records: DataFrame, rejected: DataFrame | None = None, layout: SheetLayout = LAYOUT) -> DataFrame:
    """Long facts: one row per body series cell with a non-missing amount.

    Files listed in `rejected` (a DataFrame with sheet_id) yield no rows;
    they are removed before any body cell is exploded.
    """
    if rejected is not None:
        records = records.join(rejected.select("sheet_id"), "sheet_id", "left_anti")
    cells = _body_series_cells(records, layout).filter(F.col("cell").isNotNull())
    return cells.select(
        "sheet_id",
        "record_no",
        "col_idx",
        "bill_date",
        "segment",
        "period",
        "bill_type",
        "subtype",
        parse_decimal(F.col("cell")).alias("value"),
    )


def normalize_sheets(sheets: DataFrame, records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """Validate every file, then normalize the files that pass."""
    return normalize(records, sheet_validation(sheets, records, layout), layout)


def write_normalized_sheets(
    spark: SparkSession, sheets: DataFrame, records: DataFrame, destination: str, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Validate every file, list those left out, then write the facts of the others to `facts`; returns the facts."""
    _, rejected = write_validation(spark, sheets, records, destination, layout)
    return spark.read.parquet(write_table(normalize(records, rejected, layout), f"{destination}/facts"))


# ---------------------------------------------------------------- jobs

def sheet_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_cells(read_sheet_records(spark, tables_dir))


def skip_preamble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skip_preamble(read_sheet_records(spark, tables_dir))


def sheet_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_series(read_sheet_records(spark, tables_dir)).drop("wrapped_type")


def split_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_labels(read_sheet_records(spark, tables_dir))


def forward_fill_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forward_fill_type(read_sheet_records(spark, tables_dir))


def unpivot_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_cells(read_sheet_records(spark, tables_dir))


def cast_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_values(read_sheet_records(spark, tables_dir))


def parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dates(read_sheet_records(spark, tables_dir))


def sheet_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    destination = table_folder(spark, "sheet_validation", tables_dir)
    return write_validation(spark, read_sheets(spark, tables_dir), read_sheet_records(spark, tables_dir), destination)[0]


def sheet_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    destination = table_folder(spark, "sheet_facts", tables_dir)
    return write_normalized_sheets(spark, read_sheets(spark, tables_dir), read_sheet_records(spark, tables_dir), destination)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests

_TOKENS = (
    "'NA', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan'"
)


def _tok(expr: str) -> str:
    return f"CASE WHEN {expr} = '' OR {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END"


_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _date_sql(t: str) -> str:
    iso = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
    slash = r"'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    abbr = r"'^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$'"
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

    def mk(y: str, m: str, d: str) -> str:
        return (
            f"CASE WHEN {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
            f"AND {d} <= day(last_day(make_date({y}, {m}, 1))) "
            f"THEN make_date({y}, {m}, {d})::TIMESTAMP END"
        )

    a = f"CAST(regexp_extract({t}, {slash}, 1) AS INTEGER)"
    b = f"CAST(regexp_extract({t}, {slash}, 2) AS INTEGER)"
    y = f"CAST(regexp_extract({t}, {slash}, 3) AS INTEGER)"
    mon = f"list_position({months}, lower(regexp_extract({t}, {abbr}, 2)))"
    return f"""CASE
  WHEN regexp_matches({t}, {iso}) THEN {mk(f"CAST(substr({t}, 1, 4) AS INTEGER)", f"CAST(substr({t}, 6, 2) AS INTEGER)", f"CAST(substr({t}, 9, 2) AS INTEGER)")}
  WHEN regexp_matches({t}, {slash}) THEN coalesce({mk(y, a, b)}, {mk(y, b, a)})
  WHEN regexp_matches({t}, {abbr}) AND {mon} > 0 THEN {mk(f"2000 + CAST(regexp_extract({t}, {abbr}, 3) AS INTEGER)", mon, f"CAST(regexp_extract({t}, {abbr}, 1) AS INTEGER)")}
END"""


SHEET_SCAN_SQL = f"""
SELECT sheet_id, record_no, CAST(i - 1 AS INTEGER) AS col_idx, {_tok('c')} AS cell
FROM (SELECT sheet_id, record_no, unnest(cells) AS c, unnest(generate_series(1, len(cells))) AS i
      FROM sheet_records)
"""
SKIP_PREAMBLE_SQL = "SELECT sheet_id, record_no, cells FROM sheet_records WHERE record_no >= 4"
_HEADERS_SQL = """
SELECT sheet_id,
       any_value(cells) FILTER (WHERE record_no = 4) AS labels,
       any_value(cells) FILTER (WHERE record_no = 5) AS types,
       any_value(cells) FILTER (WHERE record_no = 6) AS subtypes
FROM sheet_records WHERE record_no IN (4, 5, 6) GROUP BY sheet_id
"""
_WIDTHS_SQL = f"""
SELECT sheet_id, labels, types, subtypes,
       CAST(greatest(coalesce(len(labels), 0), coalesce(len(types), 0), coalesce(len(subtypes), 0)) AS INTEGER) AS width
FROM ({_HEADERS_SQL})
"""
_SERIES_BASE_SQL = f"""
SELECT sheet_id, col_idx, label,
       string_split(label, ' - ')[1] AS segment, string_split(label, ' - ')[2] AS period,
       raw_type, subtype
FROM (
  SELECT sheet_id, CAST(col_idx AS INTEGER) AS col_idx,
         {_tok('labels[col_idx + 1]')} AS label,
         {_tok('types[col_idx + 1]')} AS raw_type,
         {_tok('subtypes[col_idx + 1]')} AS subtype
  FROM (SELECT *, unnest(generate_series(2, width - 1)) AS col_idx FROM ({_WIDTHS_SQL}) WHERE width > 2)
)
"""
_SERIES_FILLED_SQL = f"""
SELECT *,
  last_value(raw_type IGNORE NULLS) OVER (PARTITION BY sheet_id ORDER BY col_idx
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bill_type,
  last_value(raw_type IGNORE NULLS) OVER (PARTITION BY sheet_id ORDER BY col_idx
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_type
FROM ({_SERIES_BASE_SQL})
"""
SHEET_SERIES_SQL = f"""
SELECT sheet_id, col_idx, label, segment, period, raw_type, bill_type, subtype FROM ({_SERIES_FILLED_SQL})
"""
SPLIT_LABEL_SQL = f"""
SELECT label, string_split(label, ' - ')[1] AS segment, string_split(label, ' - ')[2] AS period,
       CAST(len(string_split(label, ' - ')) AS INTEGER) AS parts
FROM (SELECT DISTINCT cell AS label FROM ({SHEET_SCAN_SQL}) WHERE record_no = 4 AND col_idx >= 2 AND cell IS NOT NULL)
"""
_BODY_SQL = f"SELECT sheet_id, record_no, cells, {_tok('cells[1]')} AS date_text FROM sheet_records WHERE record_no >= 7"
UNPIVOT_CELLS_SQL = f"""
SELECT b.sheet_id, b.record_no, CAST(col_idx AS INTEGER) AS col_idx, b.date_text, {_tok('b.cells[col_idx + 1]')} AS cell
FROM (SELECT b.*, unnest(generate_series(2, w.width - 1)) AS col_idx
      FROM ({_BODY_SQL}) b JOIN ({_WIDTHS_SQL}) w USING (sheet_id) WHERE w.width > 2) b
"""
_BODY_SERIES_SQL = f"""
SELECT b.sheet_id, b.record_no, s.col_idx, b.date_text, {_tok('b.cells[s.col_idx + 1]')} AS cell,
       s.segment, s.period, s.subtype,
       CASE WHEN b.record_no = fb.first_body THEN s.bill_type ELSE coalesce(s.bill_type, s.last_type) END AS bill_type
FROM ({_BODY_SQL}) b
JOIN ({_SERIES_FILLED_SQL}) s USING (sheet_id)
JOIN (SELECT sheet_id, min(record_no) AS first_body FROM sheet_records WHERE record_no >= 7 GROUP BY sheet_id) fb
  USING (sheet_id)
"""
FORWARD_FILL_TYPE_SQL = f"SELECT sheet_id, record_no, col_idx, bill_type FROM ({_BODY_SERIES_SQL})"
CAST_VALUES_SQL = f"""
SELECT sheet_id, record_no, col_idx, cell,
       CASE WHEN regexp_matches(cell, {_DECIMAL}) THEN
            CASE WHEN TRY_CAST(cell AS DOUBLE) = 0 THEN 0.0 ELSE TRY_CAST(cell AS DOUBLE) END END AS value,
       regexp_matches(cell, {_DECIMAL}) AS valid
FROM ({SHEET_SCAN_SQL}) WHERE record_no >= 7 AND col_idx >= 2 AND cell IS NOT NULL
"""
PARSE_DATES_SQL = f"""
SELECT sheet_id, record_no, date_text, bill_date, (date_text IS NULL OR bill_date IS NOT NULL) AS valid
FROM (SELECT sheet_id, record_no, date_text, {_date_sql('date_text')} AS bill_date FROM ({_BODY_SQL}))
"""
SHEET_VALIDATION_SQL = f"""
SELECT sheet_id, record_no, col_idx, cell, 'label' AS problem FROM ({SHEET_SCAN_SQL})
  WHERE record_no = 4 AND col_idx >= 2 AND cell IS NOT NULL AND len(string_split(cell, ' - ')) >= 3
UNION ALL
SELECT sheet_id, record_no, col_idx, cell, 'amount' FROM ({CAST_VALUES_SQL}) WHERE NOT valid
UNION ALL
SELECT sheet_id, record_no, 0, date_text, 'date' FROM ({PARSE_DATES_SQL}) WHERE NOT valid
UNION ALL
SELECT sheet_id, 6, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'layout' FROM sheets
  WHERE sheet_id NOT IN (SELECT sheet_id FROM sheet_records WHERE record_no = 6)
"""
SHEET_NORMALIZE_SQL = f"""
SELECT sheet_id, record_no, col_idx, {_date_sql('date_text')} AS bill_date, segment, period, bill_type, subtype,
       CASE WHEN TRY_CAST(cell AS DOUBLE) = 0 THEN 0.0 ELSE TRY_CAST(cell AS DOUBLE) END AS value
FROM ({_BODY_SERIES_SQL})
WHERE cell IS NOT NULL AND sheet_id NOT IN (SELECT sheet_id FROM ({SHEET_VALIDATION_SQL}))
"""
