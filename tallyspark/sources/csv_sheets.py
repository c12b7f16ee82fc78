"""Headerless CSV sheet files read into the `sheets` / `sheet_records` shape.

Spark's CSV reader drops record positions, and sheet semantics hang on
them.  Files are therefore read as text lines with their file path and the
start of the split they were read from.

A line break inside a quoted cell belongs to the record, and whether a line
starts inside such a cell depends on all lines before it.  Each line only says
what it makes of either state, open or closed; a window over one split puts
these together, and a small table with one row per split carries the state and
the number of records from one split to the next.  Files stay splittable, and
only the lines of records that span several lines are brought together.

Fields are cut with one linear regular-expression scan per record (a field is a
quoted run with doubled inner quotes, or text up to the next comma) and
unquoted, so records keep their own length however wide a sheet is.  Empty
lines between records are not records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Possessive runs: the matcher never steps back, so long quoted cells take no stack.
_INSIDE = r'(?:[^"]++|"")*+'
#: One field of a record that a comma was added to.
FIELD = rf'("{_INSIDE}"[^,]*+|[^,]*+),'
QUOTED_FIELD = rf'(?s)^"({_INSIDE})"(.*)\z'
_WHOLE_FIELDS = rf'(?:"{_INSIDE}"[^,]*+,|[^",][^,]*+,|,)*+'
#: A line after which a quoted cell is open, if none was open before it, or if one was.
OPENS = rf'^{_WHOLE_FIELDS}"{_INSIDE}\z'
STAYS_OPEN = rf'^{_INSIDE}(?:\z|"[^,]*+,{_WHOLE_FIELDS}"{_INSIDE}\z)'


def _unquote(field: F.Column) -> F.Column:
    inner, behind = (F.regexp_extract(field, QUOTED_FIELD, i) for i in (1, 2))
    return F.when(field.rlike(QUOTED_FIELD), F.concat(F.regexp_replace(inner, '""', '"'), behind)).otherwise(field)


def _open_before(earlier: WindowSpec, start: bool) -> F.Column:
    """Whether a cell is open before a row, if `start` says so before the first row of its window.

    Rows say in if_closed and if_open whether a cell is open after them.  Those
    that say the same in both cases settle it; of the others, some turn it round.
    """
    settles = F.col("if_closed") == F.col("if_open")
    turns = F.coalesce(F.sum((F.col("if_closed") & ~F.col("if_open")).cast("int")).over(earlier), F.lit(0))
    settled = F.last(F.when(settles, F.struct("if_closed", "turns_so_far")), ignorenulls=True).over(earlier)
    since = turns - F.coalesce(settled["turns_so_far"], F.lit(0))
    return F.coalesce(settled["if_closed"], F.lit(start)) != (since % 2 == 1)


def _with_states(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add open_0 and open_1: whether a cell is open before each row, if none or one was before the first."""
    turns = F.sum((F.col("if_closed") & ~F.col("if_open")).cast("int")).over(order)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("turns_so_far", turns)
    return rows.withColumns({"open_0": _open_before(earlier, False), "open_1": _open_before(earlier, True)}).drop("turns_so_far")


def _records_of(lines: DataFrame) -> DataFrame:
    """file_path, record_no and text of every record, from lines (file_path, block, pos, line)."""
    in_split = Window.partitionBy("file_path", "block").orderBy("pos")
    lines = lines.withColumns({"if_closed": F.col("line").rlike(OPENS), "if_open": F.col("line").rlike(STAYS_OPEN)})
    lines = _with_states(lines, in_split)
    after, begun = [], []
    for state in ("open_0", "open_1"):
        lines = lines.withColumn(f"begun_{state}", F.sum((~F.col(state) & (F.col("line") != "")).cast("int")).over(in_split))
        after.append(F.when(F.col(state), F.col("if_open")).otherwise(F.col("if_closed")))
        begun.append(f"begun_{state}")
    last = F.max_by(F.struct(after[0].alias("if_closed"), after[1].alias("if_open"), *begun), "pos").alias("last")
    splits = lines.groupBy("file_path", "block").agg(last).select("file_path", "block", "last.*")
    in_file = Window.partitionBy("file_path").orderBy("block")  # one row per split of a file
    splits = _with_states(splits, in_file).withColumn("own", F.when(F.col("open_0"), F.col(begun[1])).otherwise(F.col(begun[0])))
    splits = splits.select("file_path", "block", F.col("open_0").alias("starts_open"), (F.sum("own").over(in_file) - F.col("own")).alias("offset"))

    placed = lines.join(splits, ["file_path", "block"])

    def chosen(c: str) -> F.Column:
        return F.when(F.col("starts_open"), F.col(f"{c}_1")).otherwise(F.col(f"{c}_0"))

    number = (F.col("offset") + chosen("begun_open") - 1).cast("int").alias("record_no")
    placed = placed.select("file_path", number, "block", "pos", "line", "if_closed", chosen("open").alias("open"))
    placed = placed.filter(F.col("open") | (F.col("line") != ""))
    alone = ~F.col("open") & ~F.col("if_closed")
    parts = F.array_sort(F.collect_list(F.struct("block", "pos", "line")))
    spread = placed.filter(~alone).groupBy("file_path", "record_no").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text"))
    return placed.filter(alone).select("file_path", "record_no", F.col("line").alias("text")).unionByName(spread)


def read_sheet_files(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(sheets, records) for headerless CSV sheet files.

    sheet_id is a 64-bit hash of the file path, sheet_name the path without
    its extension (so every file is its own report), revision 1, and both
    timestamps the file's modification time.  Pass your own sheets table to
    the revision-aware jobs when files are revisions of named reports.  Every
    line break inside a quoted cell is read as a line feed.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.monotonically_increasing_id().alias("pos"),
            F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
        )
    )
    raw = F.regexp_extract_all(F.concat("text", F.lit(",")), F.lit(FIELD), 1)
    sheet_id = F.xxhash64("file_path")
    records = _records_of(lines).select(sheet_id.alias("sheet_id"), "record_no", F.transform(raw, _unquote).alias("cells"))
    sheets = lines.groupBy("file_path", "file_name").agg(F.max("modified").alias("modified")).select(
        sheet_id.alias("sheet_id"),
        F.regexp_replace("file_path", r"\.[^./]*$", "").alias("sheet_name"),
        F.lit(1).alias("revision"),
        F.col("file_path").alias("file_name"),
        F.col("modified").alias("exported_at"),
        F.col("modified").alias("arrived_at"),
    )
    return sheets, records


def csv_line(cells: F.Column) -> F.Column:
    """One CSV line of a record: every cell quoted, inner quotes doubled."""
    return F.array_join(
        F.transform(cells, lambda c: F.concat(F.lit('"'), F.regexp_replace(F.coalesce(c, F.lit("")), '"', '""'), F.lit('"'))),
        ",",
    )


def write_sheet_files(records: DataFrame, path: str, key: str = "sheet_id") -> None:
    """Write records as CSV sheet files, one file per `key` value, records
    in record_no order.  A sheet is bounded by its dates times its series,
    so one task writes one sheet."""
    (
        records.repartition(F.col(key))
        .sortWithinPartitions(key, "record_no")
        .select(key, csv_line(F.col("cells")).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(key)
        .text(path)
    )
