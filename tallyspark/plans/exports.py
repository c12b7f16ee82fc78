"""Current facts written back out as wide sheets, one per segment.

The wide layout is the delivered one: four preamble records; record 4 the
labels '<Segment> - <Period>', record 5 the Type written only where it
changes, record 6 the Subtype; one body record per billing date with the
date label in cell 0 and the amounts from cell 2.  Cells are the summed
values of the current facts per series and calendar day (date labels carry
no time of day), so a sheet's size is bounded by its days times its
series, not by the number of facts.
Facts without a segment or type, series whose label cannot be read back (a
segment or period containing ' - ') and infinite amounts are written to a
side table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.labels import LABEL_DELIMITER
from tallyspark.operators.facts import current_facts, has_value
from tallyspark.session import run_folder
from tallyspark.sources.csv_sheets import write_sheet_files
from tallyspark.sources.sinks import write_table
from tallyspark.sources.tables import read_billing_facts

SERIES = ["segment", "period", "bill_type", "subtype"]


def _representable() -> F.Column:
    return (
        F.col("segment").isNotNull()
        & F.col("bill_type").isNotNull()
        & ~F.coalesce(F.col("segment").contains(LABEL_DELIMITER), F.lit(False))
        & ~F.coalesce(F.col("period").contains(LABEL_DELIMITER), F.lit(False))
        & (F.abs(F.col("value")) != F.lit(float("inf")))
    )


def wide_sheet_records(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((segment, record_no, cells) of one wide sheet per segment, skipped
    facts).  Facts are the current version of each fact with a usable value."""
    cur = current_facts(facts).filter(has_value())
    ok = _representable()
    skipped = cur.filter(~ok)
    # Date labels hold days, so cells sum the facts of a series per calendar day.
    day = F.to_date("bill_date").cast("timestamp_ntz").alias("bill_date")
    cells = cur.filter(ok).groupBy(*SERIES, day).agg(F.sum("value").alias("amount"))

    series = cells.select(*SERIES).distinct()
    by_seg = Window.partitionBy("segment").orderBy(
        F.asc_nulls_first("bill_type"), F.asc_nulls_first("period"), F.asc_nulls_first("subtype")
    )
    series = series.withColumn("col_idx", (F.row_number().over(by_seg) + 1).cast("int"))
    series = series.withColumn("prev_type", F.lag("bill_type").over(by_seg))
    label = F.when(F.col("period").isNull(), F.col("segment")).otherwise(
        F.concat(F.col("segment"), F.lit(LABEL_DELIMITER), F.col("period"))
    )
    shown_type = F.when(F.col("prev_type").eqNullSafe(F.col("bill_type")), F.lit("")).otherwise(F.col("bill_type"))
    header = series.groupBy("segment").agg(
        F.array_sort(F.collect_list(F.struct("col_idx", label.alias("l"), shown_type.alias("t"), F.coalesce("subtype", F.lit("")).alias("s")))).alias("h")
    )

    def head_record(no: int, first: str, field: str) -> DataFrame:
        return header.select(
            "segment",
            F.lit(no).alias("record_no"),
            F.concat(F.array(F.lit(first), F.lit("")), F.transform("h", lambda x: x[field])).alias("cells"),
        )

    preamble = [
        header.select("segment", F.lit(0).alias("record_no"), F.array(F.lit("Billing export")).alias("cells")),
        header.select("segment", F.lit(1).alias("record_no"), F.array(F.lit("Currency: EUR")).alias("cells")),
        header.select("segment", F.lit(2).alias("record_no"), F.array(F.lit("")).alias("cells")),
        header.select("segment", F.lit(3).alias("record_no"), F.array(F.concat(F.lit("Segment "), F.col("segment"))).alias("cells")),
    ]
    heads = [head_record(4, "Segment - Period", "l"), head_record(5, "Type", "t"), head_record(6, "Subtype", "s")]

    c, s = cells.alias("c"), series.select(*SERIES, "col_idx").alias("s")
    placed = c.join(s, [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in SERIES]).select(
        F.col("c.segment").alias("segment"), F.col("c.bill_date").alias("bill_date"), "s.col_idx", "c.amount"
    )
    widths = series.groupBy("segment").agg((F.max("col_idx") + 1).alias("width"))
    # Each record is built from its entries sorted by column: a run of
    # blanks up to every filled cell, then blanks to the sheet width, which
    # is linear in the width.
    rows = placed.groupBy("segment", "bill_date").agg(
        F.array_sort(F.collect_list(F.struct("col_idx", F.col("amount").cast("string").alias("text")))).alias("e")
    ).join(widths, "segment")
    cols = F.transform("e", lambda x: x["col_idx"])
    prev = F.concat(F.array(F.lit(1)), F.slice(cols, 1, F.size(cols) - 1))
    pieces = F.zip_with("e", prev, lambda x, p: F.concat(F.array_repeat(F.lit(""), x["col_idx"] - p - 1), F.array(x["text"])))
    tail = F.array_repeat(F.lit(""), F.col("width") - 1 - F.element_at(cols, -1))
    dates = Window.partitionBy("segment").orderBy(F.asc_nulls_last("bill_date"))
    body = rows.select(
        "segment",
        (F.row_number().over(dates) + 6).cast("int").alias("record_no"),
        F.concat(
            F.array(F.coalesce(F.date_format("bill_date", "yyyy-MM-dd"), F.lit("")), F.lit("")), F.flatten(pieces), tail
        ).alias("cells"),
    )
    records = preamble[0]
    for part in preamble[1:] + heads + [body]:
        records = records.unionByName(part)
    return records, skipped


def export_wide_sheets(spark: SparkSession, facts: DataFrame, destination: str) -> DataFrame:
    """Write one CSV sheet per segment under `destination/sheets` and the
    skipped facts under `destination/skipped`; returns the written records."""
    records, skipped = wide_sheet_records(facts)
    folder = write_table(records, f"{destination}/records")
    written = spark.read.parquet(folder)
    write_sheet_files(written, f"{destination}/sheets", key="segment")
    write_table(skipped, f"{destination}/skipped")
    return written


def sheet_to_wide_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_wide_sheets(spark, read_billing_facts(spark, tables_dir), run_folder(spark, "wide_export"))
