"""Estimates of blank amounts in the current sheets by a regression on the amounts around them."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import parse_decimal
from tallyspark.plans.revisions import current_files
from tallyspark.plans.sheets import LAYOUT, SheetLayout, sheet_validation, unpivot_cells
from tallyspark.session import materialize
from tallyspark.sources.tables import read_sheet_records, read_sheets

#: One known amount in this many is kept from the model, to measure it by.
HOLD_OUT = 10
FEATURES = ["file_mean", "column_mean", "record_mean"]


def _with_means(cells: DataFrame) -> DataFrame:
    """Mean of the other training amounts in each cell's file, column and record.

    With few amounts, column and record means lean towards the file's.  The
    windows hold one file's cells at most.
    """
    own, one = F.coalesce("known", F.lit(0.0)), F.col("known").isNotNull().cast("long")

    def others(*keys: str) -> tuple[F.Column, F.Column]:
        part = Window.partitionBy("sheet_id", *keys)
        return F.coalesce(F.sum("known").over(part), F.lit(0.0)) - own, F.count("known").over(part) - one

    total, number = others()
    cells = cells.withColumn("file_mean", F.when(number > 0, total / number).otherwise(0.0))
    for key, name in (("col_idx", "column_mean"), ("record_no", "record_mean")):
        total, number = others(key)
        cells = cells.withColumn(name, (total + F.col("file_mean")) / (number + 1))
    return cells


def missing_amount_estimates(sheets: DataFrame, records: DataFrame, layout: SheetLayout = LAYOUT) -> DataFrame:
    """(sheet_id, record_no, col_idx, held_out, estimate) of blank and held-out amounts in current files.

    A linear regression, fitted to the amounts not held out, weighs the means
    of a cell's file, series column and record.  Without any such amount
    every estimate is 0.  Infinite amounts are held out or left out.
    """
    rejected = sheet_validation(sheets, records, layout).select("sheet_id").distinct()
    files = current_files(sheets, rejected).select("sheet_id")
    cells = unpivot_cells(records.join(files, "sheet_id", "left_semi"), layout)
    cells = cells.select("sheet_id", "record_no", "col_idx", F.col("cell").isNull().alias("missing"), parse_decimal(F.col("cell")).alias("value"))
    held_out = ~F.col("missing") & ((F.col("record_no") + F.col("col_idx")) % HOLD_OUT == 0)
    cells = cells.withColumn("held_out", held_out).withColumn("known", F.when(~held_out & (F.abs("value") < float("inf")), F.col("value")))
    cells = materialize(_with_means(cells), "amount-means")

    wanted, training = cells.filter("missing or held_out"), cells.filter("known is not null")
    key = ["sheet_id", "record_no", "col_idx", "held_out"]
    if training.isEmpty():
        return wanted.select(*key, F.lit(0.0).alias("estimate"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LinearRegression(labelCol="known", predictionCol="estimate", solver="normal").fit(vectors.transform(training))
    return model.transform(vectors.transform(wanted)).select(*key, "estimate")


def missing_amount_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_amount_estimates(read_sheets(spark, tables_dir), read_sheet_records(spark, tables_dir))
