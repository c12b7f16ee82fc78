"""Typed readers for the three billing tables stored as Parquet.

Each reader declares its schema, so a scan never infers types and the
optimizer can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BILLING_FACTS = "billing_facts"
SHEETS = "sheets"
SHEET_RECORDS = "sheet_records"

FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("bill_date", T.TimestampNTZType()),
        T.StructField("segment", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("bill_type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

SHEET_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

_SCHEMAS = {BILLING_FACTS: FACT_SCHEMA, SHEETS: SHEET_SCHEMA, SHEET_RECORDS: RECORD_SCHEMA}


def read_table_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `<tables_dir>/<name>.parquet` with its schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = _SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_billing_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, BILLING_FACTS)


def read_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, SHEETS)


def read_sheet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, SHEET_RECORDS)
