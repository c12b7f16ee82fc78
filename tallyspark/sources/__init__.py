"""Readers for the billing tables and sheet files, and the table sink."""

from tallyspark.sources.tables import (
    BILLING_FACTS,
    SHEET_RECORDS,
    SHEETS,
    read_billing_facts,
    read_sheet_records,
    read_sheets,
    read_table_file,
)
from tallyspark.sources.sinks import latest_version, read_table, write_table

__all__ = [
    "BILLING_FACTS",
    "SHEETS",
    "SHEET_RECORDS",
    "latest_version",
    "read_billing_facts",
    "read_sheet_records",
    "read_sheets",
    "read_table",
    "read_table_file",
    "write_table",
]
