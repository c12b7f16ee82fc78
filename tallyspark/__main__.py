"""Command line: run a billing report and write its tables.

    python -m tallyspark sheets <tables_dir> <destination> [--format csv] [--strict]
    python -m tallyspark csv "<glob of CSV sheet files>" <destination> [--format csv] [--strict]
    python -m tallyspark facts <tables_dir> <destination> [--format csv]

`sheets` reads sheets.parquet and sheet_records.parquet from tables_dir,
`facts` reads billing_facts.parquet, `csv` reads headerless CSV sheet files.
With --strict a sheet run stops, after writing the rejected-file list, when
any file fails validation; otherwise rejected files are left out.
Run it with spark-submit on a cluster, or with plain python for a local
session.  The manifest of written tables is printed at the end.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallyspark.plans.reports import run_csv_report, write_billing_report, write_facts_report
from tallyspark.sources.tables import read_billing_facts, read_sheet_records, read_sheets


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyspark", description="Write billing report tables.")
    parser.add_argument("source", choices=["sheets", "csv", "facts"])
    parser.add_argument("input", help="tables folder, or a glob of CSV sheet files")
    parser.add_argument("destination", help="folder that receives the report tables")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--strict", action="store_true", help="stop when any sheet file is rejected")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tallyspark-report").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    if args.source == "sheets":
        manifest = write_billing_report(
            spark,
            read_sheets(spark, args.input),
            read_sheet_records(spark, args.input),
            args.destination,
            args.format,
            "raise" if args.strict else "skip",
        )
    elif args.source == "csv":
        manifest = run_csv_report(spark, args.input, args.destination, args.format, "raise" if args.strict else "skip")
    else:
        manifest = write_facts_report(spark, read_billing_facts(spark, args.input), args.destination, args.format)
    for row in manifest.orderBy("table_name").collect():
        print(f"{row.table_name}\t{row.row_count}")


if __name__ == "__main__":
    main()
