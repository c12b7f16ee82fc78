"""Headerless CSV files against Python's csv module, with line breaks in quoted cells and small splits."""

import csv
import random

import pytest

from tallyspark.session import run_folder
from tallyspark.sources.csv_sheets import read_sheet_files


def made_file(rng, records):
    """Text of a made-up CSV file with quotes, commas and line breaks inside and outside of quoted cells."""
    lines = []
    for _ in range(records):
        cells = []
        for _ in range(rng.randint(1, 5)):
            inner = "".join(rng.choices(["a", "é", ",", '""', "\n", "\n\n", " ", "b"], k=rng.randint(0, 9)))
            cells.append(f'"{inner}"' if rng.random() < 0.5 else rng.choice(["", "x", '5" pipe', "1.5", 'say "hi"']))
        lines.append(",".join(cells))
        if rng.random() < 0.1:
            lines.append("")
    return "\n".join(lines) + "\n"


@pytest.mark.parametrize("split_bytes", ["97", "100000"])
def test_records_equal_the_csv_module(spark, split_bytes):
    rng = random.Random(6)
    texts = {f"f{i}": made_file(rng, n) for i, n in enumerate([1, 3, 60, 200, 200])}
    folder = run_folder(spark, "test_csv_files")
    rows = spark.createDataFrame(list(texts.items()), "name string, value string")
    rows.repartition(1).write.partitionBy("name").option("lineSep", "\n").text(folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        sheets, records = read_sheet_files(spark, f"{folder}/*/*.txt")
        names = {r.sheet_id: r.file_name.split("name=")[1].split("/")[0] for r in sheets.collect()}
        found = {}
        for r in sorted(records.collect(), key=lambda r: (r.sheet_id, r.record_no)):
            found.setdefault(names[r.sheet_id], []).append((r.record_no, r.cells))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {name: list(enumerate(row for row in csv.reader(text.splitlines(keepends=True)) if row)) for name, text in texts.items()}
    assert found == expected
