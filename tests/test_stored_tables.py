"""Jobs that keep tables: a second run leaves one current result."""

import datetime as dt

from tallyspark.operators.facts import write_current_facts
from tallyspark.plans.revisions import sheet_revision_diff, write_current_sheets
from tallyspark.plans.sheets import write_normalized_sheets
from tallyspark.session import run_folder, table_folder
from tallyspark.sources.sinks import read_table
from tallyspark.sources.tables import FACT_SCHEMA

SHEETS = "sheet_id long, sheet_name string, revision int, exported_at timestamp"
DAY = dt.datetime(2017, 3, 1)


def sheet(sheet_id, amounts, date="2017-01-01"):
    """Records of a small made-up sheet with one series per amount."""
    head = [["x"], [], [], [], ["", "", *["Retail - P1"] * len(amounts)], ["", "", "Countries"], ["", "", *["DE"] * len(amounts)]]
    return [(sheet_id, no, cells) for no, cells in enumerate([*head, [date, "", *amounts]])]


def tables(spark, *files):
    """Files as (sheet_id, name, revision, records)."""
    sheets = spark.createDataFrame([(i, name, revision, DAY) for i, name, revision, _ in files], SHEETS)
    return sheets, spark.createDataFrame([r for *_, records in files for r in records], "sheet_id long, record_no int, cells array<string>")


def test_later_revisions_replace_stored_ones(spark):
    out = run_folder(spark, "test_current_sheets")
    first = tables(spark, (1, "A", 1, sheet(1, ["1", "2"])), (2, "B", 1, sheet(2, ["7"])))
    later = tables(spark, (3, "A", 2, sheet(3, ["4", ""])), (4, "B", 2, sheet(4, ["oops"])))
    for delivery in (first, later, later, first):
        table = write_current_sheets(spark, *delivery, out)
    assert sorted((r.sheet_name, r.revision, r.value) for r in table.collect()) == [("A", 2, 4.0), ("B", 1, 7.0)]


def test_normalizing_lists_rejected_files(spark):
    out = run_folder(spark, "test_normalized")
    delivery = tables(spark, (1, "A", 1, sheet(1, ["1", "2"])), (2, "B", 1, sheet(2, ["1x"], date="Total")))
    for _ in range(2):
        assert sorted(r.value for r in write_normalized_sheets(spark, *delivery, out).collect()) == [1.0, 2.0]
    assert read_table(spark, f"{out}/facts").count() == 2
    assert [tuple(r) for r in read_table(spark, f"{out}/rejected").collect()] == [(2, 2, ["amount", "date"])]


def test_revision_diff_ignores_the_order_of_equal_amounts(spark):
    delivery = tables(
        spark,
        (1, "A", 1, sheet(1, ["0.1", "0.2", "0.3"])),
        (2, "A", 2, sheet(2, ["0.3", "0.2", "0.1"])),
        (3, "A", 4, sheet(3, ["5"])),
        (4, "A", 5, sheet(4, ["5"], date="2017-02-01")),
    )
    rows = sheet_revision_diff(*delivery).collect()
    found = {(r.revision, r.bill_date.month): (r.old_value and round(r.old_value, 9), r.new_value) for r in rows}
    assert found == {(4, 1): (0.6, 5.0), (5, 1): (5.0, None), (5, 2): (None, 5.0)} and len(rows) == 3


def fact(fact_id, value, loaded_at=DAY):
    return (fact_id, DAY, "Retail", "P1", "Market", "DE", value, loaded_at)


def test_current_facts_table_takes_batches_in_any_order(spark):
    out = run_folder(spark, "test_current_facts")
    old = spark.createDataFrame([fact(1, 1.0), fact(2, 2.0)], FACT_SCHEMA)
    new = spark.createDataFrame([fact(1, None, DAY + dt.timedelta(days=1))], FACT_SCHEMA)
    for batch in (new, old, new):
        table = write_current_facts(spark, batch, out)
    assert sorted((r.fact_id, r.value) for r in table.collect()) == [(1, None), (2, 2.0)]


def test_a_job_finds_its_tables_again(spark):
    assert table_folder(spark, "job", "/data/a/") == table_folder(spark, "job", "/data/a") != table_folder(spark, "job", "/data/b")
