import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.stats import segment_statistics
from tallyspark.operators.sums import billings_by_country, market_billings_by_period
from tallyspark.plans.revisions import redelivered_sheets, sheet_current_facts, sheet_revision_diff
from tallyspark.plans.sheets import forward_fill_type, normalize_sheets, sheet_series, sheet_validation

# A small invented billing sheet: four preamble records, three header
# records, three dated body records.
GOLDEN = """Billing export,,,,,,,
Currency: EUR,,,,,,,
,,,,,,,
Synthetic fixture,,,,,,,
Segment,,Retail - Early,Retail - Late,Retail - Early,Retail - Late,Online - Early,Online - Early
Type,,Market,,Countries,,Market Share,Countries
Subtype,,Total,Total,DE,FR,Non-EU,DEU
2015-12-01,x,10,20,1,2,5,
2016-01-01,x,30,,3,4,5,5
2016-02-01,x,50,60,NA,-6,5,"""

# Leading series columns without a type: null on the first body record,
# the sheet's last type on later ones.
WRAP = """p,,,
p,,,
p,,,
p,,,
,,A - P1,A - P2
,,,Market
,,Total,Total
2016-01-01,,1,10
2016-02-01,,2,20"""


def sheet_frames(spark, texts, revisions=None, exported=None):
    records, sheets = [], []
    for i, text in enumerate(texts):
        sid = 100 + i
        for no, line in enumerate(text.splitlines()):
            records.append((sid, no, line.split(",")))
        rev = revisions[i] if revisions else 1
        exp = exported[i] if exported else dt.datetime(2016, 3, 1)
        sheets.append((sid, f"Report {i if not revisions else 0}", rev, f"f{i}.csv", exp, exp + dt.timedelta(hours=1)))
    r = spark.createDataFrame(records, "sheet_id long, record_no int, cells array<string>")
    s = spark.createDataFrame(
        sheets, "sheet_id long, sheet_name string, revision int, file_name string, exported_at timestamp, arrived_at timestamp"
    )
    return s, r


def as_report_facts(facts):
    return facts.withColumn("fact_id", F.lit(0).cast("long")).withColumn("loaded_at", F.current_timestamp())


def test_golden_sheet_reports(spark):
    sheets, records = sheet_frames(spark, [GOLDEN])
    facts = normalize_sheets(sheets, records)
    assert facts.count() == 14
    assert sheet_validation(sheets, records).count() == 0
    country = {r.Countries: r.Billings for r in billings_by_country(facts).collect()}
    assert country == {"DE": 4.0, "FR": 0.0, "Non-EU": 15.0}
    period = [(r.Period, r.Billings) for r in market_billings_by_period(facts).collect()]
    assert period == [("Early", 90.0), ("Late", 60.0)]
    stats = {r.Segment: r for r in segment_statistics(facts).collect()}
    online, retail = stats["Online"], stats["Retail"]
    assert (online["count"], online["mean"], online["var"], online["skew"], online["kurt"]) == (4, 5.0, 0.0, 0.0, 0.0)
    assert retail["count"] == 10 and retail["mean"] == pytest.approx(17.4)
    assert (retail["min"], retail["p25"], retail["p50"], retail["p75"], retail["max"]) == (-6.0, 2.25, 7.0, 27.5, 60.0)
    assert retail["sem"] == pytest.approx(7.101174, abs=1e-6)
    assert retail["var"] == pytest.approx(504.266667, abs=1e-6)
    assert retail["std"] == pytest.approx(22.455883, abs=1e-6)
    assert retail["skew"] == pytest.approx(1.070749, abs=1e-6)
    assert retail["kurt"] == pytest.approx(-0.086635, abs=1e-6)


def test_wrap_around_fill(spark):
    sheets, records = sheet_frames(spark, [WRAP])
    filled = {(r.record_no, r.col_idx): r.bill_type for r in forward_fill_type(records).collect()}
    assert filled == {(7, 2): None, (7, 3): "Market", (8, 2): "Market", (8, 3): "Market"}
    series = {r.col_idx: r.bill_type for r in sheet_series(records).collect()}
    assert series == {2: None, 3: "Market"}
    period = [(r.Period, r.Billings) for r in market_billings_by_period(normalize_sheets(sheets, records)).collect()]
    assert period == [("P1", 2.0), ("P2", 30.0)]


def test_wrap_fill_can_be_turned_off(spark):
    from tallyspark.plans.sheets import SheetLayout

    sheets, records = sheet_frames(spark, [WRAP])
    filled = {(r.record_no, r.col_idx): r.bill_type for r in forward_fill_type(records, SheetLayout(wrap_fill=False)).collect()}
    assert filled == {(7, 2): None, (7, 3): "Market", (8, 2): None, (8, 3): "Market"}


def test_validation_rejects_bad_files(spark):
    bad_amount = GOLDEN.replace("-6", "1,000.50".replace(",", ";")).replace(";", ",")
    footer = GOLDEN + "\nTotal,,90,80,4,0,15,5"
    three_part = GOLDEN.replace("Online - Early,Online - Early", "Online - Early - adj,Online - Early")
    suffix = GOLDEN.replace(",50,", ",12.5d,")
    short = "\n".join(GOLDEN.splitlines()[:6])
    sheets, records = sheet_frames(spark, [GOLDEN, footer, three_part, suffix, short, bad_amount])
    problems = {(r.sheet_id, r.problem) for r in sheet_validation(sheets, records).collect()}
    assert (101, "date") in problems and (102, "label") in problems
    assert (103, "amount") in problems and (104, "layout") in problems
    assert not any(sid == 100 for sid, _ in problems)
    assert {r.sheet_id for r in normalize_sheets(sheets, records).select("sheet_id").distinct().collect()} == {100, 105}


def test_amounts_past_the_header_are_kept(spark):
    sheets, records = sheet_frames(spark, [WRAP.replace("2,20", "2,20,,300")])
    facts = normalize_sheets(sheets, records).filter("record_no = 8").orderBy("col_idx").collect()
    assert [(r.col_idx, r.segment, r.bill_type, r.subtype, r.value) for r in facts] == [
        (2, "A", "Market", "Total", 2.0),
        (3, "A", "Market", "Total", 20.0),
        (5, None, "Market", None, 300.0),
    ]


def test_amounts_in_another_order_are_no_change(spark):
    sheet = WRAP.replace("A - P1,A - P2", "A - P1,A - P1,A - P1").replace(",,,Market", ",,Market").replace("Total,Total", "Total,Total,Total")
    texts = [sheet.replace("1,10", cells) for cells in ("0.1,0.2,0.3", "0.3,0.2,0.1", "0.3,0.2,0.4")]
    diff = sheet_revision_diff(*sheet_frames(spark, texts, revisions=[1, 2, 3])).collect()
    assert [(r.revision, round(r.old_value, 6), round(r.new_value, 6)) for r in diff] == [(3, 0.6, 0.9)]


def test_latest_valid_revision_wins(spark):
    newer = GOLDEN.replace(",10,20,", ",11,21,")
    broken = GOLDEN.replace(",30,", ",3x,")
    texts = [GOLDEN, newer, broken, newer]
    exported = [dt.datetime(2016, 3, d) for d in (1, 2, 3, 2)]
    sheets, records = sheet_frames(spark, texts, revisions=[1, 2, 3, 2], exported=exported)
    current = sheet_current_facts(sheets, records)
    ids = {r.sheet_id for r in current.select("sheet_id").distinct().collect()}
    assert ids == {101}
    assert current.filter("record_no = 7 AND col_idx = 2").first().value == 11.0
    again = sheet_current_facts(sheets.unionByName(sheets), records)
    assert again.count() == current.count()
    copies = redelivered_sheets(sheets, records).collect()
    assert [(r.revision, r.files, r.identical) for r in copies] == [(2, 2, True)]


def test_results_sorted_as_text(spark):
    rows = [
        (i, dt.datetime(2016, 5, 1), "Retail", period, "Market", subtype, 1.0, dt.datetime(2017, 1, 1))
        for i, (period, subtype) in enumerate([("P2", "DE"), ("P10", "AT"), ("P1", "Non-EU"), ("YTD", "BE"), ("P1-URGENT", "DE FR")])
    ]
    from tallyspark.sources.tables import FACT_SCHEMA

    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    assert [r.Period for r in market_billings_by_period(facts).collect()] == ["P1", "P1-URGENT", "P10", "P2", "YTD"]
    assert [r.Countries for r in billings_by_country(facts).collect()] == ["AT", "BE", "DE", "DE FR", "Non-EU"]
