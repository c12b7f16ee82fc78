import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import (
    NULL_TOKENS,
    euro_text,
    is_country_label,
    mentions_market,
    null_if_token,
    parse_date_label,
    parse_decimal,
    split_label,
)


def one_column(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_null_tokens_are_exact(spark):
    values = ["", *NULL_TOKENS, " NA", "na", "None", "0", "x"]
    got = [r.c for r in one_column(spark, values).select(null_if_token(F.col("x")).alias("c")).collect()]
    assert got[: 1 + len(NULL_TOKENS)] == [None] * (1 + len(NULL_TOKENS))
    assert got[1 + len(NULL_TOKENS):] == [" NA", "na", "None", "0", "x"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("DE", True), ("Non-EU", True), ("DE FR", True), (" NL", True), ("EU", True),
        ("DE abc", True), ("DEU", False), ("de", False), ("fr ", False), ("U.K.", False),
        ("DE_1", False), ("ÉDE", False), ("Total", False), ("DE1", False), (None, False),
    ],
)
def test_country_label(spark, text, expected):
    assert one_column(spark, [text]).select(is_country_label(F.col("x")).alias("c")).first().c is expected


@pytest.mark.parametrize(
    "text, expected",
    [("Market", True), ("Market Share", True), (" Market ", True), ("market", False), ("MARKET", False), (None, False)],
)
def test_market_substring(spark, text, expected):
    df = one_column(spark, [text])
    assert bool(df.select(mentions_market(F.col("x")).alias("c")).first().c) is expected
    assert df.filter(mentions_market(F.col("x"))).count() == int(expected)


@pytest.mark.parametrize(
    "label, segment, period, parts",
    [
        ("A - 1-URGENT", "A", "1-URGENT", 1 + 1),
        ("A", "A", None, 1),
        ("A-B", "A-B", None, 1),
        ("Retail  - P1", "Retail ", "P1", 2),
        ("A - B - C", "A", "B", 3),
        ("A - ", "A", "", 2),
    ],
)
def test_split_label(spark, label, segment, period, parts):
    s, p, n = split_label(F.col("x"))
    row = one_column(spark, [label]).select(s.alias("s"), p.alias("p"), n.alias("n")).first()
    assert (row.s, row.p, row.n) == (segment, period, parts)


@pytest.mark.parametrize(
    "text, value",
    [
        ("12", 12.0), ("-6", -6.0), ("+1.5", 1.5), (".5", 0.5), ("1.", 1.0), ("1e3", 1000.0),
        ("-0", 0.0), ("1,000.50", None), ("12.5d", None), ("€ 1.200,00", None), (" 1", None), ("1d", None),
    ],
)
def test_parse_decimal(spark, text, value):
    got = one_column(spark, [text]).select(parse_decimal(F.col("x")).alias("v")).first().v
    assert got == value
    if value == 0.0:
        assert str(got) == "0.0"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2016-10-01", dt.datetime(2016, 10, 1)),
        ("10/1/2016", dt.datetime(2016, 10, 1)),
        ("1/2/2016", dt.datetime(2016, 1, 2)),
        ("13/2/2016", dt.datetime(2016, 2, 13)),
        ("01-Oct-16", dt.datetime(2016, 10, 1)),
        ("01-Jan-16", dt.datetime(2016, 1, 1)),
        ("2/30/2016", None),
        ("2016-13-01", None),
        ("Total", None),
        (" 2016-10-01", None),
    ],
)
def test_parse_date_label(spark, text, expected):
    assert one_column(spark, [text]).select(parse_date_label(F.col("x")).alias("d")).first().d == expected


@pytest.mark.parametrize(
    "value, text",
    [(1234567.125, "€ 1,234,567.13"), (-5.0, "€ -5.00"), (0.0, "€ 0.00"), (999.994, "€ 999.99"), (0.005, "€ 0.01")],
)
def test_euro_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(euro_text(F.col("v")).alias("t")).first().t == text


def test_euro_text_dutch_separators(spark):
    df = spark.createDataFrame([(1234567.125,), (-5.0,)], "v double")
    assert [r.t for r in df.select(euro_text(F.col("v"), "nl").alias("t")).collect()] == ["€ 1.234.567,13", "€ -5,00"]
