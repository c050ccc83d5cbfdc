"""Text parsing of landed fields: dates, prices and interest values.

The texts below are made up for the tests, including deliberately broken ones
(impossible dates, HTML error text, numbers with the wrong separators).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickweave.functions.parsing import (interest_value, line_date, parse_date, price_text_state,
                                         price_value)

FORMATS = ("MM/dd/yyyy", "yyyy-MM-dd", "dd.MM.yyyy", "M/d/yyyy", "dd/MM/yyyy")


@pytest.mark.parametrize("text,fmt,expected", [
    ("03/12/2024", "MM/dd/yyyy", dt.date(2024, 3, 12)),
    ("3/2/2024", "MM/dd/yyyy", None),
    ("3/2/2024", "M/d/yyyy", dt.date(2024, 3, 2)),
    ("03/02/2024", "M/d/yyyy", dt.date(2024, 3, 2)),
    ("31.04.2024", "dd.MM.yyyy", None),
    ("29.02.2024", "dd.MM.yyyy", dt.date(2024, 2, 29)),
    ("29.02.2023", "dd.MM.yyyy", None),
    ("2024-03", "yyyy-MM-dd", None),
    ("Date", "yyyy-MM-dd", None),
    ("12/03/2024", "dd/MM/yyyy", dt.date(2024, 3, 12)),
])
def test_parse_date_is_strict(spark, text, fmt, expected):
    got = spark.createDataFrame([(text,)], "t string").select(
        parse_date(F.col("t"), fmt).alias("d")).first()["d"]
    assert got == expected


def test_line_date_falls_back_to_iso(spark):
    rows = [("AAA", " 2024-01-05 ", "dd.MM.yyyy"), ("AAA", "05.01.2024", "dd.MM.yyyy"),
            ("AAA", "01/05/2024", "yyyy-MM-dd"), ("AAA", None, "yyyy-MM-dd")]
    df = spark.createDataFrame(rows, "v string, t string, f string")
    got = [r["d"] for r in df.select(line_date(F.col("t"), F.col("f"), FORMATS).alias("d"))
           .collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None]


@pytest.mark.parametrize("text,sep,mark,expected,state", [
    ("65,123.4", ",", ".", 65123.3984375, "ok"),
    ("65.123,4", ".", ",", 65123.3984375, "ok"),
    ("65'123.4", "'", ".", 65123.3984375, "ok"),
    ("65 123,4", " ", ",", 65123.3984375, "ok"),
    (" 12.5 ", "", ".", 12.5, "ok"),
    ("-1", ",", ".", None, "missing"),
    (" -1 ", ",", ".", None, "missing"),
    (None, ",", ".", None, "missing"),
    ("0", ",", ".", 0.0, "ok"),
    ("-2", ",", ".", -2.0, "ok"),
    ("NaN", ",", ".", None, "bad"),
    ("n/a", ",", ".", None, "bad"),
    ("Infinity", ",", ".", None, "bad"),
    ("1e39", ",", ".", None, "bad"),
    ("<html>busy</html>", ",", ".", None, "bad"),
    ("65,123.4", "", ".", None, "bad"),
])
def test_price_value_and_state(spark, text, sep, mark, expected, state):
    df = spark.createDataFrame([(text, sep, mark)], "t string, s string, m string")
    row = df.select(price_value(F.col("t"), F.col("s"), F.col("m")).alias("p"),
                    price_text_state(F.col("t"), F.col("s"), F.col("m")).alias("st")).first()
    assert row["p"] == expected
    assert row["st"] == state


@pytest.mark.parametrize("text,expected", [
    ("12", 12), (" 7", 7), ("12.7", 12), ("-3.9", -3), ("<1", None), ("", None),
    (None, None), ("n/a", None), ("100", 100), ("1e20", None),
])
def test_interest_value(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(
        interest_value(F.col("t")).alias("v")).first()["v"]
    assert got == expected


def test_single_source_typing_keeps_every_row(spark):
    from tickweave.operators.cleaning import drop_incomplete, interest_typed, price_typed
    raw = spark.createDataFrame([("03/12/2024", "65,123.4"), ("2024-03-12", "-1"), ("x", "n/a")],
                                "Date string, Price string")
    typed = price_typed(raw, date_format="MM/dd/yyyy", thousands_sep=",").collect()
    assert [(r["date"], r["price"]) for r in typed] == [
        (dt.date(2024, 3, 12), 65123.3984375), (None, -1.0), (None, None)]
    as_double = price_typed(raw, thousands_sep=",", value_type="double").collect()
    assert as_double[0]["price"] == 65123.4
    weekly = spark.createDataFrame([("2024-03-10", "12.7"), ("2024-03-17", "<1"), (None, "5")],
                                   "Settimana string, `interest x` string")
    got = interest_typed(weekly, "Settimana", "interest x")
    assert got.count() == 3
    assert [tuple(r) for r in drop_incomplete(got, ["week", "interest"]).collect()] == [
        (dt.date(2024, 3, 10), 12)]
