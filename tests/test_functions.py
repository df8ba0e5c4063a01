"""Edge values of the column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkclean.functions import (
    convert_to_usd,
    date_style_index,
    normalize_phone,
    parse_date,
    parse_price_strip,
    parse_price_token,
    render_text,
    strict_float,
    valid_date_shape,
    valid_phone,
)
from sparkclean.functions.dates import DATE_STYLES
from pyspark.sql.types import DoubleType


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_date_styles(spark):
    cases = {
        "2024-1-5": "2024-01-05",
        "  2020-4-5 ": "2020-04-05",
        "13-08-2022": "2022-08-13",
        "03/04/2023": "2023-03-04",
        "15/03/2023": "2023-03-15",
        "Jan 5 2024": "2024-01-05",
        "jan  5   2024": "2024-01-05",
        "December 1 2023": "2023-12-01",
        "5 MAY 2024": "2024-05-05",
        "1 september 2020": "2020-09-01",
        "20230115": "2023-01-15",
        "2023-02-30": None,
        "2023/08/30": None,
        "04-11-21": None,
        "2024-01-05 10:00": None,
        "Jan 5, 2024": None,
        "2023115": None,
        "": None,
        None: None,
        "Sept 5 2024": None,
        "2024-001-05": None,
    }
    df = _one_col(spark, list(cases))
    got = {r.v: r.d for r in df.select("v", F.date_format(parse_date(F.col("v")), "yyyy-MM-dd").alias("d")).collect()}
    assert got == cases


def test_date_style_names(spark):
    df = _one_col(spark, ["2024-1-5", "5-1-2024", "13/01/2024", "May 5 2024", "March 5 2024", "junk"])
    got = [r.s for r in df.select(date_style_index(F.col("v")).alias("s")).collect()]
    assert [DATE_STYLES[i] if i is not None else None for i in got] == [
        "y-m-d", "d-m-y", "d/m/y", "Mon d y", "Month d y", None
    ]


def test_date_shape(spark):
    df = _one_col(spark, ["2023-13-45", "2024-02-30", " 2024-01-01", "2024-01-01\n", "2024-01-01 10:00", None])
    got = [r.ok for r in df.select(valid_date_shape(F.col("v")).alias("ok")).collect()]
    assert got == [True, True, False, False, False, True]


def test_phones(spark):
    values = ["+91-55501-23456", "(555) 012-3456", "12345", "abc", None, "５５５０１２３４５６", "5550123456\n",
              "5550-123456"]
    df = _one_col(spark, values)
    rows = df.select(normalize_phone(F.col("v")).alias("p"), valid_phone(F.col("v")).alias("ok")).collect()
    assert [r.p for r in rows] == ["5550123456", "5550123456", "12345", "", None, "", "5550123456", "5550123456"]
    assert [r.ok for r in rows] == [False, False, False, False, True, False, False, False]


def test_prices(spark):
    values = ["Rs.300", "-$5.00", "$1,234.50", "1.234,50", "USD 12.50", "n/a", "", None, "1.2.3", ".", "150",
              "€55.00", " 12.5 ", "300.", "+7"]
    df = _one_col(spark, values)
    rows = df.select(
        parse_price_strip(F.col("v")).alias("s"), parse_price_token(F.col("v")).alias("t"),
        strict_float(F.col("v")).alias("f"),
    ).collect()
    assert [r.s for r in rows] == [0.3, 5.0, 1234.5, 1.2345, 12.5, None, None, None, None, None, 150.0, 55.0, 12.5,
                                   300.0, 7.0]
    assert [r.t for r in rows] == [300.0, 5.0, 1234.5, 1.234, 12.5, None, None, None, 1.2, None, 150.0, 55.0, 12.5,
                                   300.0, 7.0]
    assert [r.f for r in rows] == [None, None, None, None, None, None, None, None, None, None, 150.0, None, 12.5,
                                   None, 7.0]


def test_currency_rounds_half_up_exactly(spark):
    df = spark.createDataFrame(
        [(2.675, "USD"), (1500.0, "INR"), (50.0, "EUR"), (320.0, "GBP"), (10.0, "usd"), (10.0, None),
         (float("nan"), "USD"), (None, "EUR"), (0.125, "INR")],
        "b double, c string",
    )
    got = [r.x for r in df.select(convert_to_usd(F.col("b"), F.col("c")).alias("x")).collect()]
    assert got == [2.68, 18.0, 54.0, 406.4, 10.0, 10.0, None, None, 0.0]


@pytest.mark.parametrize(
    "value, text",
    [(44.0, "44.0"), (346.26, "346.26"), (1e7, "10000000.0"), (0.0001, "0.0001"), (float("nan"), None),
     (None, None), (-12.5, "-12.5"), (123456789.25, "123456789.25")],
)
def test_render_double(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(render_text(F.col("v"), DoubleType()).alias("t")).first().t == text
