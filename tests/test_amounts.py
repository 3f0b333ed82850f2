"""Number and time parsing on odd texts, checked value by value."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitscope.functions.amounts import amount_received, parse_amount, plain_number_text, spread_bps
from remitscope.functions.timestamps import format_local_timestamp, parse_local_timestamp

AMOUNTS = [
    ("500", 500.0),
    ("1,500.00", 1500.0),
    ("2,000.000", 2000.0),
    ("17,156.8540", 17156.854),
    ("7.42 GBP", 7.42),
    ("22,319.05 GBP (0.45%)", 22319.05),
    ("-3.5", 3.5),
    (".5", 5.0),
    ("1,99 EUR", 199.0),
    ("1.234,56", 1.234),
    ("Error", None),
    ("", None),
    (",,", None),
    ("0.00", 0.0),
    (None, None),
]


def test_parse_amount(spark):
    df = spark.createDataFrame([(t,) for t, _ in AMOUNTS], "t string")
    got = [r["v"] for r in df.select(parse_amount("t").alias("v")).collect()]
    assert got == [v for _, v in AMOUNTS]


def test_amount_received_rounds_half_to_even_like_numpy(spark):
    rows = [(1000.0, 0.99, 83.1234), (500.0, 7.42, 0.00005), (10.0, 20.0, 1.5), (1.0, 0.0, 0.00125), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "ticket double, fee double, rate double")
    got = [r["a"] for r in df.select(amount_received("ticket", "fee", "rate").alias("a")).collect()]
    want = [None if t is None else float(np.round((t - f) * r, 4)) for t, f, r in rows]
    assert got == want


def test_spread_rounds_half_to_even(spark):
    # 10000 * (1.00025 / 1 - 1) = 2.5 rounds to 2; 3.5 rounds to 4.
    df = spark.createDataFrame([(1.00025, 1.0), (1.00035, 1.0), (0.9, 1.0)], "a double, r double")
    got = [r["b"] for r in df.select(spread_bps("a", "r").alias("b")).collect()]
    assert got == [int(np.round(10000 * (a / 1.0 - 1))) for a in (1.00025, 1.00035, 0.9)]


def test_plain_number_text(spark):
    df = spark.createDataFrame([(1000.0,), (0.5,), (12.34567,), (None,)], "x double")
    got = [r["t"] for r in df.select(plain_number_text("x").alias("t")).collect()]
    assert got == ["1000", "0.5", "12.3457", None]


@pytest.mark.parametrize(
    "text,want",
    [
        ("2024-03-04 09:05:07", dt.datetime(2024, 3, 4, 9, 5, 7)),
        ("3/4/2024 9:05", dt.datetime(2024, 3, 4, 9, 5)),
        ("12/31/2025 23:59", dt.datetime(2025, 12, 31, 23, 59)),
        ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),  # a daylight-saving gap in many zones
        ("2024-02-30 10:00:00", None),
        ("04.03.2024 09:05", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_local_timestamp(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_local_timestamp("t").alias("ts")).first()
    assert row["ts"] == want


def test_format_local_timestamp_drops_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 8, 0, 5, 999000),)], "t timestamp_ntz")
    assert df.select(format_local_timestamp("t").alias("s")).first()["s"] == "2024-01-01 08:00:05"


def test_parse_amount_is_a_jvm_expression(spark):
    """The parser stays inside code generation: no Python evaluation in the plan."""
    df = spark.createDataFrame([("1,000",)], "t string").select(parse_amount(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
