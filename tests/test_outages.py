"""Outages, default requests and unanswered requests on small made-up rows."""

from __future__ import annotations

from remitscope import jobs
from remitscope.operators.analytics import quote_outages
from remitscope.operators.offers import default_sender_requests
from remitscope.operators.pages import unanswered_requests


def test_quote_outages(spark):
    dates = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22", "2024-01-29"]
    rates = {"a": [1.0, None, 0.0, 2.0, None], "b": [None, 1.0, 1.0, 1.0, 1.0], "c": [0.0] * 5}
    rows = [(f"{d}-n0{n}", p, "USD", "INR", 500.0, r) for p, rs in rates.items() for d, r in zip(dates, rs) for n in (1, 2)]
    rows.append((f"{dates[0]}-n01", "d", "USD", "INR", None, 1.0))
    columns = "run_id string, company_name string, country_send string, country_receive string, ticket_size double, fx_rate_3 double"
    got = {tuple(r)[4:] for r in quote_outages(spark.createDataFrame(rows, columns)).collect()}
    assert got == {("2024-01-08", "2024-01-15", 2, "2024-01-22"), ("2024-01-29", "2024-01-29", 1, None)}


def test_default_sender_requests(spark):
    offers = [("r", "p", "send", None, "USD"), ("r", "p", "send", None, "GBP"), ("r", "p", "send", None, "USD"), ("r", "p", "send", None, "SEK"),
              ("r", "p", "receive", "GBP", " "), ("r", "q", "receive", "USD", "INR")]
    offers = spark.createDataFrame(offers, "run_id string, company_name string, side string, country_send string, text string")
    configured = spark.createDataFrame([("USD",), ("GBP",)], "send_currency string")
    assert [tuple(r) for r in default_sender_requests(offers, configured).collect()] == [("r", "p", "USD", None, 1000.0)]


def test_unanswered_requests(spark, small_dir):
    captures = [(1, "r", "p", 1, "USD", "INR", "5", 1, "late", None), (2, "r", "p", 1, "USD", "INR", "5", 2, None, "x"),
                (3, "r", "p", 2, "USD", "INR", "5", 2, "a", None), (4, "r", "p", 2, "USD", "INR", "5", 2, "b", None)]
    columns = "seq long, run_id string, company_name string, row_no long, country_send string, country_receive string, ticket_size string, captured_at int, error string, html string"
    answered = spark.createDataFrame([(2,)], "seq long")
    got = unanswered_requests(spark.createDataFrame(captures, columns), answered).collect()
    assert [tuple(r) for r in got] == [("r", "p", 2, "USD", "INR", "5", 2, 2, "b")]
    assert jobs.unanswered_requests(spark, small_dir).count() > 0
