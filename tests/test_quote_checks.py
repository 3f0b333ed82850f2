"""Outlying rates and the audit of published quotes, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import median

import pytest

from remitscope import jobs
from remitscope.operators.analytics import audit_quotes, outlying_rates


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlying_rates(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    rows = jobs.parse_amounts(spark, folder).join(
        spark.read.parquet(f"{folder}/quote_snapshots.parquet").select("seq", "run_id", "company_name", "country_send", "country_receive").distinct(), "seq"
    ).collect()
    markets = defaultdict(list)
    for r in rows:
        if r.fx_rate_3:
            markets[r.run_id[:10], r.country_send, r.country_receive].append(r)
    expected = {}
    for market, quotes in markets.items():
        middle = median(q.fx_rate_3 for q in quotes)
        for q in quotes:
            if abs(q.fx_rate_3 / middle - 1) > 0.02:
                expected[q.seq] = (market[0], q.company_name, *market[1:], q.fx_rate_3, middle, len(quotes), q.fx_rate_3 / middle - 1)
    got = jobs.outlying_rates(spark, folder).collect()
    assert len(got) == len(expected) > 0
    assert {r.seq: tuple(r)[1:] for r in got} == expected


def test_a_market_takes_in_all_runs_of_its_date(spark):
    rates = [(1, "2024-01-01-a", 1.0), (2, "2024-01-01-b", 1.0), (3, "2024-01-01-a", 1.03), (4, "2024-01-08-a", 9.0), (5, "2024-01-01-a", None), (6, "2024-01-01-a", 0.0)]
    df = spark.createDataFrame([(s, r, "lumen", "USD", "INR", x) for s, r, x in rates],
                               "seq long, run_id string, company_name string, country_send string, country_receive string, fx_rate_3 double")
    assert [(r.seq, r.market_rate, r.n_rates) for r in outlying_rates(df).collect()] == [(3, 1.0, 3)]


SCHEMA = "run_id string, company_name string, country_send string, country_receive string, ticket_size double, fx_rate_3 double, service_fee double"


def test_audit_verdicts(spark):
    def quotes(*values):
        return spark.createDataFrame([("r", company, "USD", "INR", t, rate, fee) for company, t, rate, fee in values], SCHEMA)

    published = quotes(("a", 1.0, 2.0, None), ("a", 1.0, 2.0, None), ("b", 1.0, 2.0, 3.0), ("b", 1.0, 2.5, 3.0), ("c", 1.0, 2.0, 3.0), ("c", None, 2.0, 3.0))
    read = quotes(("a", 1.0, 2.0, None), ("b", 1.0, 2.0, 3.0), ("d", 1.0, None, None), ("d", None, 1.0, 1.0))
    got = {r.company_name: (r.n_quotes, r.n_page_quotes, r.n_confirmed, r.verdict) for r in audit_quotes(published, read).collect()}
    assert got == {
        "a": (2, 1, 2, "confirmed"), "b": (2, 1, 1, "contradicted"), "c": (1, 0, 0, "no_page"), "d": (0, 1, 0, "not_published"),
    }


def test_audit_of_stored_quotes(spark, small_dir):
    from remitscope.operators.quotes import parse_amounts

    snapshots = spark.read.parquet(f"{small_dir}/quote_snapshots.parquet").dropDuplicates(["seq"]).where("company_name in ('lumen', 'orbit')")
    sides = []
    for df in (snapshots, jobs.union_quotes(spark, small_dir)):
        own = defaultdict(list)
        for q in parse_amounts(df).collect():
            if q.ticket_size is not None:
                own[q.run_id, q.company_name, q.country_send, q.country_receive, q.ticket_size].append((q.fx_rate_3, q.service_fee))
        sides.append(own)
    expected = {}
    for key in sides[0].keys() | sides[1].keys():
        out, pages = sides[0].get(key, []), set(sides[1].get(key, []))
        expected[key] = len(out), len(sides[1].get(key, [])), sum(q in pages for q in out)
    got = jobs.audit_quotes_against_pages(spark, small_dir).collect()
    assert {tuple(r)[:5]: tuple(r)[5:8] for r in got} == expected and len(got) == len(expected)
    assert Counter(r.verdict for r in got).keys() <= {"confirmed", "contradicted", "no_page", "not_published"}
