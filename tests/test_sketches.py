"""Approximate sketches against exact answers computed row by row.

``percentile_approx`` with an accuracy above the group size is exact: it
returns the value at rank ceil(p * n) of the sorted group.  HyperLogLog++ is
held to three times its relative standard deviation.
"""

from __future__ import annotations

import math

from remitscope import jobs
from remitscope.operators.analytics import approx_keys_per_run
from remitscope.operators.quotes import distinct_quotes
from remitscope.sources.tables import read_table


def _exact_quantile(values, p):
    ordered = sorted(values)
    return ordered[max(math.ceil(p * len(ordered)), 1) - 1]


def test_spread_quantiles_are_exact_below_the_accuracy(spark, medium_dir):
    got = {
        (r.company_name, r.country_send, r.country_receive): (r.n, r.p50_bps, r.p90_bps)
        for r in jobs.approx_spread_quantiles(spark, medium_dir).collect()
    }
    priced = jobs.quote_comparison(spark, medium_dir).where("bps_status = 'ok'").toPandas()
    groups = priced.groupby(["company_name", "country_send", "country_receive"], dropna=False)["bps"]
    expected = {
        key: (len(v), _exact_quantile(list(v), 0.5), _exact_quantile(list(v), 0.9))
        for key, v in groups
    }
    assert len(expected) > 0
    assert max(n for n, _, _ in expected.values()) < 10000
    assert got == expected


def test_keys_per_run_within_the_error_bound(spark, medium_dir):
    quotes = distinct_quotes(
        read_table(spark, medium_dir, "quote_snapshots"),
        ["run_id", "company_name", "country_send", "country_receive", "ticket_size"],
    )
    rsd = 0.01
    got = {r.run_id: (r.approx_keys, r.n_rows) for r in approx_keys_per_run(quotes, rsd).collect()}
    pdf = quotes.toPandas()
    assert len(got) == pdf["run_id"].nunique(dropna=False)
    for run, rows in pdf.groupby("run_id", dropna=False):
        keys = {tuple(k) for k in rows[["company_name", "country_send", "country_receive", "ticket_size"]].itertuples(index=False)}
        approx, n_rows = got[run]
        assert n_rows == len(rows)
        assert abs(approx - len(keys)) <= 3 * rsd * len(keys)
