"""Fees from run to run, checked against a plain-Python statement of the rule."""

from __future__ import annotations

import pandas as pd

from remitscope.operators.analytics import fee_change_by_run
from remitscope.operators.quotes import price_quotes
from remitscope.schemas import QUOTE_SNAPSHOTS
from tests.frames import assert_same_rows
from tests.test_pricing import num

# Made-up quotes: (seq, run, send, receive, company, ticket, rate, fee).  Odd rows:
# a repeated copy, an unreadable first fee in a run, a missing ticket, a fee
# written with a comma, and a provider missing from one run.
ROWS = [
    (1, "2024-01-01", "USD", "INR", "lumen", "1000", "83.0", "4.99"),
    (1, "2024-01-01", "USD", "INR", "lumen", "1000", "83.0", "4.99"),
    (2, "2024-01-01", "USD", "INR", "lumen", "1000", "83.1", "3.00"),
    (3, "2024-01-01", "USD", "INR", "orbit", "1000", "82.5", "7"),
    (4, "2024-01-08", "USD", "INR", "lumen", "1000", "83.2", "Free?"),
    (5, "2024-01-08", "USD", "INR", "lumen", "1000", "83.2", "5.49"),
    (6, "2024-01-08", "USD", "INR", "lumen", None, "83.2", "1.00"),
    (7, "2024-01-15", "USD", "INR", "orbit", "1,000", "82.9", "1,250"),
    (8, "2024-01-15", "USD", "INR", "lumen", "1000", "83.4", "5.49"),
    (9, "2024-01-15", "USD", "INR", "meridian", "1000", "83.5", "0"),
]


def brute_force(rows):
    once = {r[0]: r for r in rows}
    firsts = {}
    for seq, run, send, recv, company, ticket, _, fee in sorted(once.values()):
        t, f = num(ticket), num(fee)
        if t is None or f is None:
            continue
        firsts.setdefault((company, send, recv, t), {}).setdefault(run, f)
    out = []
    for (company, send, recv, t), runs in firsts.items():
        prev_run, prev_fee = None, None
        for run in sorted(runs):
            fee = runs[run]
            change = fee - prev_fee if prev_fee is not None else None
            out.append((run, company, send, recv, t, fee, prev_run, prev_fee, change))
            prev_run, prev_fee = run, fee
    cols = ["run_id", "company_name", "country_send", "country_receive", "ticket_size", "service_fee",
            "prev_run_id", "prev_fee", "fee_change"]
    return pd.DataFrame(out, columns=cols)


def test_fee_change_matches_brute_force(spark):
    snaps = spark.createDataFrame(
        [(s, r, "f.csv", None, a, b, c, t, "2024-01-01 10:00:00", x, fee) for s, r, a, b, c, t, x, fee in ROWS],
        QUOTE_SNAPSHOTS,
    )
    actual = fee_change_by_run(price_quotes(snaps)).toPandas()
    expected = brute_force(ROWS)
    assert len(actual) == len(expected) == 6
    assert_same_rows(actual, expected)
