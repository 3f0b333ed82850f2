"""The anchor's rate from run to run, checked against a plain-Python statement of the rule."""

from __future__ import annotations

import numpy as np
import pandas as pd

from remitscope.operators.analytics import anchor_rate_drift
from remitscope.schemas import QUOTE_SNAPSHOTS
from tests.frames import assert_same_rows
from tests.test_pricing import num

# Made-up quotes: (seq, run, send, receive, company, ticket, rate, fee).  Odd rows:
# a repeated copy, a first anchor quote without a rate, a zero rate, a missing
# ticket, a ticket written with a comma, other providers, and a run gap.
ROWS = [
    (1, "2024-01-01", "USD", "INR", "meridian", "1000", "83.10", "5"),
    (1, "2024-01-01", "USD", "INR", "meridian", "1000", "83.10", "5"),
    (2, "2024-01-01", "USD", "INR", "meridian", "1000", "83.50", "5"),
    (3, "2024-01-01", "USD", "INR", "lumen", "1000", "82.00", "3"),
    (4, "2024-01-08", "USD", "INR", "meridian", "1,000", "83.30", "5"),
    (5, "2024-01-15", "USD", "INR", "meridian", "1000", None, "5"),
    (6, "2024-01-15", "USD", "INR", "meridian", "1000", "84.00", "5"),
    (7, "2024-01-22", "USD", "INR", "meridian", "1000", "84.20", "5"),
    (8, "2024-01-01", "EUR", "PHP", "meridian", "500", "0", "2"),
    (9, "2024-01-08", "EUR", "PHP", "meridian", "500", "61.25", "2"),
    (10, "2024-01-08", "EUR", "PHP", "meridian", None, "61.00", "2"),
    (11, "2024-02-05", "EUR", "PHP", "meridian", "500", "61.50", "2"),
    (12, "2024-02-05", "EUR", "PHP", "orbit", "500", "60.00", "2"),
]


def brute_force(rows, anchor="meridian"):
    once = {r[0]: r for r in rows}
    firsts = {}
    for seq, run, send, recv, company, ticket, rate, _ in sorted(once.values()):
        t = num(ticket)
        if company != anchor or t is None:
            continue
        firsts.setdefault((send, recv, t), {}).setdefault(run, (seq, num(rate)))
    out = []
    for (send, recv, t), runs in firsts.items():
        prev = None
        for run in sorted(runs):
            seq, rate = runs[run]
            prev_run, prev_rate = prev if prev else (None, None)
            change = rate - prev_rate if rate is not None and prev_rate is not None else None
            bps = None
            if rate is not None and prev_rate:
                bps = int(np.rint(10000.0 * (rate / prev_rate - 1.0)))
            out.append((run, send, recv, t, seq, rate, prev_run, prev_rate, change, bps))
            prev = (run, rate)
    cols = ["run_id", "country_send", "country_receive", "ticket_size", "anchor_seq", "anchor_rate",
            "prev_run_id", "prev_rate", "rate_change", "change_bps"]
    return pd.DataFrame(out, columns=cols)


def _frame(spark):
    return spark.createDataFrame(
        [(s, r, "f.csv", None, a, b, c, t, "2024-01-01 10:00:00", x, fee) for s, r, a, b, c, t, x, fee in ROWS],
        QUOTE_SNAPSHOTS,
    )


def test_anchor_rate_drift_matches_brute_force(spark):
    actual = anchor_rate_drift(_frame(spark)).toPandas()
    expected = brute_force(ROWS)
    assert len(actual) == len(expected) == 7
    assert_same_rows(actual, expected)


def test_first_anchor_quote_stands_even_without_a_rate(spark):
    rows = anchor_rate_drift(_frame(spark)).where("run_id = '2024-01-15'").collect()
    assert [(r.anchor_seq, r.anchor_rate, r.change_bps) for r in rows] == [(5, None, None)]
