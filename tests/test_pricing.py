"""Pricing against the anchor, checked against a plain-Python statement of the rule."""

from __future__ import annotations

import re

import numpy as np

from remitscope.operators.quotes import PRICED_COLUMNS, price_quotes
from remitscope.schemas import QUOTE_SNAPSHOTS
from tests.frames import assert_same_rows

import pandas as pd

NUM = re.compile(r"[\d,]+(\.\d+)?")


def num(text):
    if text is None:
        return None
    m = NUM.search(text)
    if not m:
        return None
    s = m.group(0).replace(",", "")
    return float(s) if s else None


def brute_force(rows, anchor="meridian"):
    """Every rule spelled out row by row; repeated copies of a seq count once."""
    once = {r[0]: r for r in rows}
    parsed = []
    for seq, run, send, recv, company, ticket, ts, rate, fee in once.values():
        parsed.append(dict(seq=seq, run=run, send=send, recv=recv, company=company,
                           ticket=num(ticket), rate=num(rate), fee=num(fee)))
    out = []
    for q in parsed:
        anchors = [a for a in parsed if a["company"] == anchor and a["ticket"] is not None
                   and (a["run"], a["send"], a["recv"], a["ticket"]) == (q["run"], q["send"], q["recv"], q["ticket"])]
        first = min(anchors, key=lambda a: a["seq"]) if anchors else None
        if q["company"] == anchor:
            bps, status = 0, "anchor"
        elif q["rate"] is None:
            bps, status = 0, "no_rate"
        elif q["rate"] == 0:
            bps, status = None, "zero_rate"
        elif first is None:
            bps, status = 0, "no_anchor"
        elif first["rate"] is None:
            bps, status = 0, "no_anchor_rate"
        else:
            bps, status = int(np.round(10000 * (first["rate"] / q["rate"] - 1))), "ok"
        parts = (q["ticket"], q["fee"], q["rate"])
        amount = None if None in parts else float(np.round((q["ticket"] - q["fee"]) * q["rate"], 4))
        out.append(dict(seq=q["seq"], company_name=q["company"], ticket_size=q["ticket"], fx_rate_3=q["rate"],
                        service_fee=q["fee"], amount_receive=amount, bps=bps, bps_status=status))
    return pd.DataFrame(out)


# Made-up quotes covering every status and the odd inputs the snapshots hold.
ROWS = [
    (1, "2024-03-04-n01", "USD", "INR", "meridian", "1,000.00", "2024-03-04 10:00:00", "83.5000", "0.00"),
    (2, "2024-03-04-n01", "USD", "INR", "lumen", "1000", "3/4/2024 10:05", "83.1234", "7.42 USD"),
    (2, "2024-03-04-n01", "USD", "INR", "lumen", "1000", "3/4/2024 10:05", "83.1234", "7.42 USD"),  # file loaded twice
    (3, "2024-03-04-n01", "USD", "INR", "meridian", "1000", "2024-03-04 10:01:00", "90.0", "0"),   # later anchor: ignored
    (4, "2024-03-04-n01", "USD", "INR", "orbit", "1,000", "2024-03-04 10:02:00", "Error", "Error"),
    (5, "2024-03-04-n01", "USD", "INR", "orbit", "1000", "2024-03-04 10:02:00", "0.00", "2.00"),
    (6, "2024-03-04-n01", "USD", "MXN", "orbit", "1000", "2024-03-04 10:02:00", "17.1", "2.00"),
    (7, "2024-03-04-n01", "GBP", "EUR", "meridian", "500", "2024-03-04 10:02:00", None, "1.00"),
    (8, "2024-03-04-n01", "GBP", "EUR", "lumen", "500.00", "2024-03-04 10:02:00", "1.15", "600 GBP"),
    (9, "2024-03-04-n01", "GBP", "EUR", "meridian", "500", "2024-03-04 10:03:00", "1.20", "1.00"),
    (10, "2024-03-04-n01", "GBP", "EUR", "lumen", "", "bad time", "1.15", "1.00"),
    (11, "2024-03-04-n01", "GBP", "EUR", "meridian", "", "bad time", "1.16", "1.00"),  # null ticket never matches
    (12, "2024-03-11-n02", "USD", "INR", "lumen", "1000", "2024-03-11 10:00:00", "83.0", "1"),  # other run: no anchor
]


def test_price_quotes_matches_brute_force(spark):
    df = spark.createDataFrame(
        [(s, r, "f.csv", None, a, b, c, t, ts, x, fee) for s, r, a, b, c, t, ts, x, fee in ROWS], QUOTE_SNAPSHOTS
    )
    got = price_quotes(df)
    assert tuple(got.columns) == PRICED_COLUMNS
    assert_same_rows(got.toPandas(), brute_force(ROWS))


def test_price_quotes_statuses(spark):
    df = spark.createDataFrame(
        [(s, r, "f.csv", None, a, b, c, t, ts, x, fee) for s, r, a, b, c, t, ts, x, fee in ROWS], QUOTE_SNAPSHOTS
    )
    status = {r["seq"]: r["bps_status"] for r in price_quotes(df).collect()}
    assert status == {
        1: "anchor", 2: "ok", 3: "anchor", 4: "no_rate", 5: "zero_rate", 6: "no_anchor", 7: "anchor",
        8: "no_anchor_rate", 9: "anchor", 10: "no_anchor", 11: "anchor", 12: "no_anchor",
    }


def test_anchor_join_does_not_multiply_rows(spark):
    df = spark.createDataFrame(
        [(s, r, "f.csv", None, a, b, c, t, ts, x, fee) for s, r, a, b, c, t, ts, x, fee in ROWS], QUOTE_SNAPSHOTS
    )
    assert price_quotes(df).count() == len({r[0] for r in ROWS})
