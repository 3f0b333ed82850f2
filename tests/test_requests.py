"""Request addresses and screenshot paths against a plain-Python statement of their rules."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
import pytest

from remitscope import jobs, settings
from remitscope.sources.tables import read_table
from tests.frames import assert_same_rows
from tests.test_countries import best
from tests.test_pricing import num


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def plain(x: float) -> str:
    text = format(Decimal(repr(x)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def resolved(spark, folder):
    corridors = read_table(spark, folder, "corridor_rows").toPandas()
    countries = read_table(spark, folder, "countries_ref").toPandas()
    codes = read_table(spark, folder, "iso_currency").toPandas()
    by_code = codes.groupby("iso2").currency.agg(list).to_dict()
    rows = {}
    for r in corridors.itertuples():
        s_iso, _ = best(r.send_name, countries)
        r_iso, _ = best(r.receive_name, countries)
        found = by_code.get(r_iso, []) if r_iso is not None else []
        currency = found[0] if len(found) == 1 else None
        rows[r.row_no] = (r, s_iso, r_iso, currency)
    return rows


def test_request_urls(spark, folder):
    out = []
    for row_no, (r, s_iso, r_iso, currency) in resolved(spark, folder).items():
        if s_iso is None or s_iso.lower() in settings.EXCLUDED_SENDERS:
            continue
        for slot, t in ((1, r.ticket_1), (2, r.ticket_2), (3, r.ticket_3)):
            if t is None or (isinstance(t, float) and math.isnan(t)) or t == 0:
                continue
            parts = (s_iso, r_iso, currency)
            url = None if None in parts else (
                f"https://orbit-remit.test/{s_iso.lower()}/en/web/send-money/start?ReceiveCountry={r_iso.upper()}"
                f"&ISOCurrency={currency}&SendAmount={plain(t)}&FundsOut=BA&FundsIn=BA"
            )
            out.append(dict(row_no=row_no, slot=slot, url=url))
    got = jobs.request_urls(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(out))


def test_evidence_paths(spark, folder):
    rows = resolved(spark, folder)
    caps = read_table(spark, folder, "page_captures").toPandas()
    out = []
    for c in caps.itertuples():
        if c.company_name == settings.ROUTED_PROVIDER:
            _, send, receive, _ = rows.get(c.row_no, (None, None, None, None))
        else:
            send, receive = c.country_send, c.country_receive
        t = num(c.ticket_size)
        ticket = None if t is None else str(int(t))
        parts = (c.run_id, c.company_name, send, receive, ticket)
        path = None if None in parts else f"runs/{c.run_id}/screenshots/{c.company_name}/{send}_{receive}_{ticket}.png"
        out.append(dict(seq=c.seq, path=path))
    got = jobs.evidence_paths(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(out))
