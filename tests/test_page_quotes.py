"""Page-to-quote jobs against a plain-Python statement of their rules, over the smallest tables.

The HTML step (``quote_elements``) is tested on its own; here its output feeds
both the Spark jobs and a row-by-row reading of the pairing, layout and
failed-corridor rules.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

import pytest

from remitscope import settings
from remitscope.functions.html import quote_elements
from remitscope.operators.pages import labelled_quotes, parse_captures, routed_quotes, run_first_capture
from remitscope.plans.page_quotes import labelled_page_quotes, routed_page_quotes
from remitscope.sources.tables import read_table
from tests.frames import assert_same_rows


def _captures(spark, small_dir) -> pd.DataFrame:
    return read_table(spark, small_dir, "page_captures").toPandas()


def _fmt(ts) -> str:
    return pd.Timestamp(ts).strftime("%Y-%m-%d %H:%M:%S")


def labelled_rows(caps: pd.DataFrame) -> pd.DataFrame:
    labels = set(settings.PAGE_LABELS)
    lumen = caps[caps.company_name == settings.LABELLED_PROVIDER]
    first = lumen.groupby("run_id").captured_at.min()
    out = []
    for r in lumen[lumen.html.notna()].itertuples():
        text = quote_elements(r.html)["labelled_text"]
        toks = [t for t in text.split("\n") if t and t not in settings.NOISE_TOKENS]
        values, taken = {}, set()
        for i, t in enumerate(toks):
            if t in labels:
                nxt = toks[i + 1] if i + 1 < len(toks) else None
                values[t] = nxt if nxt is not None and nxt not in labels else ""
                if nxt is not None and nxt not in labels:
                    taken.add(i + 1)
        extras = [t for i, t in enumerate(toks) if t not in labels and i not in taken]
        receive = values.get(settings.LABEL_RECEIVE, values.get(settings.LABEL_RECEIVE_FALLBACK))
        needed = [values.get(settings.LABEL_SEND), receive, values.get(settings.LABEL_RATE), values.get(settings.LABEL_FEE)]
        if any(v is None for v in needed):
            continue
        out.append(dict(seq=r.seq, run_id=r.run_id, company_name="lumen", country_send=needed[0],
                        country_receive=needed[1], ticket_size=r.ticket_size, timestamp=_fmt(first[r.run_id]),
                        fx_rate_3=needed[2], service_fee=needed[3], extras=tuple(extras)))
    return pd.DataFrame(out)


def _group(pattern, text, g=1):
    m = re.search(pattern, text)
    return (m.group(g) or None) if m else None


def _clean(v):
    return None if v is None else v.replace(" ", " ").strip()


def routed_rows(caps: pd.DataFrame) -> pd.DataFrame:
    orbit = caps[caps.company_name == settings.ROUTED_PROVIDER]
    staged = []
    for r in orbit.itertuples():
        url = r.final_url if isinstance(r.final_url, str) else ""
        layout = "summary" if "start" in url else "form" if "estimate-details" in url else "unknown"
        parts = quote_elements(r.html) if isinstance(r.html, str) else None
        failed = parts is None or layout == "unknown" or (layout == "form" and parts["sender_value"] is None)
        values = (None, None, None)
        if not failed and layout == "summary":
            t = _clean(parts["summary_text"])
            if "discount" in t.lower():
                fee = _group(settings.SUMMARY_FEE_DISCOUNT, t)
                rate = _group(settings.SUMMARY_RATE, t, 1)
            else:
                fee = _group(settings.SUMMARY_FEE, t)
                rate = _group(settings.SUMMARY_RATE, t, 2)
            values = (_group(settings.SUMMARY_TICKET, t), rate, fee)
        elif not failed:
            rate = "Error" if parts["rate_text"] is None else _group(settings.FORM_RATE_PATTERN, _clean(parts["rate_text"]))
            if parts["strike_fee"] is not None:
                fee = _clean(parts["strike_fee"])
            elif parts["fee_text"] is not None:
                fee = _group(settings.FORM_FEE_PATTERN, _clean(parts["fee_text"]))
            elif parts["fee_value"] is not None:
                fee = _clean(parts["fee_value"])
            else:
                fee = "Error"
            values = (_clean(parts["sender_value"]), rate, fee)
        staged.append((r, failed, values))
    bad = {(r.run_id, r.row_no) for r, failed, _ in staged if failed}
    out = []
    for r, failed, (ticket, rate, fee) in staged:
        if (r.run_id, r.row_no) in bad or None in (ticket, rate, fee):
            continue
        out.append(dict(seq=r.seq, run_id=r.run_id, row_no=r.row_no, company_name="orbit", country_send=r.country_send,
                        country_receive=r.country_receive, ticket_size=ticket, timestamp=_fmt(r.captured_at),
                        fx_rate_3=rate, service_fee=fee))
    return pd.DataFrame(out)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def test_labelled_page_quotes(spark, folder):
    small_dir = folder
    caps = read_table(spark, small_dir, "page_captures")
    got, _ = labelled_page_quotes(caps)
    expected = labelled_rows(_captures(spark, small_dir))
    assert len(expected) > 0
    assert_same_rows(got.toPandas(), expected)


def test_routed_page_quotes(spark, folder):
    small_dir = folder
    caps = read_table(spark, small_dir, "page_captures")
    got, rejects = routed_page_quotes(caps)
    expected = routed_rows(_captures(spark, small_dir))
    assert len(expected) > 0
    assert_same_rows(got.toPandas(), expected)
    # Every orbit capture is either a quote or a reject, never both.
    orbit = caps.where(F.col("company_name") == settings.ROUTED_PROVIDER).count()
    assert got.count() + rejects.count() == orbit


def test_pages_are_read_once_for_quotes_and_rejects(spark, small_dir):
    parsed = parse_captures(spark.read.parquet(f"{small_dir}/page_captures.parquet").limit(20))
    lumen, orbit = (parsed.where(F.col("company_name") == name) for name in ("lumen", "orbit"))
    for quotes, rejects in (labelled_quotes(lumen, run_first_capture(lumen)), routed_quotes(orbit)):
        assert set(quotes.inputFiles()) <= set(rejects.inputFiles())
        assert not [f for f in quotes.inputFiles() if "page_captures" in f]
