"""The priced history from stored pages against a plain-Python statement of the pricing rules."""

from __future__ import annotations

import pytest

from remitscope import jobs, settings
from tests.test_pricing import num


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_from_pages(spark, tables_root, folder):
    raw = [r.asDict() for r in jobs.union_quotes(spark, f"{tables_root}/{folder}").collect()]
    raw += [{**r, "company_name": settings.ANCHOR} for r in raw if r["company_name"] == settings.ROUTED_PROVIDER]

    def key(r):
        return r["run_id"], r["country_send"], r["country_receive"], num(r["ticket_size"])

    anchors = {}
    for r in sorted(raw, key=lambda r: r["seq"]):
        if r["company_name"] == settings.ANCHOR and key(r)[3] is not None:
            anchors.setdefault(key(r), num(r["fx_rate_3"]))

    def spread(r):
        rate = num(r["fx_rate_3"])
        if r["company_name"] == settings.ANCHOR:
            return 0, "anchor"
        if rate is None:
            return 0, "no_rate"
        if rate == 0:
            return None, "zero_rate"
        if key(r) not in anchors:
            return 0, "no_anchor"
        if anchors[key(r)] is None:
            return 0, "no_anchor_rate"
        return round(10000 * (anchors[key(r)] / rate - 1)), "ok"

    got = jobs.backfill_from_pages(spark, f"{tables_root}/{folder}").collect()
    found = {(r.seq, r.company_name): (r.run_id, r.ticket_size, r.fx_rate_3, r.bps, r.bps_status) for r in got}
    assert len(found) == len(got)
    assert found == {
        (r["seq"], r["company_name"]): (r["run_id"], num(r["ticket_size"]), num(r["fx_rate_3"]), *spread(r)) for r in raw
    }
