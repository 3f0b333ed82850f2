"""Requests and changes from run workbooks, against plain Python over the loaded corridors."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from remitscope import jobs, settings
from remitscope.storage import stored
from tests.test_countries import best

PATH = re.compile(r"^workbooks/([^/]+)/([^/]+)\.xlsx$")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, tables_root):
    folder = f"{tables_root}/{request.param}"
    countries = spark.read.parquet(f"{folder}/countries_ref.parquet").toPandas()
    codes, known = {}, {}
    corridors = jobs.load_corridor_workbooks(spark, folder).collect()
    for c in corridors:
        for name in (c.send_name, c.receive_name):
            if name not in known:
                known[name] = best(name, countries)[0]
    for r in jobs.scan_workbook_rows(spark, folder).collect():
        if (m := PATH.match(r.path)) and m[2] == "country_code" and r.sheet_no == 1:
            codes.setdefault(m[1], []).append((r.row_no, r.cells))
    return folder, corridors, known, codes


def _currency(rows: list, iso2: str | None) -> str | None:
    header = next((cells for row_no, cells in rows if row_no == 1), [])
    if "ISO2 Name" not in header or "CURRENCY CODE" not in header or iso2 is None:
        return None
    at, value = header.index("ISO2 Name"), header.index("CURRENCY CODE")
    found = [cells[value] if value < len(cells) else None for row_no, cells in rows if row_no > 1 and at < len(cells) and cells[at] == iso2]
    return found[0] if len(found) == 1 and found[0] and found[0].strip() else None


def test_requests(spark, loaded):
    folder, corridors, known, codes = loaded
    expected = set()
    for c in corridors:
        run = PATH.match(c.path)
        send, receive = known[c.send_name], known[c.receive_name]
        if c.sheet != "Corridor pair" or not run or send is None or send.lower() in {x.lower() for x in settings.EXCLUDED_SENDERS}:
            continue
        currency = _currency(codes.get(run[1], []), receive)
        expected |= {
            (run[1], c.path, c.sheet_no, c.row_no, slot, send, receive, currency, ticket)
            for slot, ticket in enumerate((c.ticket_1, c.ticket_2, c.ticket_3), 1) if ticket
        }
    got = jobs.plan_requests_from_workbooks(spark, folder).collect()
    assert len(got) == len(expected) and {tuple(r)[:-1] for r in got} == expected
    assert all((r.url is None) == (r.receive_currency is None or r.receive_iso2 is None) for r in got)
    assert all(f"{r.send_iso2.lower()}" in r.url and r.receive_currency in r.url for r in got if r.url)


def test_changes(spark, loaded):
    folder, corridors, known, _ = loaded
    versions = defaultdict(lambda: defaultdict(set))
    for c in corridors:
        if m := PATH.match(c.path):
            pair = known[c.send_name], known[c.receive_name]
            own = versions[m[2], m[1][10:]][m[1]]
            own |= {(*pair, t) for t in (c.ticket_1, c.ticket_2, c.ticket_3) if t and None not in pair}
    expected = set()
    for (workbook, _), runs in versions.items():
        order = sorted(runs)
        for before, run in zip(order, order[1:]):
            expected |= {(run, workbook, *x, before, "added") for x in runs[run] - runs[before]}
            expected |= {(run, workbook, *x, before, "dropped") for x in runs[before] - runs[run]}
    got = jobs.corridor_workbook_changes(spark, folder).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
