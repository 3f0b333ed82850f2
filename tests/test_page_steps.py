"""Single steps of the page jobs: stamps, labels as columns, both providers' quotes together, packed screenshots."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from remitscope import jobs, settings
from remitscope.functions.html import quote_elements
from remitscope.operators.pages import label_column_name, pivot_labels
from remitscope.plans.page_quotes import labelled_page_quotes, routed_page_quotes
from remitscope.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_page_is_stamped(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    captures = read_table(spark, folder, "page_captures").where(F.col("company_name").isin("lumen", "orbit")).collect()
    first = {}
    for c in captures:
        if c.company_name == "lumen":
            first[c.run_id] = min(c.captured_at, first.get(c.run_id, c.captured_at))
    got = {r.seq: r for r in jobs.stamp_metadata(spark, folder).collect()}
    assert set(got) == {c.seq for c in captures if c.html is not None}
    for c in captures:
        if c.html is None:
            continue
        lumen = c.company_name == "lumen"
        time = first[c.run_id] if lumen else c.captured_at
        assert (got[c.seq].company_name, got[c.seq].timestamp) == (c.company_name, time.strftime("%Y-%m-%d %H:%M:%S"))
        if lumen:
            assert got[c.seq].ticket_size == c.ticket_size
        elif "start" not in (c.final_url or "") and "estimate-details" in (c.final_url or ""):
            sender = quote_elements(c.html)["sender_value"]
            assert got[c.seq].ticket_size == (sender and sender.replace("\xa0", " ").strip())
    # pages of corridors that failed are stamped too
    quoted = {r.seq for r in jobs.union_quotes(spark, folder).select("seq").collect()}
    assert {s for s, r in got.items() if r.fx_rate_3} - quoted


def test_labels_as_columns(spark):
    pairs = [("Our fee", "1"), ("Our fee", "2"), ("Exchange rate", ""), ("You send exactly", "USD"), ("Should arrive", "x"), ("Should arrive", "")]
    df = spark.createDataFrame([(1, pairs), (2, []), (3, None)], "seq long, pairs array<struct<k:string,v:string>>")
    got = {r.seq: r.asDict() for r in pivot_labels(df).collect()}
    names = [label_column_name(x) for x in settings.PAGE_LABELS]
    assert got[1] == dict.fromkeys(names) | {"seq": 1, "our_fee": "2", "exchange_rate": "", "you_send_exactly": "USD", "should_arrive": ""}
    assert got[2] == dict.fromkeys(names) | {"seq": 2} and got[3] == dict.fromkeys(names) | {"seq": 3}


def test_union_keeps_every_row_of_both(spark, small_dir):
    captures = read_table(spark, small_dir, "page_captures")
    captures = captures.unionByName(captures.where("seq % 7 = 0"))  # repeated captures repeat their quotes
    (labelled, _), (routed, _) = labelled_page_quotes(captures), routed_page_quotes(captures)
    captures.write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/union-test/page_captures.parquet")
    got = jobs.union_quotes(spark, path.rpartition("/")[0])
    columns = [c for c in got.columns if c != "row_no"]
    expected = Counter((None, *r) for r in labelled.select(columns).collect()) + Counter(tuple(r) for r in routed.select("row_no", *columns).collect())
    assert Counter(tuple(r) for r in got.select("row_no", *columns).collect()) == expected
