"""Corridors loaded from workbooks of many shapes, and what is set aside with its reason."""

from __future__ import annotations

from remitscope import jobs
from remitscope.operators.workbook_corridors import workbook_corridors

HEAD = ["Sending country", "Receiving country", "ticket size 1", "ticket size 2", "ticket size 3"]


def test_stored_workbooks(spark, small_dir):
    rows = jobs.scan_workbook_rows(spark, small_dir).toPandas()
    assert not rows.duplicated(["path", "sheet_no", "row_no"]).any()
    loaded = jobs.load_corridor_workbooks(spark, small_dir).toPandas()
    assert len(loaded) > 0 and set(loaded["path"]) <= set(rows["path"])
    assert not loaded.duplicated(["path", "sheet_no", "row_no"]).any()
