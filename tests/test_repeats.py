"""Batches applied again, in part or in whole, leave the tables as one clean pass does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from remitscope import jobs
from remitscope.plans.page_quotes import page_quotes
from remitscope.sources.tables import read_table
from remitscope.streaming import captures
from tests.frames import assert_same_rows


@pytest.mark.parametrize("stop", ["before", "after"])
def test_partly_written_capture_batch_counts_once(spark, tables_root, tmp_path, stop):
    table = read_table(spark, f"{tables_root}/odd", "page_captures")
    last = table.select("run_id").distinct().orderBy("run_id").limit(4).agg(F.max("run_id")).first()[0]
    table = table.where(F.col("run_id") <= last)
    handler = captures.capture_ingest_handler(str(tmp_path))
    whole = handler.recompute

    def interrupted(landed):
        # the pages are landed; the quotes of one provider may be written when the stop comes
        if stop == "after":
            part = whole(landed)[captures.OUTCOMES].where(F.col("company_name") == "orbit")
            part.write.partitionBy("run_id", "company_name").parquet(handler.output_path(captures.OUTCOMES))
        raise InterruptedError

    handler.recompute = interrupted
    with pytest.raises(InterruptedError):
        handler(table, 0)
    handler.recompute = whole
    handler(table, 0)
    expected, _ = page_quotes(table)
    assert_same_rows(captures.current_quotes(spark, str(tmp_path)).toPandas(), expected.toPandas())


def test_bundle_keeps_every_screenshot(spark, small_dir):
    bundle = jobs.evidence_bundle(spark, small_dir)
    files = bundle.inputFiles()
    assert len(files) == 1
    stored = spark.read.parquet(files[0]).select("path", "content")
    given = read_table(spark, small_dir, "evidence_files").select("path", "content")
    assert stored.exceptAll(given).isEmpty() and given.exceptAll(stored).isEmpty()
