"""The weekly pipeline: all runs at once equals each run on its own."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitscope import jobs
from remitscope.plans.weekly import latest_run
from remitscope.sources.tables import read_table
from tests.frames import assert_same_rows


def test_all_runs_equal_each_run_alone(spark, small_dir):
    every = jobs.weekly_comparison_run(spark, small_dir)
    run = latest_run(read_table(spark, small_dir, "page_captures"))
    alone = jobs.weekly_comparison_run(spark, small_dir, run_id=run)
    assert alone.count() > 0
    assert alone.select("run_id").distinct().collect()[0]["run_id"] == run
    assert_same_rows(every.where(F.col("run_id") == run).toPandas(), alone.toPandas())
    runs = read_table(spark, small_dir, "quote_snapshots").select("run_id").distinct().count()
    assert every.select("run_id").distinct().count() > 1 or runs == 1
