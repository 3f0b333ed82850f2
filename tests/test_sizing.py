"""Broadcast only sides shown to be small; larger sides still join correctly."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitscope import jobs
from remitscope.operators import sizing
from remitscope.operators.sizing import at_most, broadcast_if_small, with_table_array
from tests.frames import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_at_most_counts_up_to_the_bound(spark):
    df = spark.range(10)
    assert at_most(df, 10)
    assert not at_most(df, 9)
    assert at_most(spark.range(0), 0)


def test_small_side_is_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 7)
        small = spark.range(7).withColumnRenamed("id", "k")
        joined = big.join(broadcast_if_small(small, max_rows=7), "k")
        assert "BroadcastHashJoin" in _plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_side_over_the_bound_joins_without_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 7)
        side = spark.range(7).withColumnRenamed("id", "k")
        joined = big.join(broadcast_if_small(side, max_rows=6), "k")
        assert "BroadcastHashJoin" not in _plan(joined)
        assert joined.count() == 1000
        # The bound may be checked on an input that bounds the side.
        hinted = big.join(broadcast_if_small(side.distinct(), max_rows=7, bounded_by=side), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def _expand(df):
    return df.select("r", F.inline("t")).toPandas()


def test_table_array_in_chunks_equals_one_fold(spark, monkeypatch):
    rows = spark.range(4).withColumnRenamed("id", "r")
    table = spark.range(23).withColumn("v", F.col("id") * 3)
    folded, chunked = with_table_array(rows, table, "t")
    assert not chunked
    monkeypatch.setattr(sizing, "FOLD_CHUNK_ROWS", 5)
    pieces, chunked = with_table_array(rows, table, "t", max_rows=10)
    assert chunked
    assert max(len(r.t) for r in pieces.collect()) < 23
    assert_same_rows(_expand(pieces), _expand(folded))
    assert _expand(folded).shape[0] == 4 * 23


def test_fuzzy_match_and_grid_unchanged_in_chunks(spark, small_dir, monkeypatch):
    expected_codes = jobs.fuzzy_country(spark, small_dir).toPandas()
    expected_grid = jobs.grid_quotes(spark, small_dir).toPandas()
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(sizing, "FOLD_CHUNK_ROWS", 7)
    assert_same_rows(jobs.fuzzy_country(spark, small_dir).toPandas(), expected_codes)
    assert_same_rows(jobs.grid_quotes(spark, small_dir).toPandas(), expected_grid)
