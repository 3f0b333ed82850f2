"""Positions in a total order stay right when range bounds are sampled from a single row."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitscope.operators.ranking import global_rank


def test_every_row_gets_its_own_position(spark):
    settings = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(5000, numPartitions=6).select(F.pmod(F.xxhash64("id"), F.lit(50)).alias("a"), "id", F.repeat(F.lit("x"), 40).alias("load"))
        got = global_rank(rows, [F.col("a").asc(), F.col("id").asc()]).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r["rank"] for r in sorted(got, key=lambda r: (r.a, r.id))] == list(range(1, 5001))
