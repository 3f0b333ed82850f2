"""Positions in a total order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Here the rows are range-partitioned, sorted per partition and
stored; each row has its index within the partition, and a prefix sum over the
per-partition counts (one row per partition) turns that into a global position.
Range bounds are sampled anew whenever a plan runs, so counts and rows must both
come from the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope.storage import stored

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column); ties would
    make positions arbitrary.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = stored(ordered.withColumn("_rid", F.monotonically_increasing_id()), "global_rank")
    part = F.shiftright(F.col("_rid"), 33)
    counts = indexed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the broadcast is bounded by the partition count.
    ranked = indexed.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return ranked.withColumn(name, position).drop("_rid", "_part", "_offset")
