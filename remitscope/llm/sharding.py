"""Shards that all carry the corpus's source mixture.

Rows are shuffled by a seeded hash and ranked within their source.  The fractional rank
(rank over rows of the source) spreads every source evenly over 0..1, so sorting by it
interleaves the sources in proportion, and any run of consecutive rows has the mixture.
Cutting the sequence into equal runs gives the shards: row counts differ by one at most.

Rows are ranked by narrow keys and joined back whole, so their texts are moved once.  No
source is ranked in one task.  The hash, and later the fractional rank, is uniform, so
its value range is cut into buckets of bounded size; a row's rank is the number of rows in
earlier buckets (a small count table) plus its place in its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope.llm.tables import bucket_count, stored, unit_hash


def _ranked(rows: DataFrame, groups: list[str], bucket: Column, order: list[Column], rank: str) -> DataFrame:
    """Add ``rank`` (from 0 within ``groups``): rows in earlier buckets plus the place in the own bucket."""
    rows = rows.withColumn("_bucket", bucket)
    sizes = rows.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order))
    placed = rows.withColumn("_place", place - 1)
    return placed.join(starts, [*groups, "_bucket"]).withColumn(rank, F.col("_start") + F.col("_place")).drop(
        "_bucket", "_start", "_place"
    )


def place_in_shard(at: Column, total: int, shards: int) -> tuple[Column, Column]:
    """Shard and slot of the row at each place of the interleaved sequence of ``total`` rows."""
    places, rows = F.lit(shards).cast("long"), F.lit(max(total, 1)).cast("long")
    shard = F.call_function("div", at.cast("long") * places, rows)
    first = F.call_function("div", shard * rows + places - 1, places)
    return shard.cast("int"), at - first


def interleaved_shards(rows: DataFrame, source: str, keys: list[str], shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps in each shard).

    ``keys`` name columns that tell rows apart and seed the shuffle; rows equal in all of
    them are interchangeable.  Null sources form a source of their own.  With fewer rows
    than shards, some shards stay empty; an empty table gives an empty result.  All other
    columns of ``rows`` are kept as they are.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    # numbered where they are stored, so that the numbers hold for every later read
    whole = stored(rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("number")), "shard-rows")
    own = [F.col(f"row.`{k}`") for k in keys]
    rows = whole.select(
        "number", F.coalesce(F.col(f"row.`{source}`").cast("string"), F.lit("\0none")).alias("_source"),
        unit_hash(*own, seed=seed).alias("_u"), F.struct(*own).alias("_keys"),
    )
    rows = stored(rows, "shards")
    totals = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_total"))
    total = rows.count()
    buckets = bucket_count(total)
    order = [F.col("_u"), F.col("_keys"), F.col("number")]
    ranked = _ranked(rows, ["_source"], F.floor(F.col("_u") * buckets), order, "_rank").join(
        F.broadcast(totals) if totals.count() <= 100_000 else totals, "_source"
    )
    ranked = ranked.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_total"))
    dealt = _ranked(
        ranked.withColumn("_all", F.lit(0)),
        ["_all"],
        F.floor(F.col("_part") * buckets),
        [F.col("_part"), F.col("_source")],
        "_at",
    )
    shard, slot = place_in_shard(F.col("_at"), total, shards)
    return whole.join(dealt.select("number", shard.alias("shard"), slot.alias("slot")), "number").select("row.*", "shard", "slot")
