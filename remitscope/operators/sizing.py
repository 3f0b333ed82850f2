"""Broadcast a join side only when it is shown to be small.

The reference tables (countries, currency codes, the corridor workbook and
what is derived from them) are small in practice, but nothing guarantees it.
Before a side is broadcast, ``limit(max_rows + 1).count()`` checks its size;
the limit lets Spark stop reading as soon as the bound is passed, so the check
is cheap even when the side turns out large.  A side over the bound is left as
it is and Spark plans a shuffled join instead, which adaptive execution may
still turn into a broadcast once it has seen the real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: reference rows are narrow (a few short
# strings and numbers), so this stays in the tens of megabytes per executor.
MAX_BROADCAST_ROWS = 200_000


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bounded_by: DataFrame | None = None) -> DataFrame:
    """``side`` with a broadcast hint when it holds at most ``max_rows`` rows, else unchanged.

    ``bounded_by`` is an input whose row count bounds ``side``'s (for a side
    derived by filtering, de-duplicating or aggregating it); checking the input
    avoids computing the derivation twice.
    """
    probe = side if bounded_by is None else bounded_by
    return F.broadcast(side) if at_most(probe, max_rows) else side


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt over the cluster's cores: few of them, each of which will expand into many."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


# Rows per chunk when a table too large to fold whole is attached in chunks.
FOLD_CHUNK_ROWS = 10_000


def with_table_array(rows: DataFrame, table: DataFrame, column: str, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """(``rows`` with ``column``: an array of ``table``'s rows as structs, chunked).

    A table of at most ``max_rows`` rows (default :data:`MAX_BROADCAST_ROWS`)
    is folded once into one array, a scalar subquery evaluated once, and the
    same array is attached to every row; ``chunked`` is False.

    A larger table is cut into chunks of about :data:`FOLD_CHUNK_ROWS` rows by a
    hash of its columns.  Each row is repeated once per chunk and carries that
    chunk's array, through an equi-join on the chunk number, so no task holds
    more than one chunk and no pair of rows is ever emitted; ``chunked`` is
    True and the caller combines a row's per-chunk results (explode them, or
    aggregate them per row).
    """
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    entry = F.struct(*table.columns)
    if at_most(table, limit):
        folded = table.select(F.collect_list(entry)).scalar()
        return rows.withColumn(column, folded), False
    n_chunks = max(1, -(-table.count() // FOLD_CHUNK_ROWS))
    chunk = F.pmod(F.xxhash64(*table.columns), F.lit(n_chunks))
    chunks = table.groupBy(chunk.alias("_chunk")).agg(F.collect_list(entry).alias(column))
    repeated = rows.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_chunks - 1).cast("long"))))
    return repeated.join(chunks, "_chunk").drop("_chunk"), True

