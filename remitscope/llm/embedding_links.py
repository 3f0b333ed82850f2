"""Near-duplicate vectors by an epsilon grid order join.

For unit vectors, a cosine of at least ``c`` is a distance of at most
``eps = sqrt(2 - 2c)``.  Vectors are projected on their leading principal axes and sorted
by the grid cells of side ``eps`` they fall in, so near vectors tend to be near in the
sequence.  The sequence is cut into intervals of ``interval`` vectors with bounding boxes.
The join starts with the whole sequence against itself and descends: a pair of intervals
is split into pairs of its parts until single intervals are left, and a pair whose boxes
are more than ``eps`` apart is skipped with everything below it.  What remains is compared
exactly, in double precision.

Interval sizes are fixed whatever the data, so a dense cell is many intervals and never
one task.  Pairs of intervals are compared in tiles, so that an interval is sent once for
several others.  Links leave the task as counts and a forest.

Vectors of different lengths never link; each length is joined for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.llm.graph import components, local_roots
from remitscope.llm.tables import on_workers, stored

#: Principal axes that the grid and the boxes use.
AXES = 6
#: Vectors in an interval.
INTERVAL = 2048
#: Parts an interval of intervals is split into, and intervals on each side of a tile.
_FAN = 8


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long float lists as unit vectors in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: vec_id, v, and their length as size."""
    values = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), values.alias("v"), F.size("embedding").alias("size")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists(values, lambda v: v != 0)
    )


def _principal_axes(good: DataFrame, size: int, axes: int) -> np.ndarray:
    """Leading eigenvectors of the second moments, summed over all vectors by Spark."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column(0), size)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array([row.tobytes() for row in total])], ["at", "row"])

    def added(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(row) for row in group["row"].to_pylist()], axis=0)
        return pa.table({"at": group["at"][:1], "row": [total.tobytes()]})

    # as many rows as a vector has components
    parts = good.select("v").mapInArrow(moments, "at long, row binary").groupBy("at")
    matrix = np.zeros((size, size))
    for r in parts.applyInArrow(added, "at long, row binary").collect():
        matrix[r["at"]] = np.frombuffer(r["row"])
    _, vectors = np.linalg.eigh(matrix)
    return vectors[:, ::-1][:, :axes]


def _intervals(good: DataFrame, size: int, axes: np.ndarray, eps: float, interval: int) -> DataFrame:
    """Sort the vectors in grid order and pack each interval into one row with its bounding box."""
    k = axes.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _matrix(batch.column(1), size) @ axes
            cells = np.floor(p / eps).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(cells), pa.list_(pa.int32())), pa.array(list(p), pa.list_(pa.float64()))],
                ["vec_id", "v", "cells", "p"],
            )

    placed = good.select("vec_id", "v").mapInArrow(project, "vec_id long, v array<double>, cells array<int>, p array<double>")
    order = ["cells", "p", "vec_id"]
    # written once: positions and rows must come from the same sort
    ordered = stored(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
        "grid-order",
    )
    part = F.shiftright("at", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    at = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ordered.withColumn("part", part).join(starts, "part").withColumn("interval", F.floor(at / interval))

    def pack(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        p = np.stack(group["p"].to_pylist())
        vectors = _matrix(group["v"].combine_chunks(), size)
        return pa.table({
            "interval": group["interval"][:1], "ids": [group["vec_id"].to_numpy().tobytes()], "vectors": [vectors.tobytes()],
            **{f"lo{i}": [p[:, i].min()] for i in range(k)}, **{f"hi{i}": [p[:, i].max()] for i in range(k)},
        })

    los, his = ",".join(f"lo{i} double" for i in range(k)), ",".join(f"hi{i} double" for i in range(k))
    columns = numbered.select("interval", "vec_id", "v", "p")
    return stored(columns.groupBy("interval").applyInArrow(pack, f"interval long, ids binary, vectors binary,{los},{his}"), "grid-intervals")


def _near_pairs(intervals: DataFrame, k: int, eps: float) -> DataFrame:
    """Pairs (a <= b) of intervals whose boxes are within ``eps``, found level by level from the whole sequence down."""
    boxes = [intervals.select(F.col("interval").alias("id"), *(f"{s}{i}" for i in range(k) for s in ("lo", "hi")))]
    while (boxes[-1].agg(F.max("id")).first()[0] or 0) > 0:
        up = boxes[-1].groupBy(F.expr(f"id div {_FAN}").alias("id"))
        boxes.append(stored(up.agg(*(f(f"{s}{i}").alias(f"{s}{i}") for i in range(k) for s, f in (("lo", F.min), ("hi", F.max)))), "grid-boxes"))
    pairs = boxes[-1].select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in reversed(boxes[:-1]):
        a = level.select(*(F.col(c).alias(f"a_{c}") for c in level.columns), F.expr(f"id div {_FAN}").alias("a"))
        b = level.select(*(F.col(c).alias(f"b_{c}") for c in level.columns), F.expr(f"id div {_FAN}").alias("b"))
        gaps = [F.greatest(F.lit(0.0), F.expr(f"a_lo{i} - b_hi{i}"), F.expr(f"b_lo{i} - a_hi{i}")) for i in range(k)]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= eps * eps + 1e-9
        pairs = pairs.join(a, "a").join(b, "b").where((F.col("a_id") <= F.col("b_id")) & near)
        pairs = pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    return pairs


def _links(ids_a: np.ndarray, x: np.ndarray, ids_b: np.ndarray, y: np.ndarray, same: bool, least: float) -> tuple[np.ndarray, ...] | None:
    """Linked nodes of two intervals, their links found here, and the smallest node that each reaches."""
    links_a, links_b, forest = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), []
    for i in range(0, len(x), 256):
        i_at, j_at = np.nonzero(x[i : i + 256] @ y.T >= least)
        other = ids_a[i + i_at] != ids_b[j_at]
        i_at, j_at = i_at[other] + i, j_at[other]
        if len(i_at):
            links_a += np.bincount(i_at, minlength=len(x))
            links_b += np.bincount(j_at, minlength=len(y))
            forest.append(np.stack(local_roots(ids_a[i_at], ids_b[j_at])))
    if not forest:
        return None
    nodes, roots = local_roots(*np.concatenate(forest, axis=1))
    ids, links = (ids_a, links_a) if same else (np.concatenate([ids_a, ids_b]), np.concatenate([links_a, links_b]))
    order = np.argsort(ids, kind="stable")
    ends, starts = (np.searchsorted(ids[order], nodes, side) for side in ("right", "left"))
    total = np.concatenate([[0], np.cumsum(links[order])])
    return nodes, total[ends] - total[starts], roots


_FOUND = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def _compare(least: float):
    """Packed intervals of a tile, each with those it is compared with, to (node, links, root)."""

    def run(tile: pa.Table) -> pa.Table:
        held, partners = {}, {}
        for at, ids, vectors, others in zip(*(tile[c].to_pylist() for c in ("interval", "ids", "vectors", "partners"))):
            ids = np.frombuffer(ids, np.int64)
            held[at] = ids, np.frombuffer(vectors).reshape(len(ids), -1)
            partners.setdefault(at, []).extend(others)
        found = [_links(*held[a], *held[b], a == b, least) for a, others in partners.items() for b in others]
        found = [f for f in found if f is not None]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(list(map(pa.array, columns)), _FOUND)

    return run


def _compared(packed: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Links of the given pairs (a <= b) of packed intervals."""
    tile = [F.expr(f"{side} div {_FAN}").alias(f"tile_{side}") for side in "ab"]
    left = pairs.groupBy(*tile, F.col("a").alias("interval")).agg(F.collect_list("b").alias("partners"))
    right = pairs.select(*tile, F.col("b").alias("interval")).distinct().withColumn("partners", F.array().cast("array<long>"))
    met = left.unionByName(right).join(packed.select("interval", "ids", "vectors"), "interval")
    return met.groupBy("tile_a", "tile_b").applyInArrow(_compare(least), "node long, links long, root long")


def _short_lengths(rare: DataFrame, least: float) -> DataFrame:
    """Links of vectors whose length few others share: each length is a single interval."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, x = group["vec_id"].to_numpy(), _matrix(group["v"].combine_chunks(), group["size"][0].as_py())
        found = _links(ids, x, ids, x, True, least) or [np.zeros(0, np.int64)] * 3
        return pa.table(list(map(pa.array, found)), _FOUND)

    return rare.groupBy("size").applyInArrow(compare, "node long, links long, root long")


def near_vectors(vectors: DataFrame, least: float = 0.9, interval: int = INTERVAL, axes: int = AXES) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and group what is linked.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``; others are ignored):
    vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable, its own included), kept (vec_id = component_id).  Vectors of different lengths
    don't link; those that are null, zero or not finite link with nothing.  Rows with the same
    vec_id count as one node and don't link with each other.  An empty table gives an
    empty result.
    """
    good = _usable(on_workers(vectors))
    counts = stored(good.groupBy("size").agg(F.count(F.lit(1)).alias("n")), "vector-lengths")
    found = stored(_short_lengths(good.join(counts.where(F.col("n") <= interval), "size"), least), "vector-links")
    eps = float(np.sqrt(2 - 2 * least))
    # lengths with more than an interval of vectors: one for each model that made embeddings
    for size in [r["size"] for r in counts.where(F.col("n") > interval).collect()]:
        own = good.where(F.col("size") == size)
        top = _principal_axes(own, size, min(axes, size))
        packed = _intervals(own, size, top, eps, interval)
        pairs = stored(_near_pairs(packed, top.shape[1], eps), "grid-pairs")
        found = found.union(stored(_compared(packed, pairs, least), "vector-links"))
    links = found.groupBy(F.col("node").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    groups = components(found.select("node", "root")).toDF("vec_id", "component_id")
    out = vectors.select(F.col("vec_id").cast("long")).join(links, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      (F.col("vec_id") == component).alias("kept"))
