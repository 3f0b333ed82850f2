"""Vector links against the full matrix of cosines."""

from __future__ import annotations

import numpy as np

from remitscope.llm.embedding_links import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, interval long, part string"


def _vectors():
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(240, 12))
    x[40:120] = x[:80] + rnd.normal(size=(80, 12)) * 0.25
    x[120:200] = x[0] + rnd.normal(size=(80, 12)) * 0.2  # one dense group
    x[200:210] = x[200] * np.arange(1, 11)[:, None]
    return x.astype(np.float32)


def test_links_and_groups(spark):
    x = _vectors()
    rows = [(i, [float(v) for v in r], 0, None, None) for i, r in enumerate(x)]
    rows += [(900, None, 1, 1, "x"), (901, [0.0] * 12, 1, 1, "x"), (902, [float("nan")] * 12, 1, 1, "x"),
             (903, [None, *[1.0] * 11], 1, 1, "x"), (904, [1.0], 1, 1, "x"), (None, rows[0][1], 1, 1, "x")]
    y = x.astype(float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near = (y @ y.T >= 0.9) & ~np.eye(len(y), dtype=bool)
    root = np.arange(len(y))
    for _ in range(len(y)):
        root = np.minimum(root, np.where(near, root, len(y)).min(axis=1))
    for interval in (16, 2048):
        got = near_vectors(spark.createDataFrame(rows, SCHEMA), 0.9, interval).collect()
        assert len(got) == len(rows)
        for r in got:
            if r.vec_id is None or r.vec_id >= 900:
                assert r.n_links == 0 and r.component_id == r.vec_id
            else:
                assert (r.n_links, r.component_id, r.kept) == (near[r.vec_id].sum(), root[r.vec_id], root[r.vec_id] == r.vec_id)


def test_every_length_is_linked(spark):
    """Vectors of several lengths, common and rare, each against the cosines within its own length."""
    rnd = np.random.default_rng(8)
    vectors = {}
    for size, count in ((12, 90), (5, 40), (3, 2), (7, 1)):
        x = rnd.normal(size=(count, size))
        x[count // 2 :] = x[: count - count // 2]  # every vector twice, but for the last length
        vectors |= {len(vectors) + i: v for i, v in enumerate(x)}
    rows = [(i, [float(c) for c in v], 0, None, None) for i, v in vectors.items()]
    expected = {}
    for i, v in vectors.items():
        near = [j for j, w in vectors.items() if len(w) == len(v) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.9]
        expected[i] = len(near) - 1
    got = near_vectors(spark.createDataFrame(rows, SCHEMA.replace("float", "double")), 0.9, 32).collect()
    assert {r.vec_id: r.n_links for r in got} == expected
    assert all((r.component_id == r.vec_id) == r.kept for r in got) and sum(r.kept for r in got) < len(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
