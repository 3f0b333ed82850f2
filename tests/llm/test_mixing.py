"""Raked cells meet their targets, and draws follow the probabilities."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from remitscope.llm.mixing import SIZE, draw_mixture, mixture_weights, raked

SCHEMA = "doc_id long, text string, source string, lang string, tokens string, probability string"


def _rows():
    rows = []
    for i in range(3000):
        source = "hot" if i % 3 else ("b" if i % 2 else None)
        lang = "en" if i % 5 else "fr"
        rows.append((i, "license word word" if i % 7 == 0 else "word word word", source, lang, None, "x"))
    return rows


def test_targets_hold_in_expectation(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    targets = {"source": {"hot": 0.2, "b": 0.5, None: 0.3}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"legal": 0.25, "general": 0.75}}
    got = mixture_weights(docs, targets).collect()
    assert len(got) == 3000 and max(r.probability for r in got) == pytest.approx(1.0)
    total = sum(r.tokens * r.probability for r in got)
    for name, shares in targets.items():
        held = Counter()
        for r in got:
            held[r[name]] += r.tokens * r.probability / total
        assert dict(held) == pytest.approx(shares, abs=1e-5)
    drawn = sum(r.drawn for r in got)
    assert abs(drawn - sum(r.probability for r in got)) < 120
    left = draw_mixture(docs, targets)
    assert left.columns == docs.columns and left.count() == drawn


def test_a_rare_value_is_kept_whole_and_shrinks_nothing(spark):
    rows = [(i, "word " * 20, "ab"[i % 4 == 0], "en" if i % 5 else "fr", None, None) for i in range(20_000)]
    rare = (-1, "word " * 20, "a", "xx", None, None)
    plain, mixed = (mixture_weights(spark.createDataFrame(r, SCHEMA)).collect() for r in (rows, [*rows, rare]))
    part = [sum(r.tokens * r.probability for r in got) / sum(r.tokens for r in got) for got in (plain, mixed)]
    assert part == pytest.approx([SIZE, SIZE], abs=1e-4)
    assert [(r.probability, r.drawn) for r in mixed if r.lang == "xx"] == [(1.0, True)]
    before = {(r.source, r.lang): r.probability for r in plain}
    assert all(r.probability == pytest.approx(before[r.source, r.lang], abs=2e-3) for r in mixed if r.lang != "xx")
    # a target for one dimension doesn't let the rare value of another decide either
    aimed = mixture_weights(spark.createDataFrame([*rows, rare], SCHEMA), {"source": {"a": 0.7, "b": 0.3}}).collect()
    assert sum(r.tokens * r.probability for r in aimed) / sum(r.tokens for r in aimed) > 0.6


def test_raking_equals_plain_fitting(spark):
    """Weights against a matrix that is scaled to one marginal after the other."""
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 1000, (3, 4, 2))
    tokens[0, 1, 0] = tokens[2, 3, 1] = 0
    shares = [np.array([0.5, 0.3, 0.2]), np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.6, 0.4])]
    weight = tokens / tokens.sum()
    for _ in range(500):
        for axis, share in enumerate(shares):
            other = tuple(a for a in range(3) if a != axis)
            weight = weight * np.expand_dims(share / weight.sum(axis=other), other)
    rows = [(*(f"={i}" for i in at), int(n)) for at, n in np.ndenumerate(tokens) if n]
    cells = spark.createDataFrame(rows, "_source string, _lang string, _topic string, tokens long")
    targets = {d: {str(i): float(x) for i, x in enumerate(s)} for d, s in zip(("source", "lang", "topic"), shares)}
    got = {tuple(int(r[d][1:]) for d in ("_source", "_lang", "_topic")): r.weight for r in raked(cells.coalesce(1), targets, 1e-9).collect()}
    assert len(got) == len(rows)
    assert [got[at] for at in got] == pytest.approx([weight[at] for at in got], abs=1e-6)


def test_drawing_leaves_all_columns_alone(spark):
    rows = [(i % 50, f"word {i}", "ab"[i % 2], "en", f"s{i}", i, "t", i, 0.5) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _source string, _lang int, _topic string, _tokens long, _probability double")
    left = [tuple(r) for r in draw_mixture(docs).collect()]
    assert 0 < len(left) < 100 and set(left) <= set(rows) and len(set(left)) == len(left)


def test_odd_rows_and_empty_table(spark):
    rows = [(None, None, None, None, None, None), (1, "", "a", None, None, None), (1, "", "a", None, None, None)]
    got = mixture_weights(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 3 and all(r.tokens == 1 and 0 < r.probability <= 1 for r in got)
    assert mixture_weights(spark.createDataFrame([], SCHEMA)).count() == 0
