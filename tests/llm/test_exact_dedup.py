"""Exact duplicates against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from remitscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, name string, row string, block string"


def _rows():
    long = "x y z " * 40
    texts = [
        None, "", " \t\n", "a b", "ab", "a  b", "ab ", "a b", "é", "é", long, long.replace(" ", ""),
        long + "x", "x" + long, long[:-2] + "w", "same", "same", "same",
    ]
    rows = [(i, t, None, "r", "b") for i, t in enumerate(texts)]
    return rows + [(3, "a b", None, "r", "b"), (None, "no id", None, None, None), (None, "no id", None, None, None)]


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[_plain(text)].append((-len(text or ""), doc_id is None, doc_id))
    return groups


def test_groups_equal_the_normalised_texts(spark):
    rows = _rows()
    # eight-byte blocks: most texts take several levels of naming
    for block in (8, 16_384):
        got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), block).collect()
        groups = _expected(rows)
        by_sha = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2], len(v)) for k, v in groups.items()}
        assert len(got) == len(rows)
        assert {r.text_sha256: (r.keep_id, r.group_size) for r in got} == by_sha
        assert sum(r.kept for r in got) == len(groups)
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_filter_keeps_one_row_of_each_text(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(_plain(r.text) for r in left.collect()) == sorted(_expected(rows))


def test_filter_leaves_all_columns_alone(spark):
    rows = [(1, "a b", 7, "own", "x", 1), (1, "a b", 7, "own", "x", 1), (1, "ab", 8, "other", "y", 2), (2, "c", 9, None, "z", 3), (2, "d", 9, "t", "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _text string, sha string, n int")
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect())) == [rows[0], rows[3], rows[4]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
