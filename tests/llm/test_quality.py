"""The classifier is judged on labelled texts it never learned from."""

from __future__ import annotations

import zlib

import pyarrow as pa

from remitscope.llm.quality import _each_text, drop_low_quality, quality_scores

SCHEMA = "doc_id long, text string, score string, quality string"


def _scores(docs, labels):
    return {r.doc_id: r for r in quality_scores(docs, labels).collect()}


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    got = _scores(docs, labels)
    assert len(got) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    truth = {r.doc_id: r.quality for r in labels.collect() if got[r.doc_id].held_out}
    right = sum(got[i].predicted == q for i, q in truth.items())
    assert len(truth) > 50 and right / len(truth) > 0.95
    left = {r.doc_id for r in drop_low_quality(docs, labels).select("doc_id").collect()}
    assert left == {i for i, r in got.items() if r.predicted}


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None, None), (2, "", "x", "y"), (3, " \n ", None, None), (4, "word " * 50_000, None, None), (None, "a", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for labels in ([], [(1, 1), (2, None), (4, 0), (9, 1)]):
        got = quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if r.doc_id in (1, 2, 3)}) == 1
    none = spark.createDataFrame([], SCHEMA)
    assert quality_scores(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_long_texts_are_read_in_portions():
    """A worker holds a few long texts at a time, however many come in one batch."""
    batch = pa.record_batch([pa.array(["a" * 5_000_000] * 3), pa.array([1, 2, 3])], ["text", "doc_id"])
    read = _each_text(2, "doc_id long, score double", lambda x: [pa.array(x[:, 0])])
    assert [part.column(0).to_pylist() for part in read(iter([batch]))] == [[1], [2], [3]]
