"""The corpus pipeline from odd documents to packed windows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from remitscope.llm.queries import END_ID, tokenizer_text


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, medium_dir):
    """Stored documents, and some made up for the test: nulls, repeats, ties, a very long text, clashing columns."""
    path = tmp_path_factory.mktemp("pipeline")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    good = docs.join(spark.read.parquet(f"{medium_dir}/labels.parquet").where("quality = 1"), "doc_id").orderBy(F.desc(F.length("text"))).first()
    odd = [(-1, None, None, None), (-2, "", "en", "a"), (-2, "", "en", "a"), (-3, good.text, "en", None), (-4, good.text, None, "b"),
           (-5, good.text + " and one more word", "en", "b"), (-6, " ".join([good.text] * 20), "en", "b")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumns({"_id": F.lit("x"), "ids": F.lit(1), "_source": F.lit(None).cast("string")})
    docs.write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{medium_dir}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_only_drop_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        rows = [tuple(r) for r in kept.collect()]
        assert kept.columns == docs.columns and 0 < len(rows) and set(rows) <= before, name
        docs, before = kept, set(rows)
    texts = [r.text for r in docs.collect()]
    assert len(set(texts)) == len(texts)
    encoder = Tokenizer.from_str(tokenizer_text())
    found = {}
    for r in corpus_pipeline.packed_documents(spark, docs, folder).orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {r.doc_id: [*encoder.encode(r.text or "", add_special_tokens=False).ids, END_ID] for r in docs.collect()}


def test_empty_table(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
