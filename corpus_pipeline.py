"""From raw documents to packed training windows.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept:
poor documents go, copies go, near copies go, the rest is drawn to the target mixture and
packed.  All stages but the last return documents, with all their columns as they are.

Null texts count as empty and are judged like any other text; null sources and languages are
values of their own.  Of repeated rows one stays.  Rows without an id go only as exact copies
or when the mixture leaves them out.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope.llm.exact_dedup import drop_exact_duplicates
from remitscope.llm.mixing import draw_mixture
from remitscope.llm.packing import packed_windows
from remitscope.llm.quality import drop_low_quality
from remitscope.llm.queries import END_ID, tokenizer_text
from remitscope.llm.simhash import drop_near_duplicates
from remitscope.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn to the target shares of source, language and topic."""
    return draw_mixture(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that fill each training window, with their token ids."""
    return packed_windows(docs, tokenizer_text(), END_ID)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mixture", mixed_documents),
    ("windows", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``tables_dir``, writing each result for the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
