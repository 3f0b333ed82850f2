"""The corpus operators applied to a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope.llm.embedding_links import near_vectors
from remitscope.llm.exact_dedup import exact_duplicates
from remitscope.llm.filter_audit import filter_interactions
from remitscope.llm.host_reputation import labelled_outcomes, url_verdicts
from remitscope.llm.language_id import page_languages
from remitscope.llm.mixing import mixture_weights
from remitscope.llm.packing import packed_windows
from remitscope.llm.piece_codec import piece_ids, piece_texts
from remitscope.llm.quality import quality_scores
from remitscope.llm.sharding import interleaved_shards
from remitscope.llm.simhash import near_duplicates
from remitscope.llm.token_alignment import aligned_documents
from remitscope.llm.token_counts import piece_counts

#: Explicit decisions on addresses, ahead of the hosts' reputation.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}
#: Id that closes a document in packed windows.
END_ID = 1


def tokenizer_text(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file, from the folder that TOKENIZER_DIR names; tasks get its text, not its path."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def piece_model(name: str = "piece_bpe_32k.model") -> bytes:
    """A sentencepiece model, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, from text, markup, address and host together."""
    return page_languages(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"))


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, each with the corpus's source mixture, and what their texts weigh."""
    sharded = interleaved_shards(_table(spark, tables_dir, "documents"), "source", ["doc_id"], 40)
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being drawn for a mixture with flattened source and language shares."""
    return mixture_weights(_table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to fetch, by rule or by their host's reputation."""
    pages, docs, labels = (_table(spark, tables_dir, t) for t in ("pages", "documents", "labels"))
    return url_verdicts(pages, labelled_outcomes(pages, docs, labels), URL_RULES)


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, white space aside."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def with_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with ids_crc32, the checksum of their ids, in place of the ids."""
    return pieces.select(*(F.crc32(c).alias("ids_crc32") if c == "ids" else c for c in pieces.columns))


def token_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens at the corpus's source proportions, with digests of their ids."""
    return with_digests(packed_windows(_table(spark, tables_dir, "documents"), tokenizer_text(), END_ID))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-piece counts of every document."""
    return piece_counts(_table(spark, tables_dir, "documents"), tokenizer_text())


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with digests of the groups they form."""
    def digest(groups):
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    docs = _table(spark, tables_dir, "documents")
    return aligned_documents(docs, tokenizer_text("byte_bpe_50k.json"), piece_model(), digest).withColumnRenamed("groups", "groups_sha256")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language in every order of applying them."""
    return filter_interactions(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    model = piece_model()
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return piece_texts(piece_ids(_table(spark, tables_dir, "documents"), model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
