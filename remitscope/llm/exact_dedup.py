"""Exact duplicates by deterministic naming of text blocks.

A text, white space removed, is cut into blocks of fixed size.  Equal blocks get the same
integer name, different blocks never do: blocks meet in one partition by content, are
sorted there and numbered.  Neighbouring names are then paired and each distinct pair is
named in turn, halving the sequence, until every document is left with one name.  Two
documents end with the same name exactly when their texts are equal; no hash decides.

The text crosses the network once.  Before that, equal blocks of one batch are combined
into a single row that lists the documents holding them.  Only the block and a number meet
the equal blocks of other batches; the lists stay apart and get the name by their number,
so a text that a third of all documents share is a row for each batch and not for each of
them.  Later levels move integers only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.llm.tables import stored

BLOCK_BYTES = 16_384
ASCII_SPACE = b" \t\n\x0b\x0c\r"

_MEMBER = "row long, doc_id long, chars long, sha binary, blocks int, pos int"


def _combined_blocks(block_bytes: int):
    """Batches of (doc_id, text) to one row per distinct block with the documents that hold it."""
    member = pa.struct(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("chars", pa.int64()), ("sha", pa.binary()),
         ("blocks", pa.int32()), ("pos", pa.int32())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            held: dict[bytes, list[tuple]] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                plain = text.encode().translate(None, ASCII_SPACE)
                sha = hashlib.sha256(plain).digest()
                blocks = max(1, -(-len(plain) // block_bytes))
                for pos in range(blocks):
                    block = plain[pos * block_bytes : (pos + 1) * block_bytes]
                    held.setdefault(block, []).append((row, doc_id, len(text), sha, blocks, pos))
                row += 1
            members = [[dict(zip(member.names, m)) for m in ms] for ms in held.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.binary()), pa.array(members, pa.list_(member))], ["block", "members"]
            )

    return run


def _named_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row per batch and distinct block, the block replaced by its name, with the documents that hold it."""
    combined = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _combined_blocks(block_bytes), f"block binary, members array<struct<{_MEMBER.replace(' ', ':').replace(',:', ',')}>>"
    )
    # numbered where they are stored, so that the numbers hold for every later read
    combined = stored(combined.withColumn("at", F.monotonically_increasing_id()), "text-blocks")
    names = combined.select("at", F.min("at").over(Window.partitionBy("block")).alias("name"))
    return combined.select("at", "members").join(names, "at").select("name", "members")


def _next_level(parts: DataFrame) -> DataFrame:
    """Pair neighbouring names of each document and name the pairs."""
    half = F.col("pos") % 2 == 0
    pairs = stored(
        parts.groupBy("row", F.expr("pos div 2").cast("int").alias("pos"), "left_over").agg(
            F.max(F.when(half, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(~half, F.col("name"))), F.lit(-1)).alias("b"),
        ),
        "block-pairs",
    )
    names = stored(
        pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).select("a", "b", F.monotonically_increasing_id().alias("name")),
        "pair-names",
    )
    return pairs.join(names, ["a", "b"]).select("row", "pos", "name", F.expr("(left_over + 1) div 2").alias("left_over"))


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, chars (code points), sha (of the text without
    white space), level and name; two rows share (level, name) exactly when their texts are
    equal after ASCII white space is removed.  Null texts count as empty."""
    named = stored(_named_blocks(docs, block_bytes), "block-names")
    parts = named.select("name", F.explode("members").alias("m")).select("name", "m.*")
    firsts = parts.where("pos = 0").select("row", "doc_id", "chars", "sha", "blocks", "name")
    ends = firsts.where("blocks = 1").select("row", F.lit(0).alias("level"), "name")
    parts = parts.where("blocks > 1").select("row", "pos", "name", F.col("blocks").cast("long").alias("left_over"))
    longest = parts.agg(F.max("left_over")).first()[0] or 1
    level = 0
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        parts = stored(_next_level(parts), "block-names")
        ends = ends.union(parts.where("left_over = 1").select("row", F.lit(level), "name"))
        parts = parts.where("left_over > 1")
    if level == 0:
        return firsts.select("row", "doc_id", "chars", "sha", F.lit(0).alias("level"), "name")
    return firsts.drop("name", "blocks").join(ends, "row")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which documents repeat another's text, white space aside.

    Returns one row per row of ``docs`` (columns ``doc_id`` and ``text``; others are
    ignored): doc_id, keep_id, group_size, kept, text_sha256.  Of equal texts the one with
    the most code points stays, then the smallest doc_id (null ids last); of wholly
    repeated rows one stays.  An empty table gives an empty result.
    """
    rows = stored(text_identities(docs, block_bytes), "identities")
    best = F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("n"), "doc_id", "row")
    groups = stored(
        rows.groupBy("level", "name").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")), "text-groups"
    )
    return rows.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts (see ``exact_duplicates``).

    A doc_id whose rows are dropped only in part (the same row read twice) keeps one row
    for each text that stays.
    """
    verdicts = stored(exact_duplicates(docs), "exact-duplicates")
    ids = verdicts.groupBy("doc_id").agg(
        F.sum(F.col("kept").cast("int")).alias("stay"), F.count(F.lit(1)).alias("rows")
    )
    ids = stored(ids.where("stay < rows"), "duplicate-ids")
    same = docs["doc_id"].eqNullSafe(ids["doc_id"])
    rest = docs.join(ids, same, "left_anti")
    if ids.where("stay > 0").isEmpty():
        return rest
    part = stored(docs.join(ids.where("stay > 0"), same, "left_semi"), "repeated-ids")
    # the row travels whole, so that no column of it is in the way
    text = F.coalesce("text", F.lit(""))
    part = part.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.length(text).alias("chars"),
        F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]", ""), 256).alias("sha"),
    )
    stays = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha")).distinct()
    first = Window.partitionBy("id", "sha").orderBy(F.desc("chars"))
    part = part.withColumn("n", F.row_number().over(first)).where("n = 1").join(
        stays, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha")), "left_semi"
    )
    return rest.unionByName(part.select("row.*"))
