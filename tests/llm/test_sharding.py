"""Shards: equal sizes, gapless slots and the corpus's mixture in each."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from remitscope.llm.queries import mixture_shards
from remitscope.llm.sharding import interleaved_shards, place_in_shard

SCHEMA = "doc_id long, source string, shard string, rank string, total long"


def test_every_shard_has_the_mixture(spark):
    sizes = {"hot": 700, "b": 230, None: 100, "tiny": 3}
    rows = [(i, s, None, "x", 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    got = interleaved_shards(spark.createDataFrame(rows, SCHEMA), "source", ["doc_id"], 7).collect()
    assert len(got) == len(rows) and {r.doc_id for r in got} == {r[0] for r in rows}
    shards = Counter(r.shard for r in got)
    assert set(shards) == set(range(7)) and max(shards.values()) - min(shards.values()) <= 1
    for shard, n in shards.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    for source, n in sizes.items():
        own = Counter(r.shard for r in got if r.source == source)
        assert all(abs(own[s] - n / 7) <= 2 for s in range(7)), source


def test_fewer_rows_than_shards_repeats_and_none(spark):
    rows = [(1, "a", None, None, None)] * 3
    got = interleaved_shards(spark.createDataFrame(rows, SCHEMA), "source", ["doc_id"], 40).collect()
    assert len(got) == 3 and all(r.slot == 0 for r in got) and len({r.shard for r in got}) == 3
    assert interleaved_shards(spark.createDataFrame([], SCHEMA), "source", ["doc_id"], 40).count() == 0


def test_places_of_many_rows(spark):
    total, shards = 60_000_000_007, 40
    at = sorted({k * total // shards + d for k in range(shards + 1) for d in (-1, 0, 1) if 0 <= k * total // shards + d < total})
    got = spark.createDataFrame([(a,) for a in at], "at long").select("at", *place_in_shard(F.col("at"), total, shards)).collect()
    for place, shard, slot in got:
        assert shard == place * shards // total
        # the shard starts where its first row is and the one before belongs to the last shard
        first = place - slot
        assert first * shards // total == shard and (first == 0 or (first - 1) * shards // total == shard - 1)


def test_documents_in_shards(spark, small_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = mixture_shards(spark, small_dir).collect()
    assert len(got) == len(docs)
    slots = Counter()
    for r in got:
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard, r.source) == (len(text) + 16, zlib.crc32(text), "rows", None, docs[r.doc_id].source)
        slots[r.shard] += 1
    assert set(slots) == set(range(40)) and max(slots.values()) - min(slots.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in slots.items() for i in range(n)}
