"""SimHash groups against fingerprints and links worked out one pair at a time."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from remitscope.llm.simhash import drop_near_duplicates, near_duplicates, near_fingerprints

SCHEMA = "doc_id long, text string, fp string, node string"


def _fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + n] for i in range(len(words) - n + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def _roots(prints, max_bits):
    """Smallest reachable id of each (id, fingerprint), by comparing all pairs."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in prints:
        for j, y in prints:
            if i < j and (x ^ y).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i, _ in prints}


def test_documents(spark):
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(400)}" for _ in range(900)]
    texts = [None, "", " \n", "one", "One", "one two", "one TWO three", "ÀB c", " "]
    for _ in range(60):  # near copies: a few words differ in a long text
        words = list(base)
        for _ in range(rnd.randrange(4)):
            words[rnd.randrange(900)] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, None, "x") for i, t in enumerate(texts)] + [(12, texts[12], None, "x"), (None, "one", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates(docs).collect()
    prints = {i: _fingerprint(t, 3) for i, t, *_ in rows if i is not None}
    roots = _roots(list(prints.items()), 2)
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", roots[r.doc_id])
    assert len({r.component_id for r in got}) < 30
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None, *roots.values()}


def test_no_close_pair_is_missed(spark):
    rnd = random.Random(8)
    values = {rnd.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1, 1, 2**63}
    for v in list(values):
        for _ in range(rnd.randrange(4)):
            for _ in range(rnd.randrange(1, 5)):
                v ^= 1 << rnd.randrange(64)
            values.add(v)
    prints = [(i, v) for i, v in enumerate(sorted(values))]
    df = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in prints], "fp long, node long")
    for max_bits in (0, 1, 2, 3, 5):
        for homes in (1, 4096):  # one home a task: every shared anchor is dealt out
            links = near_fingerprints(df, max_bits, homes).agg(F.collect_set(F.array("a", "b"))).first()[0]
            root = {i: i for i, _ in prints}

            def find(i, root=root):
                while root[i] != i:
                    i = root[i]
                return i

            for a, b in links:
                x, y = sorted((find(a), find(b)))
                root[y] = x
            assert {i: find(i) for i in root} == _roots(prints, max_bits), (max_bits, homes)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
