"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits; two documents are near when at most ``max_bits`` of them
differ.  Candidates are found through anchors, the codewords of a Hamming code: every
word lies within one bit of exactly one codeword (its home), so if two words differ in at
most one bit, one of them is within two bits of the other's home.  Each fingerprint goes
once to its home and as a copy to every anchor within two bits, and fingerprints are
compared anchor by anchor.  For more than one differing bit the fingerprint is cut into
``max_bits // 2 + 1`` parts, one of which then differs in at most one bit, and each part
has its own anchors.

Equal fingerprints are merged first.  At an anchor, links are reduced to a forest before
they leave the task, and anchors with many homes are dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.llm.graph import components, local_roots
from remitscope.llm.tables import on_workers, stored, without_ids
from remitscope.llm.text_chunks import portions

SEED = 42
#: Homes at one anchor that one task compares with copies of the same anchor.
HOMES_PER_TASK = 4096
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive runs of ``hashes`` (``sizes`` long, none empty): the bits set in over half of each run."""
    ends = np.cumsum(sizes)
    pieces = -(-sizes // 255)  # lane counters hold 255 at most
    first = np.cumsum(pieces) - pieces
    inner = np.arange(pieces.sum()) - np.repeat(first, pieces)
    cuts = np.repeat(ends - sizes, pieces) + 255 * inner
    out = np.zeros(len(sizes), np.uint64)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for j in range(8):
            out |= (counts[:, j] * 2 > sizes).astype(np.uint64) << np.uint64(8 * j + k)
    return out


def fingerprints(texts: list[bytes | None], shingle: int) -> np.ndarray:
    """SimHash of each text from its word shingles, each weighted by how often it occurs."""
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    at: list[int] = []
    sizes: list[int] = []

    def flush() -> None:
        if at:
            out[at] = _majority(np.array(hashes, np.uint64), np.array(sizes))
            hashes.clear(), at.clear(), sizes.clear()

    for i, text in enumerate(texts):
        words = (text or b"").translate(_LOWER).split()
        if not words:
            continue
        if len(words) <= shingle:
            hashes.append(digest(b" ".join(words), SEED))
            sizes.append(1)
        else:
            runs = zip(*(words[k:] for k in range(shingle)))
            hashes += [digest(s, SEED) for s in map(b" ".join, runs)]
            sizes.append(len(words) - shingle + 1)
        at.append(i)
        if len(hashes) > 500_000:
            flush()
    flush()
    return out


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and ``fp``, the fingerprint as a signed long; texts without words have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, 1)):
            values = fingerprints(batch.column(1).to_pylist(), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fp"])

    texts = on_workers(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fp long")


def _anchors(part: Column, bits: int) -> tuple[Column, Column]:
    """Home anchor of a word of ``bits`` bits (a Hamming code's length) and all anchors within two bits."""
    syndrome = F.lit(0)
    for k in range(bits.bit_length()):
        mask = sum(1 << (i - 1) for i in range(1, bits + 1) if i >> k & 1)
        odd = F.bit_count(part.bitwiseAND(F.lit(mask))) % 2
        syndrome = syndrome + odd * (1 << k)

    def flipped(word: Column, i: Column) -> Column:
        # position 0 stands for no flip
        return F.when(i > 0, word.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i - 1))).otherwise(word)

    s = syndrome.cast("int")
    firsts = F.filter(F.sequence(F.lit(0), F.lit(bits)), lambda i: i < i.bitwiseXOR(s))
    near = F.transform(firsts, lambda i: flipped(flipped(part, i), i.bitwiseXOR(s)))
    return flipped(part, s), F.when(s == 0, F.array(part)).otherwise(near)


def _label(anchor: Column, part: int, parts: int, bits: int) -> Column:
    """One number for an anchor of ``bits`` bits and the part of the fingerprint that it covers."""
    return F.xxhash64(F.lit(part), anchor) if bits > 60 else anchor * parts + part


def _linked(max_bits: int):
    """Sorted (anchor, deal, copy, fp, node) rows to forests of near fingerprints, one per anchor and deal."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def forest(home: np.ndarray, copy: np.ndarray) -> pa.RecordBatch | None:
        found = []
        for i in range(0, len(home), 1024):
            for j in range(0, len(copy), 4096):
                x, y = home[i : i + 1024], copy[j : j + 4096]
                near = np.bitwise_count((x[:, :1] ^ y[:, 0]).view(np.uint64)) <= max_bits
                at, to = np.nonzero(near & (x[:, 1:] != y[:, 1]))
                if len(at):
                    found.append(np.stack(local_roots(x[at, 1], y[to, 1])))
        if not found:
            return None
        nodes, roots = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(nodes[nodes != roots]), pa.array(roots[nodes != roots])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rows = np.concatenate([rest, rows])
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            cuts = np.concatenate([[0], new])
            rest = rows[cuts[-1] :]
            sizes = np.diff(cuts)
            # a home alone with its own copy is most of the anchors
            for k in np.flatnonzero((sizes > 2) & (rows[cuts[:-1], 2] == 0)):
                group = rows[cuts[k] : cuts[k + 1]]
                if (out := forest(group[group[:, 2] == 0, 3:], group[group[:, 2] == 1, 3:])) is not None:
                    yield out
        if len(rest) > 2 and (out := forest(rest[rest[:, 2] == 0, 3:], rest[rest[:, 2] == 1, 3:])) is not None:
            yield out

    return run


def near_fingerprints(prints: DataFrame, max_bits: int, homes_per_task: int = HOMES_PER_TASK) -> DataFrame:
    """Links (a, b) that join all of ``prints`` (distinct ``fp``, its ``node``) within ``max_bits`` of each other."""
    parts = max_bits // 2 + 1
    width = 64 // parts
    bits = (1 << (width + 1).bit_length() - 1) - 1  # the longest Hamming code that fits
    homes = copies = None
    for p in range(parts):
        part = F.shiftrightunsigned("fp", p * width).bitwiseAND(F.lit((1 << bits) - 1))
        home, near = _anchors(part, bits)
        h = prints.select(_label(home, p, parts, bits).alias("anchor"), "fp", "node")
        c = prints.select(F.explode(near).alias("anchor"), "fp", "node").withColumn("anchor", _label(F.col("anchor"), p, parts, bits))
        homes, copies = (h, c) if homes is None else (homes.union(h), copies.union(c))
    crowded = homes.groupBy("anchor").count().where(F.col("count") > homes_per_task)
    crowded = crowded.select("anchor", F.ceil(F.col("count") / homes_per_task).cast("int").alias("deals"))
    crowded = stored(crowded, "crowded-anchors")
    if not crowded.isEmpty():
        # each copy meets all homes of its anchor in one of the anchor's deals
        homes = homes.join(crowded, "anchor", "left").withColumn(
            "deal", F.explode(F.sequence(F.lit(0), F.coalesce("deals", F.lit(1)) - 1))
        )
        copies = copies.join(crowded, "anchor", "left").withColumn(
            "deal", F.coalesce(F.pmod(F.xxhash64("fp"), F.col("deals")).cast("int"), F.lit(0))
        )
    else:
        homes, copies = homes.withColumn("deal", F.lit(0)), copies.withColumn("deal", F.lit(0))
    columns = ["anchor", "deal", "copy", "fp", "node"]
    both = homes.withColumn("copy", F.lit(0)).select(columns).union(copies.withColumn("copy", F.lit(1)).select(columns))
    dealt = both.repartition("anchor", "deal").sortWithinPartitions("anchor", "deal", "copy")
    return dealt.mapInArrow(_linked(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    doc_id, fingerprint (16 hex digits), component_id (smallest doc_id reachable, the
    document's own included; null only where no id is known).  Null and blank texts have
    fingerprint zero and are linked like any other; a text shorter than a shingle is one
    shingle.  An empty table gives an empty result.
    """
    rows = stored(with_fingerprints(docs, shingle), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = components(near_fingerprints(prints.where("node is not null"), max_bits))
    groups = stored(
        prints.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document left of each group: the one with the smallest doc_id.

    Rows with a null doc_id stay.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    return without_ids(docs, stored(groups.where("doc_id <> component_id").distinct(), "near-duplicate-ids"))
