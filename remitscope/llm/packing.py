"""Packing documents into fixed windows at target source proportions.

Every source is a queue of tokens.  Queues are served by deficit round-robin: each round
credits a queue with its share of a window, the queue sends whole units of ``unit`` tokens
while its credit lasts, and what is left (the deficit) is carried into the next round.
Units are a small part of a window and the queues start with different parts of a credit,
so that they don't all send their odd unit in the same round.  So each window holds the
sources in proportion, to within a few units, and the error never adds up.  What a queue
sends in a round stays together.  A queue that runs dry drops out and the others keep
their order.

What a queue has sent by the end of a round is a closed formula of the round number, so
the position of any unit follows from the sources' totals alone: partitions are packed
independently and the deficits carry across them exactly.  The documents are encoded once,
stored, and cut where their units and windows end; only the last window needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.llm.tables import on_workers, stored
from remitscope.llm.text_chunks import portions
from remitscope.llm.word_cache import WordEncoder

_SHARES = 1 << 20
#: Tokens that are cut into units at a time, but for a longer document.
_AT_ONCE = 1_000_000


class Rounds:
    """The deficit round-robin over queues with ``totals`` tokens and target ``weights``."""

    def __init__(self, totals: list[int], weights: list[float], window: int, unit: int) -> None:
        self.totals = np.array(totals, np.int64)
        share = np.array(weights, float) / sum(weights)
        self.weights = np.maximum(1, np.round(share * _SHARES)).astype(np.int64)
        self.whole, self.unit, self.units = int(self.weights.sum()), unit, window // unit
        self.start = np.arange(len(totals)) * self.whole // len(totals)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue (columns) has sent by the end of each of ``rounds`` (rows)."""
        units = (rounds[:, None] * (self.units * self.weights) + self.start) // self.whole
        return np.minimum(units * self.unit, self.totals)

    def positions(self, queue: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Where in the packed stream the given units of the given queues start.

        What all queues have sent is worked out once for each round that occurs, not for each unit.
        """
        credit = self.units * self.weights[queue]
        turns, turn = np.unique(-((self.start[queue] - (unit + 1) * self.whole) // credit), return_inverse=True)
        order = np.argsort(turn, kind="stable")
        step = max(1, 1_000_000 // len(self.totals))
        out = np.empty(len(unit), np.int64)
        for i in range(0, len(turns), step):
            before, after = self.sent(turns[i : i + step] - 1), self.sent(turns[i : i + step])
            # the round starts after all that was sent before, and its queues take their turns in order
            first = before.sum(axis=1, keepdims=True) + np.cumsum(after - before, axis=1) - after
            at = order[slice(*np.searchsorted(turn[order], [i, i + step]))]
            out[at] = first[turn[at] - i, queue[at]] + unit[at] * self.unit
        return out


def _encoded(tokenizer: str, end_id: int):
    """(doc_id, queue, text) to token ids, with the tokens of the same queue earlier in this task."""
    schema = pa.schema([("part", pa.int64()), ("queue", pa.string()), ("before", pa.int64()), ("doc_id", pa.int64()),
                        ("tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        end = np.array([end_id], encoder.kind).tobytes()
        part, sent = TaskContext.get().partitionId(), {}
        for batch in (part for whole in batches for part in portions(whole, 2)):
            queues = batch.column(1).to_pylist()
            ids = [x + end for x in encoder.encode(batch.column(2))]
            sizes = [len(x) // encoder.kind.itemsize for x in ids]
            before = []
            for q, n in zip(queues, sizes):
                before.append(sent.get(q, 0))
                sent[q] = before[-1] + n
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids)), pa.array(queues), pa.array(before), batch.column(0), pa.array(sizes),
                 pa.array(ids, pa.binary())], schema=schema)

    return run


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``_AT_ONCE`` tokens (column 2) at most."""
    for batch in batches:
        ends, at = np.cumsum(batch.column(2).to_numpy()), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + _AT_ONCE, "right")))
            yield batch.slice(at, to - at)
            at = to


def _cut(rounds: Rounds, window: int, kind: np.dtype):
    """Encoded documents with their queue number and place in the queue to pieces of windows."""
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            queue, place, size = (batch.column(i).to_numpy() for i in range(3))
            first, last = place // rounds.unit, (place + size - 1) // rounds.unit
            count = last - first + 1
            doc = np.repeat(np.arange(len(size)), count)
            unit = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + first[doc]
            start = np.maximum(unit * rounds.unit, place[doc])
            end = np.minimum((unit + 1) * rounds.unit, (place + size)[doc])
            at = rounds.positions(queue[doc], unit) + start - unit * rounds.unit
            # a unit that crosses into the next window is cut there
            over = np.flatnonzero((at + end - start - 1) // window > at // window)
            edge = (at[over] // window + 1) * window
            middle = start[over] + edge - at[over]
            doc, at = np.concatenate([doc, doc[over]]), np.concatenate([at, edge])
            start, end = np.concatenate([start, middle]), np.concatenate([end, end[over]])
            end[over] = middle
            order = np.lexsort((start, doc))
            doc, at, start, end = doc[order], at[order], start[order], end[order]
            # neighbours in the document that stay neighbours in one window are one piece
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + end[:-1] - start[:-1]) | (at[1:] % window == 0)
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(doc)) - 1
            doc, at, start, end = doc[heads], at[heads], start[heads], end[tails]
            start, end = start - place[doc], end - place[doc]
            # in order, the pieces are all ids of all documents
            ids = np.frombuffer(b"".join(batch.column(4).to_pylist()), kind).astype("<u4")
            ends = np.append(0, np.cumsum(end - start) * ids.itemsize).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            columns = [batch.column(3).take(pa.array(doc)), pa.array(start), pa.array(end - start), ids]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (size[doc], at // window, at % window))], names)

    return run


def packed_windows(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    unit: int = 8,
    targets: dict[str | None, float] | None = None,
) -> DataFrame:
    """Every token of ``docs`` (doc_id, text, source) in exactly one place of one window.

    ``tokenizer`` is the text of a tokenizers JSON file; ``end_id`` closes each document.
    ``targets`` gives sources (None for null) their weight; without it, and for sources it
    leaves out, the weight is the source's share of all tokens.

    Returns a row per piece: doc_id, start and length in the document's ids, ids (packed as
    little-endian 32-bit integers), doc_tokens, sequence_id (the window), offset (in it).  A null or empty text is its end
    id alone; repeated rows are packed as often as they occur; an empty table gives an
    empty result.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = on_workers(docs).select(F.col("doc_id").cast("long"), source.alias("queue"), F.col("text").cast("string"))
    encoded = stored(
        rows.mapInArrow(
            _encoded(tokenizer, end_id), "part long, queue string, before long, doc_id long, tokens long, ids binary"
        ),
        "token-ids",
    )
    parts = encoded.groupBy("part", "queue").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "queue-parts")
    # one row per source: the mixture's components
    queues = parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).orderBy("queue").collect()
    every = sum(q.tokens for q in queues) or 1
    given = {"" if s is None else f"={s}": w for s, w in (targets or {}).items()}
    weights = [given.get(q.queue, q.tokens / every) for q in queues]
    rounds = Rounds([q.tokens for q in queues] or [0], weights or [1.0], window, unit)
    numbers = docs.sparkSession.createDataFrame([(q.queue, i) for i, q in enumerate(queues)], "queue string, number long")
    bases = stored(parts.join(numbers, "queue").select("part", "queue", "base", "number"), "queue-bases")
    placed = encoded.join(bases, ["part", "queue"]).select(
        "number", (F.col("base") + F.col("before")).alias("place"), "tokens", "doc_id", "ids"
    )
    return placed.mapInArrow(
        _cut(rounds, window, WordEncoder.kind_of(tokenizer)),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
