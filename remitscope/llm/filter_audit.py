"""What each filter removes in every order in which filters may be applied.

Whether a document fails each filter is a row of a mask matrix; where each filter stands in
each order is a row of the inverse permutations.  Their min-plus product, the smallest place
among the filters that a document fails, is the step at which an order removes it.  Counts
scattered to those steps show what each filter takes away, what earlier ones had taken
already, and what it costs in good documents.

Documents that fail the same filters share their steps in all orders.  So they are counted
by part and mask first, and each part is a small table whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.llm.tables import on_workers
from remitscope.llm.text_chunks import portions

#: Characters that mark leftovers of markup and code.
MARKS = "#$%&*|"
#: Short, repetitive, shouting, littered and repeated documents, in this order.
FILTERS = "ABCDE"

_MEASURES = ("words", "distinct_words", "capitals", "chars", "marks")
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _counted(data: np.ndarray, ends: np.ndarray, characters: str) -> np.ndarray:
    """How often ASCII ``characters`` occur in each text."""
    chosen = np.zeros(256, np.int32)
    chosen[list(characters.encode())] = 1
    return np.diff(np.append(0, np.cumsum(chosen[data]))[ends])


def measured(texts: pa.Array) -> list[np.ndarray]:
    """Words (between ASCII white space), distinct words, capitals A to Z, code points and ``MARKS`` of each text."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    held = np.append(pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False), False)
    code = words.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())[held[code]]
    pairs = text * len(held) + code[held[code]]
    pairs.sort()
    new = np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    return [
        np.bincount(text, minlength=len(texts)), np.bincount(pairs[new] // len(held), minlength=len(texts)),
        _counted(data, ends - ends[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), pc.utf8_length(texts).to_numpy(),
        _counted(data, ends - ends[0], MARKS),
    ]


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step (from 1) at which each order removes what fails; one more than there are filters if it stays.

    ``fails`` has a row of truth values for each mask, ``orders`` a row of filter numbers for each order.
    """
    places = np.argsort(orders, axis=1) + 1
    return np.where(fails[:, None, :], places, orders.shape[1] + 1).min(axis=2)


def _orders_of(filters: str):
    """Counts of one part by mask to a row for each order and step."""
    orders = np.array(list(permutations(range(len(filters)))))
    places = np.argsort(orders, axis=1) + 1
    names = ["".join(filters[f] for f in order) for order in orders]
    bits = np.arange(len(filters))

    def run(table: pa.Table) -> pa.Table:
        count, good, toxic = (table[c].to_numpy() for c in ("n", "good", "toxic"))
        fails = (table["mask"].to_numpy()[:, None] >> bits & 1).astype(bool)
        steps = removal_steps(fails, orders)
        row = np.broadcast_to(np.arange(len(orders)), steps.shape)

        def scattered(weight: np.ndarray) -> np.ndarray:
            out = np.zeros((len(orders), len(bits) + 2), np.int64)
            np.add.at(out, (row, steps), weight[:, None])
            return out[:, 1:-1]

        removed = scattered(count)
        # of those that fail the filter at each step, the ones that went earlier
        failing = np.where(fails, count[:, None], 0).sum(axis=0)
        alone = np.where(fails & (fails.sum(axis=1) == 1)[:, None], count[:, None], 0).sum(axis=0)
        over_all = np.take_along_axis(removed, places - 1, axis=1).sum(axis=0)
        columns = [
            count.sum() - np.cumsum(removed, axis=1), removed, failing[orders] - removed, alone[orders],
            scattered(good), scattered(toxic), over_all[orders],
        ]
        size = orders.size
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * size), "filter_order": np.repeat(names, len(bits)).tolist(),
            "step": pa.array(np.tile(bits + 1, len(orders)), pa.int32()), "filter": [f for name in names for f in name],
            **{name: column.ravel() for name, column in zip(_COUNTS, columns)},
        })

    return run


def order_effects(counts: DataFrame, filters: str) -> DataFrame:
    """What every order of ``filters`` (a letter each) does to each part.

    ``counts`` has a row for each part and mask (bit i set: fails the i-th filter) with n
    documents, of which good and toxic ones.  Returns one row per part, filter_order and
    step: filter, kept (after the step), removed, redundant (failing, but removed earlier),
    unique_fails (failing this filter alone), good_lost, toxic_lost, and shapley (removed by
    this filter, summed over all orders).
    """
    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"{c} long" for c in _COUNTS)
    return on_workers(counts).groupBy("part").applyInArrow(_orders_of(filters), schema)


def _documents(docs: DataFrame) -> DataFrame:
    """doc_id, part, a key of the whole text, and its measures."""
    names = ["doc_id", "part", "text_key", *_MEASURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 3):
                measures = [pa.array(m.astype(np.int64)) for m in measured(part.column(3))]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *measures], names)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = on_workers(docs).select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text"),
    )
    return rows.mapInArrow(run, "doc_id long, part string, text_key binary, " + ", ".join(f"{m} long" for m in _MEASURES))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (the language; null: an empty string) and mask of the ``FILTERS`` that they fail.

    A document fails A with fewer than 100 words, B if fewer than 80 % of its words are
    distinct, C if over 10 % of its characters are capitals A to Z, D if it holds any of
    ``MARKS``, and E if a smaller doc_id has the same text.  Rows without an id come last;
    rows with the same id and text are no repeats of each other.  Null texts are empty.
    good and toxic count the documents that ``labels`` marks so, in any row of theirs.
    """
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
    )
    conditions = ["words < 100", "100 * distinct_words < 80 * words", "100 * capitals > 10 * chars", "marks > 0"]
    mask = sum((F.expr(f"if({c}, {1 << i}, 0)") for i, c in enumerate(conditions)), F.lit(0))
    rows = _documents(docs).select("doc_id", "part", "text_key", mask.alias("mask")).join(marked, "doc_id", "left")
    # copies of a common text are added up where they are read; only sums of them meet
    kind = ["text_key", "part", "mask", "good", "toxic"]
    rows = rows.fillna(0, ["good", "toxic"]).groupBy(*kind, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    ids = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    rows = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(ids.alias("id"), "n")).alias("first"))
    first = F.col("first.id") == F.min("first.id").over(Window.partitionBy("text_key"))
    rows = rows.withColumn("new", F.when(first, F.col("first.n")).otherwise(0))
    new = F.col("new")
    both = F.array(F.struct("mask", new.alias("n")), F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - new).alias("n")))
    rows = rows.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return rows.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic"))
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the ``FILTERS`` removes from ``docs`` (doc_id, text, lang) in each of their 120 orders.

    ``labels`` has doc_id, quality and toxic.  See :func:`failed_filters` for the filters and
    :func:`order_effects` for the columns.  An empty table gives an empty result.
    """
    return order_effects(failed_filters(docs, labels), FILTERS)
