"""How two tokenizers cut the same texts, measured over a corpus.

The first tokenizer is a byte-level one, the second a sentencepiece model.  Equal texts are
brought together by their whole content, so each distinct text is tokenised and aligned
once, however many documents hold it.  Places where tokens of both end cut a text into
groups; a token of one and a token of the other are linked where their bytes overlap.  How
many documents link a pair of ids comes from the distinct texts, each weighted by its
copies, and the measures of each text go back to the documents that hold it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from remitscope.llm.tables import on_workers, stored
from remitscope.llm.text_chunks import gathered, portions, spaced_chunks
from remitscope.llm.word_cache import _HIDDEN
from remitscope.operators.sizing import broadcast_if_small

#: Linked pairs of ids that may be broadcast, at about 50 bytes each; the vocabularies bound their number.
BROADCAST_PAIRS = 1_000_000
#: Aligned chunks that a Python worker keeps, about 350 bytes each.
KEPT = 400_000
#: Bytes of text that are aligned at a time; their links take some twenty times as much.
PORTION = 3_000_000

_LINKS = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


class Aligner:
    """Aligns the tokens of two tokenizers chunk by chunk (see ``spaced_chunks``); neither joins across chunks."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first, self.second = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.first.encode_special_tokens = True
        plain = {chr(c): b for b, c in _HIDDEN.items()}
        self.first_bytes = {
            i: bytes(plain.get(c, ord(c) & 255) for c in token) for token, i in self.first.get_vocab(False).items()
        }
        second, pieces = self.second, range(self.second.get_piece_size())
        self.second_bytes = [
            bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        self.pairs: dict[tuple[int, int], int] = {}
        self.kept: dict[str, tuple] = {}

    @staticmethod
    @lru_cache(maxsize=1)
    def of(tokenizer: str, model: bytes) -> Aligner:
        """The aligner that this process keeps for two tokenizers."""
        return Aligner(tokenizer, model)

    def _aligned(self, chunk: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        """Numbers of tokens of each kind and of groups, the groups, and the linked pairs; None if bytes were changed."""
        a_bytes, b_bytes = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == chunk.encode():
            return None
        groups, links, i, j, i_from, j_from = [], [], 0, 0, 0, 0
        ahead = len(a_bytes[0]) - len(b_bytes[0])  # bytes by which the first tokenizer's token ends later
        while True:
            pair = a[i], b[j]
            links.append(self.pairs.setdefault(pair, len(self.pairs)))
            if ahead <= 0:
                i += 1
            if ahead >= 0:
                j += 1
            if ahead == 0:
                groups.append(f"{','.join(map(str, a[i_from:i]))}|{','.join(map(str, b[j_from:j]))}")
                if i == len(a):
                    return len(a), len(b), len(groups), ";".join(groups), np.array(links, np.int32).tobytes()
                i_from, j_from = i, j
                ahead = len(a_bytes[i]) - len(b_bytes[j])
            elif ahead < 0:
                ahead += len(a_bytes[i])
            else:
                ahead -= len(b_bytes[j])

    def chunks(self, chunks: list[str]) -> list[tuple | None]:
        """The alignment of each of some distinct chunks; new ones are tokenised together."""
        made = {}
        for new in batched((c for c in chunks if c not in self.kept), 20_000):
            # no piece goes past a line feed: it keeps the space that is added apart, and both go
            second = self.second.encode([f"\n{c}" for c in new], num_threads=1)
            for c, a, b in zip(new, self.first.encode_batch(list(new), add_special_tokens=False), second):
                made[c] = self._aligned(c, a.ids, b[2:])
        out = [made[c] if c in made else self.kept[c] for c in chunks]
        if len(self.kept) < KEPT:
            self.kept |= {c: cut for c, cut in made.items() if len(c) <= 64}
        return out

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """For each text: tokens of both kinds, groups, links, the groups in full, and how often each pair is linked."""
        distinct, codes, starts = spaced_chunks(texts)
        cuts = self.chunks(distinct)
        changed = np.append(0, np.cumsum(np.array([c is None for c in cuts], bool)[codes]))
        whole = changed[starts[1:]] == changed[starts[:-1]]
        cuts = [c or (0, 0, 0, "", b"") for c in cuts]
        sizes = np.array([len(c[4]) // 4 for c in cuts], np.int64)
        links, ends = gathered(np.frombuffer(b"".join(c[4] for c in cuts), np.int32), sizes, codes)
        ends = np.append(0, ends)[starts]
        counts = []
        for column in (0, 1, 2):
            total = np.append(0, np.cumsum(np.array([c[column] for c in cuts], np.int64)[codes]))[starts]
            counts.append(np.where(whole, np.diff(total), 0))
        counts.append(np.where(whole, np.diff(ends), 0))
        groups, words = [c[3] for c in cuts], codes.tolist()
        groups = [";".join([groups[w] for w in words[a:b]]) if ok else "" for a, b, ok in zip(starts, starts[1:], whole)]
        # each pair once for each text, with the number of its links there
        text = np.repeat(np.arange(len(whole)), np.diff(ends))
        key = (text * len(self.pairs) + links)[whole[text]]
        key.sort()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        text, pair = np.divmod(key[first], max(1, len(self.pairs)))
        a_b = np.array(list(self.pairs), np.int32).reshape(-1, 2)[pair]
        times = np.diff(np.append(first, len(key))).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(a_b[:, 0]), pa.array(a_b[:, 1]), pa.array(times)], fields=list(_LINKS))
        bounds = np.searchsorted(text, np.arange(len(whole) + 1)).astype(np.int32)
        return [*map(pa.array, counts), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(bounds), pairs)]


def aligned_texts(texts: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """The rows of ``texts`` (text_key, copies, text) with the alignment of the text in its place.

    Adds n_a, n_b, n_groups and n_links; groups, as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    in order; and links, the linked pairs of ids (a, b) with their number n in the text.
    """
    names = ["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(tokenizer, model)
        for batch in batches:
            for part in portions(batch, 2, PORTION):
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *aligner.align(part.column(2))], names)

    return on_workers(texts).select("text_key", "copies", "text").mapInArrow(
        run, "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string,"
        "links array<struct<a:int,b:int,n:int>>",
    )


def aligned_documents(
    docs: DataFrame, tokenizer: str, model: bytes, groups: Callable[[Column], Column] = lambda groups: groups
) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are in the corpus.

    ``tokenizer`` is the text of a tokenizers JSON file with a byte-level vocabulary, which
    gets a space before each text; ``model`` is the content of a sentencepiece model file,
    which puts one there itself.  ``groups`` says what to keep of each text's groups (see
    :func:`aligned_texts`), such as a digest; all of it without.

    Returns one row per row of ``docs`` (doc_id, text; others are ignored): doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose pair is linked in more documents than, or
    as many as, any other pair of its first id), count_sum (documents that link the pair,
    summed over links) and groups.  Null and empty texts, and those whose bytes a tokenizer
    changes, have no tokens: zeros and the groups of an empty text.  Repeated rows count as
    documents of their own; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.unhex(F.sha2(text, 256)).alias("text_key")
    distinct = docs.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies")).select(key, "copies", "text")
    aligned = stored(aligned_texts(distinct, tokenizer, model).withColumn("groups", groups(F.col("groups"))), "alignments")
    pairs = aligned.select("copies", F.inline("links")).groupBy("a", "b").agg(F.sum("copies").alias("held"))
    # for one id, at most as many pairs as the other vocabulary has ids
    top = F.max("held").over(Window.partitionBy("a"))
    pairs = stored(pairs.select("a", "b", "held", (F.col("held") == top).alias("best")), "linked-pairs")
    linked = aligned.select("text_key", F.inline("links")).join(broadcast_if_small(pairs, BROADCAST_PAIRS), ["a", "b"])
    usual = linked.groupBy("text_key").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("held")).alias("count_sum")
    )
    measures = aligned.drop("copies", "links").join(usual, "text_key", "left")
    return docs.select(F.col("doc_id").cast("long"), key).join(measures, "text_key").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups",
    )
