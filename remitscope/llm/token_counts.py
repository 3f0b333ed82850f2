"""Word-piece counts by a linear longest-match automaton.

Greedy tokenising takes the longest vocabulary entry at each point of a word.  Done
naively that goes back over characters again and again.  Here the vocabulary is a trie
whose nodes carry a failure link: where to go on when the next character does not fit, and
how many pieces are finished by then.  One pass over a word with those counts gives its
number of pieces without ever building them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.llm.tables import on_workers
from remitscope.llm.word_cache import WORDS, _HIDDEN, distinct_words

_END = 256


class PieceCounter(dict):
    """Word to its number of pieces; a word not held yet is run through the automaton."""

    def __init__(self, tokenizer: str) -> None:
        super().__init__({"": 0})
        spec = json.loads(tokenizer)
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.parts = regex.compile(splits[0]).findall
        suffix = spec["model"]["end_of_word_suffix"]
        plain = {v: k for k, v in _HIDDEN.items()}
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in spec["model"]["vocab"]:
            ends = piece.endswith(suffix)
            symbols = [plain.get(ord(c), ord(c)) for c in piece.removesuffix(suffix)]
            if max(symbols, default=_END) >= _END:
                continue  # not made of bytes
            at = 0
            for s in (*symbols, _END):  # any entry may end a word
                whole[at] |= s == _END and not ends
                if s not in self.next[at]:
                    self.next[at][s] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                at = self.next[at][s]
            whole[at] = True
        self._link(whole)

    def _link(self, whole: list[bool]) -> None:
        """Failure link and finished pieces of each node, parents before children; -1: no way on."""
        self.fail, self.done = [-1] * len(whole), [0] * len(whole)
        level = [0]
        while level:
            below = []
            for at in level:
                for s, child in self.next[at].items():
                    below.append(child)
                    if whole[child]:
                        self.fail[child], self.done[child] = 0, 1
                        continue
                    to, done = self.fail[at], self.done[at]
                    while to >= 0 and s not in self.next[to]:
                        done += self.done[to]
                        to = self.fail[to]
                    if to >= 0:
                        self.fail[child], self.done[child] = self.next[to][s], done
            level = below

    def pieces(self, part: str) -> int:
        """Pieces of one part of a word; a part that the vocabulary can't spell is one piece."""
        at = count = 0
        for s in (*part.encode(), _END):
            while s not in self.next[at]:
                count += self.done[at]
                at = self.fail[at]
                if at < 0:
                    return 1
            at = self.next[at][s]
        while at:
            count += self.done[at]
            at = self.fail[at]
            if at < 0:
                return 1
        return count

    def __missing__(self, word: str) -> int:
        count = sum(map(self.pieces, self.parts(word.lower())))
        if len(self) < WORDS:
            self[word] = count
        return count

    @staticmethod
    @lru_cache(maxsize=2)
    def of(tokenizer: str) -> PieceCounter:
        """The counter that this process keeps for a tokenizer."""
        return PieceCounter(tokenizer)


def piece_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, words (between white space), pieces.

    ``tokenizer`` is the text of a tokenizers JSON file with a byte-level vocabulary, a
    split pattern and a word-end suffix; pieces are its longest matches from the left, in
    lower case.  Null and empty texts have none; repeated rows give repeated rows; an empty
    table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter.of(tokenizer)
        for batch in batches:
            distinct, codes, starts = distinct_words(batch.column(1))
            pieces = np.fromiter(map(counter.__getitem__, distinct), np.int64, len(distinct))
            ends = np.concatenate([[0], np.cumsum(pieces[codes])])
            words = np.concatenate([[0], np.cumsum(np.array([w != "" for w in distinct], np.int64)[codes])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array((x[starts[1:]] - x[starts[:-1]]).astype(np.int64)) for x in (words, ends))],
                ["doc_id", "words", "pieces"],
            )

    texts = on_workers(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, words long, pieces long")
