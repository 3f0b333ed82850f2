"""Encoding and decoding with a merge-type piece vocabulary.

Such a vocabulary (byte-pair encoding over characters) is defined by merging the best pair
of neighbours until none is left.  Instead of merging, the encoder fills a table with the
last token of every prefix of the text.  That token is unique: it is a piece that ends the
prefix and stays apart from the last token of what comes before it.  An automaton lists the
pieces that end at each character, a test of two pieces tells whether they stay apart, and
walking back from the end recovers the tokens.  The work is linear in the text.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from remitscope.llm.tables import on_workers
from remitscope.llm.text_chunks import Kept, gathered, portions, spaced_chunks

#: How vocabularies write a space.
SPACE = "▁"
#: Pairs of pieces whose test a Python worker keeps.
PAIRS = 300_000

_NEVER = float("-inf")

# each byte that is no text becomes a replacement character of its own
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """A sentencepiece model of the merge type that spells unknown characters in bytes.

    It must take texts as they are, put a space first and hold no piece with a space or
    line feed after another character, or ValueError is raised.
    """

    def __init__(self, model: bytes) -> None:
        vocabulary = SentencePieceProcessor(model_proto=model)
        self.unknown, count = vocabulary.unk_id(), vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(count)]
        self.spelled = [0] * 256
        self.score: dict[str, float] = {}
        self.matches = ahocorasick.Automaton()
        texts = []
        for i, piece in enumerate(self.pieces):
            if vocabulary.is_byte(i):
                self.spelled[int(piece[1:-1], 16)] = i
                texts.append(bytes([int(piece[1:-1], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                texts.append(" ⁇ ".encode() if vocabulary.is_unknown(i) else b"")
            else:
                if SPACE in piece.lstrip(SPACE) or "\n" in piece[1:]:
                    raise ValueError(f"piece {piece!r} crosses white space")
                self.score[piece] = vocabulary.get_score(i)
                self.matches.add_word(piece, (i, len(piece)))
                texts.append(piece.replace(SPACE, " ").encode())
        if not all(self.spelled) or vocabulary.encode(" A  ", out_type=str) != self._merged(f"{SPACE * 2}A{SPACE * 2}"):
            raise ValueError("not a merge-type model that keeps white space and spells in bytes")
        self.matches.make_automaton()
        self.apart = lru_cache(PAIRS)(self._stay_apart)
        self.chunks = Kept(lambda chunk: array("i", self.ids(chunk.replace(" ", SPACE))).tobytes())
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_size = np.array([len(t) for t in texts])
        self.spaced = np.array([p.startswith(SPACE) for p in self.pieces])

    @staticmethod
    @lru_cache(maxsize=2)
    def of(model: bytes) -> PieceCodec:
        """The codec that this process keeps for a model."""
        return PieceCodec(model)

    def _merged(self, text: str) -> list[str]:
        """A short text merged step by step: the best pair of neighbours first, then the leftmost."""
        parts, score = list(text), self.score.get
        scores = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while (best := max(scores, default=_NEVER)) > _NEVER:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in range(max(at - 1, 0), min(at + 1, len(scores))):
                scores[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def _stay_apart(self, before: int, piece: int) -> bool:
        """Whether two pieces next to each other are left as they are; nothing merges with an unknown character."""
        both = [self.pieces[i] for i in (before, piece) if i != self.unknown]
        return self._merged("".join(both)) == both

    def ids(self, text: str) -> list[int]:
        """The ids of ``text``, in which ``SPACE`` stands for a space."""
        last, lengths, found = [self.unknown] * (len(text) + 1), [1] * (len(text) + 1), -1
        for end, (piece, length) in self.matches.iter(text):
            if end != found and self.apart(last[end + 1 - length], piece):
                found = end
                last[end + 1], lengths[end + 1] = piece, length
        out, end = [], len(text)
        while end:
            if last[end] == self.unknown:
                out += [self.spelled[b] for b in reversed(text[end - 1].encode())]
            else:
                out.append(last[end])
            end -= lengths[end]
        return out[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as lists; null and empty texts have none."""
        distinct, codes, starts = spaced_chunks(texts)
        packed = [self.chunks[c] for c in distinct]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids, ends = gathered(np.frombuffer(b"".join(packed), np.int32), sizes, codes)
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends)[starts].astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts first."""
        flat = ids.flatten().to_numpy()
        sizes = np.array(ids.value_lengths().fill_null(0))
        data, ends = gathered(self.text, self.text_size, flat)
        cuts = np.append(0, np.cumsum(sizes))
        # the first id of each list that has a text
        shown = np.append(np.flatnonzero(self.text_size[flat]), len(flat))
        first = shown[np.searchsorted(shown, cuts[:-1])]
        first = first[first < cuts[1:]]
        first = first[self.spaced[flat[first]]]
        bounds = np.append(0, ends)
        drop = bounds[first]
        bounds = bounds[cuts]
        bounds -= np.searchsorted(drop, bounds)
        data = np.delete(data, drop)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="each-byte") for t in texts.to_pylist()], pa.string())


def piece_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; others are ignored): doc_id, ids.

    ``model`` is the content of a sentencepiece model file (see :class:`PieceCodec`); ids are
    those of the sentencepiece library without begin and end.  Null and empty texts have an
    empty list; texts of any length are encoded whole; repeated rows give repeated rows; an
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.of(model)
        for batch in batches:
            for part in portions(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), codec.encode(part.column(1))], ["doc_id", "ids"])

    texts = on_workers(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def piece_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids; others are ignored) with the text that the ids stand for.

    Ids of control pieces add nothing and null lists give an empty text; bytes that are no
    text become replacement characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.of(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, codec.decode(part.column(1))], ["doc_id", "ids", "text"])

    return on_workers(encoded).select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
