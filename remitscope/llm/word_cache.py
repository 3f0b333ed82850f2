"""Token ids of long texts, worked out once for each distinct word."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words kept by a Python worker from one batch to the next; about 60 MB.
WORDS = 400_000

# byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words between ASCII white space: the distinct ones, the number of each word in order, and where each text starts."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _stays_letters(word: str) -> bool:
    """Whether a word has only letters after it is normalised and lowered too; some come apart into letter and mark."""
    return word.isalpha() and "İ" not in word and unicodedata.normalize("NFC", word).isalpha()


class _Words(dict):
    """Word to packed ids; a word not held yet is encoded on first use."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype) -> None:
        super().__init__({"": b""})
        self.tokenizer, self.model, self.kind = tokenizer, tokenizer.model, kind

    def __missing__(self, word: str) -> bytes:
        stem = word[:-1]
        if word[-1] in ".," and _stays_letters(stem):
            return self[stem] + self[word[-1]]
        # the tokenizer lowers letter by letter and knows no final sigma
        if _stays_letters(word) and "Σ" not in word:
            if (low := word.lower()) != word:
                return self[low]
            # a single piece: the model alone gives the ids
            letters = unicodedata.normalize("NFC", word).encode().decode("latin-1").translate(_HIDDEN)
            found = [t.id for t in self.model.tokenize(letters)]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = np.array(found, self.kind).tobytes()
        if len(self) < WORDS:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that lowers case, splits letters from
    punctuation and never joins across a space, so that ids depend on the word alone.
    """

    def __init__(self, tokenizer: str) -> None:
        self.kind = self.kind_of(tokenizer)
        self.words = _Words(Tokenizer.from_str(tokenizer), self.kind)

    @staticmethod
    def kind_of(tokenizer: str) -> np.dtype:
        """The smallest unsigned integer that holds every id."""
        model = json.loads(tokenizer)
        top = max([*model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"])])
        return np.dtype("<u2" if top < 1 << 16 else "<u4")

    @staticmethod
    @lru_cache(maxsize=2)
    def of(tokenizer: str) -> WordEncoder:
        """The encoder that this process keeps for a tokenizer."""
        return WordEncoder(tokenizer)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, packed as ``kind``; none for a null text."""
        distinct, codes, starts = distinct_words(texts)
        packed = [self.words[w] for w in distinct]
        table = np.frombuffer(b"".join(packed), self.kind)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // self.kind.itemsize
        first = np.cumsum(sizes) - sizes
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            # about a million words at a time, and one text at least
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + 1_000_000, "right")) - 1)
            word = codes[starts[at] : starts[to]]
            size = sizes[word]
            ends = np.concatenate([[0], np.cumsum(size)])
            ids = table[np.repeat(first[word] - ends[:-1], size) + np.arange(ends[-1])]
            cuts = ends[starts[at : to + 1] - starts[at]].tolist()
            out += [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            at = to
        return out
