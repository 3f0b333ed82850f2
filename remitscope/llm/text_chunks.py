"""Texts in chunks that no token crosses: each distinct chunk is worked on once.

A chunk is white space and the visible characters after it.  Tokenizers that join white
space only to what follows it never put a token across the end of a chunk, so what holds
for a chunk holds wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut at a time, but for a longer text.
PORTION = 8_000_000
#: Chunks kept by a Python worker from one batch to the next.
KEPT = 600_000
#: Longer chunks are rare and not kept.
_LONG = 64

# white space beyond ASCII and U+2581, which stands for a space, as the last two or three bytes of their UTF-8
_WIDE = [int.from_bytes(chr(c).encode()) for c in (
    0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x2581, 0x3000)]


class Kept(dict):
    """What ``make`` gives for each chunk, held for the chunks that may come again."""

    def __init__(self, make) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, chunk: str):
        made = self.make(chunk)
        if len(self) < KEPT and len(chunk) <= _LONG:
            self[chunk] = made
        return made


def portions(batch: pa.RecordBatch, column: int, size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` with about ``size`` bytes of the text in ``column`` at a time, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def spaced_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Chunks of a space and each text: the distinct ones, the number of each in order, and where each text starts.

    Texts are cut before a space or line feed that follows a visible character.  Null and
    empty texts have no chunks.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    _, ends, data = spaced.buffers()
    ends = np.frombuffer(ends, np.int32)[spaced.offset : spaced.offset + len(spaced) + 1] if len(spaced) else np.zeros(1, np.int32)
    size = int(ends[-1])
    if not size:
        return [], np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    plain = np.frombuffer(data, np.uint8)[:size]
    at = np.flatnonzero((plain[1:] == 32) | (plain[1:] == 10)) + 1
    last = plain[at - 1]
    seen = (last > 32) & (last != 127)
    wide = np.flatnonzero(last > 127)
    tail = [plain[np.maximum(at[wide] - i, 0)].astype(np.int32) for i in (3, 2, 1)]
    two = (tail[1] << 8) + tail[2]
    seen[wide] = ~(np.isin(two, _WIDE) | np.isin((tail[0] << 16) + two, _WIDE))
    cut = np.zeros(size + 1, bool)
    cut[at[seen]] = True
    cut[ends] = True
    cuts = np.flatnonzero(cut).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
    return chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), chunks.indices.to_numpy(), np.searchsorted(cuts, ends)


def gathered(table: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of ``table`` that belong to each of ``rows``, one after the other, and where each row's end.

    ``table`` holds ``sizes[i]`` entries for row i, in order.
    """
    first, size = np.cumsum(sizes) - sizes, sizes[rows]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return table[np.repeat(first[rows] - ends + size, size) + np.arange(total)], ends
