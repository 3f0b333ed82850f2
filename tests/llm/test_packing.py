"""Packed windows against the tokenizer's own ids and the target proportions."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from remitscope.llm.packing import Rounds, packed_windows
from remitscope.llm.queries import with_digests
from remitscope.llm.word_cache import WordEncoder

#: Letters that the tokenizer takes apart into a letter and a mark, which then joins the punctuation.
COME_APART = ["\u0130", "\u0130.", "a\u0130,", "\u09dd", "\u0b5d.", "x\u0a59y", "e\u0301.", "\u03a3.", "\u0391\u03a3"]
SCHEMA = "doc_id long, text string, source string, queue string, ids string"


def _tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_positions_are_those_of_a_round_robin():
    """Every unit's place against queues that are served one after the other, round by round."""
    rng = np.random.default_rng(6)
    for queues in (1, 3, 40):
        totals = rng.integers(1, 900, queues).tolist()
        rounds = Rounds(totals, rng.random(queues) + 0.05, 64, 8)
        expected, at, sent, deficit = {}, 0, [0] * queues, rounds.start.tolist()
        while sum(sent) < sum(totals):
            for q in range(queues):
                deficit[q] += rounds.units * int(rounds.weights[q])
                while deficit[q] >= rounds.whole:
                    deficit[q] -= rounds.whole
                    if sent[q] < totals[q]:
                        expected[q, sent[q] // 8] = at
                        at += min(8, totals[q] - sent[q])
                        sent[q] = min(totals[q], sent[q] + 8)
        keys = np.array(rng.permutation(list(expected)))
        got = rounds.positions(keys[:, 0], keys[:, 1])
        assert got.tolist() == [expected[tuple(k)] for k in keys.tolist()]


def test_letters_that_come_apart():
    encoder, plain = WordEncoder.of(_tokenizer()), Tokenizer.from_str(_tokenizer())
    texts = [*COME_APART, " ".join(COME_APART)]
    found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(pa.array(texts))]
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_token_has_one_place(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source")
    odd = [(-1, None, None), (-2, "", "src0"), (-3, "ΑΣ İ <|endoftext|> it's\tК é", "b"), (-4, "a " * 9000, None)]
    docs = docs.union(spark.createDataFrame(odd, "doc_id long, text string, source string"))
    texts = {r.doc_id: r for r in docs.collect()}
    packed = packed_windows(docs, _tokenizer(), 1, 256, 64)
    got = packed.collect()
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in with_digests(packed).collect()}
    assert len(digests) == len(got)
    encoder = Tokenizer.from_str(_tokenizer())
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc_id, own in pieces.items():
        ids = np.array([*encoder.encode(texts[doc_id].text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.length > 0
            assert np.frombuffer(r.ids, "<u4").tolist() == ids[at : at + r.length].tolist()
            assert digests[r.doc_id, r.start] == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert set(windows) == set(range(len(windows)))
    tokens, sent = Counter(), Counter()
    for r in got:
        tokens[texts[r.doc_id].source] += r.length
    for w in range(len(windows)):
        at = 0
        for r in sorted(windows[w], key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
            sent[texts[r.doc_id].source] += r.length
        assert at == 256 or w == len(windows) - 1
        # no queue is ever more than a few units from its share
        total = sum(tokens.values())
        assert all(abs(sent[s] - (w + 1) * 256 * n / total) < 64 * len(tokens) for s, n in tokens.items())


def test_each_window_shows_many_sources_in_proportion(spark):
    sizes = {f"s{i}": 80 + 2 * i for i in range(20)}
    rows = [(i, "one two three four " * 25, s, None, None) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    source = {r[0]: r[2] for r in rows}
    windows = defaultdict(Counter)
    for r in packed_windows(spark.createDataFrame(rows, SCHEMA), _tokenizer(), 1).collect():
        windows[r.sequence_id][source[r.doc_id]] += r.length
    for w in range(len(windows) - 2):
        assert all(abs(windows[w][s] - 2048 * n / len(rows)) < 40 for s, n in sizes.items()), (w, windows[w])


def test_targets_repeats_and_empty_table(spark):
    rows = [(1, "one two three four " * 50, "a", None, None)] * 4 + [(2, "five six " * 100, "b", None, None)] * 4
    docs = spark.createDataFrame(rows, SCHEMA)
    got = packed_windows(docs, _tokenizer(), 1, 64, 16, {"a": 1.0, "b": 3.0}).collect()
    early = Counter()
    for r in got:
        if r.sequence_id < 8:
            early[r.doc_id] += r.length
    assert abs(early[2] - 3 * early[1]) <= 64
    assert sum(r.length for r in got) == 4 * 201 + 4 * 201
    assert packed_windows(spark.createDataFrame([], SCHEMA), _tokenizer(), 1).count() == 0
