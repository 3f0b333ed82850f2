"""Alignment measures against a plain version that tokenises whole texts and compares all pairs of tokens."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from remitscope.llm.queries import piece_model, token_alignment, tokenizer_text
from remitscope.llm.token_alignment import aligned_documents

FIRST = "byte_bpe_50k.json"
# made up for the test: white space of all kinds, marks that stand for a space, special tokens as text
ODD = [
    "plain words and some more words", "a  b\n\n c\t\r\nd  ", " ▁ literal mark", "x▁", "<|endoftext|> and <s>", "naïve façade — “quoted” text",
    "日本語の文章。 混ぜた text", "it's John's, isn't it?\nYes.", "\n", " ", "trailing  ", "a ", " b", "!!!???...", "x" * 200, "🎉🏽 é",
    "repeated words words words words", "", "line\nline\nline",
]


@pytest.fixture(scope="module")
def tokens():
    first = Tokenizer.from_str(tokenizer_text(FIRST))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=piece_model())
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    plain = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def both(text: str) -> tuple[list, list]:
        a = [(i, bytes(plain[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        same = b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode()
        return (a, b) if text and same else ([], [])

    return both


def _spans(tokens: list) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def _expected(rows: list[tuple], tokens) -> list[tuple]:
    cut, held = [], Counter()
    for doc_id, text in rows:
        a, b = map(_spans, tokens(text or ""))
        links = [(x, y) for x, x0, x1 in a for y, y0, y1 in b if x0 < y1 and y0 < x1]
        held.update(set(links))
        ends = sorted({x1 for _, _, x1 in a} & {y1 for _, _, y1 in b})
        groups = [
            "|".join(",".join(str(i) for i, _, end in side if start < end <= stop) for side in (a, b))
            for start, stop in zip([0, *ends], ends)
        ]
        cut.append((doc_id, len(a), len(b), links, ";".join(groups), len(groups)))
    top = defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    return [
        (doc_id, n_a, n_b, n_groups, len(links), sum(held[x] == top[x[0]] for x in links), sum(held[x] for x in links), groups)
        for doc_id, n_a, n_b, links, groups, n_groups in cut
    ]


def test_measures_of_odd_texts(spark, tokens):
    rows = [*enumerate(ODD), (3, ODD[3]), (50, ODD[0]), (50, ODD[0]), (51, None), (None, "a b")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, links string")
    got = aligned_documents(docs, tokenizer_text(FIRST), piece_model())
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(_expected(rows, tokens), key=repr)
    assert aligned_documents(docs.limit(0), tokenizer_text(FIRST), piece_model()).collect() == []


def test_digests_of_stored_documents(spark, tmp_path, small_dir, tokens):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    short = docs.where("length(text) < 1500")
    short.write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        (*r[:7], hashlib.sha256(r[7].encode()).hexdigest() if r[7] else "") for r in _expected(short.select("doc_id", "text").collect(), tokens)
    }
    got = token_alignment(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {tuple(r) for r in got.collect()} == expected
