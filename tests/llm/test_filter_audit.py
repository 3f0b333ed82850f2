"""Effects of filter orders against applying the filters one after the other to every document."""

from __future__ import annotations

import re
from itertools import permutations

from remitscope.llm.filter_audit import FILTERS, filter_interactions
from remitscope.llm.queries import filter_orders

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(rows: list[tuple]) -> list[set[str]]:
    smallest: dict[str, float] = {}
    ids = [float("inf") if r[0] is None else r[0] for r in rows]
    for i, (_, text, _) in zip(ids, rows):
        smallest[text or ""] = min(i, smallest.get(text or "", float("inf")))
    out = []
    for i, (_, text, _) in zip(ids, rows):
        text = text or ""
        words = WORDS.findall(text)
        tests = [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), i > smallest[text],
        ]
        out.append({f for f, fails in zip(FILTERS, tests) if fails})
    return out


def _expected(rows: list[tuple], good: set, toxic: set) -> set[tuple]:
    out, failing = set(), _fails(rows)
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], f) for r, f in zip(rows, failing) if (r[2] or "") == part]
        removed_by = dict.fromkeys(FILTERS, 0)
        steps = []
        for order in map("".join, permutations(FILTERS)):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                removed_by[f] += len(gone)
                steps.append((
                    part, order, step, f, len(left), len(gone), sum(f in d[1] for d in docs) - len(gone),
                    sum(d[1] == {f} for d in docs), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ))
        out |= {(*s, removed_by[s[3]]) for s in steps}
    return out


def _compare(spark, rows: list[tuple], labels: list[tuple]) -> None:
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, lang string, part string")
    marks = spark.createDataFrame(labels, "doc_id int, quality int, toxic int")
    got = filter_interactions(docs, marks).collect()
    expected = _expected(rows, {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1})
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_odd_documents(spark):
    # texts made up for the test
    many = " ".join(f"w{i}" for i in range(150))
    texts = [
        many, many, many.upper(), f"{many} #", "a " * 120, "A " * 200, "", None, " \t\n\x0b\x0c\r ", "é\xa0ü ß", "\x1c \x1f", "x" * 50_000,
        f"{many}\n|", "SHORT", "w1 w2 " * 60 + "$",
    ]
    rows = [(i, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts)]
    rows += [(30 + i, t, "en") for i, t in enumerate(texts)] + [(0, many, "en"), (0, many, "en"), (40, "other", "en"), (None, many, "de")]
    _compare(spark, rows, [(0, 1, 0), (1, 1, None), (2, 0, 1), (31, 1, 1), (33, None, 1), (99, 1, 1)])
    _compare(spark, rows[:1], [])


def test_stored_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    marks = labels.select("doc_id", "quality", "toxic").collect()
    expected = _expected(rows, {r.doc_id for r in marks if r.quality == 1}, {r.doc_id for r in marks if r.toxic == 1})
    assert {tuple(r) for r in filter_orders(spark, small_dir).collect()} == expected


def test_no_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    assert filter_interactions(docs.limit(0), labels).collect() == []
