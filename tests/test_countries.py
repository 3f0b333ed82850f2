"""Fuzzy country matching against a plain-Python longest-common-subsequence scorer."""

from __future__ import annotations

import random
import re

import numpy as np

from remitscope.functions.text import lcs_length_sql, letter_masks, letters, masked_lcs_length_sql
from remitscope.operators.countries import fuzzy_country
from remitscope.sources.tables import read_table
from tests.frames import assert_same_rows

import pandas as pd


def norm(s: str) -> str:
    return re.sub(r"[^\w]", " ", s).lower().strip()


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ch == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def best(name, countries):
    if name is None or not norm(name):
        return None, None
    a = norm(name)
    scored = [(int(np.round(200 * lcs(a, norm(c.name)) / (len(a) + len(norm(c.name))))), -c.ord, c.iso2)
              for c in countries.itertuples()]
    score, _, iso2 = max(scored)
    return iso2, score


def test_vietnam_example():
    assert int(np.round(200 * lcs("vietnam", "viet nam") / 15)) == 93


def test_fuzzy_country_matches_brute_force(spark, small_dir):
    corridors = read_table(spark, small_dir, "corridor_rows")
    countries = read_table(spark, small_dir, "countries_ref")
    cpd = countries.toPandas()
    rows = []
    for r in corridors.toPandas().itertuples():
        s_iso, s_score = best(r.send_name, cpd)
        r_iso, r_score = best(r.receive_name, cpd)
        rows.append(dict(row_no=r.row_no, send_iso2=s_iso, send_score=s_score, receive_iso2=r_iso, receive_score=r_score))
    got = fuzzy_country(corridors, countries).toPandas()
    assert_same_rows(got, pd.DataFrame(rows))


def test_lengths_of_common_letters(spark):
    """Both ways of measuring agree with the plain table, up to and past the letters that fit a long."""
    rng = random.Random(2)
    names = ["".join(rng.choices("abc é😀", k=k)) for k in (0, 1, 2, 7, 20, 61, 62, 63, 90) for _ in range(4)]
    pairs = spark.createDataFrame([(a, b) for a in names for b in names], "a string, b string")
    pairs = pairs.withColumn("masks", letter_masks(letters("a"))).withColumn("letters", letters("b"))
    got = pairs.selectExpr("a", "b", f"{masked_lcs_length_sql('a', 'masks', 'b', 'letters')} AS n", f"{lcs_length_sql('a', 'b')} AS m")
    for r in got.collect():
        assert r.n == r.m == lcs(r.a, r.b), (r.a, r.b)
