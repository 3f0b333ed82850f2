"""Language of web pages by Bayesian evidence fusion.

Four kinds of evidence are combined per page: how likely its text is in each language,
what language its markup declares, the suffix of its address, and which languages its host
uses otherwise.  Text likelihoods come from byte pairs counted in documents of known
language.  The others are learned from the pages themselves by grouped sums of the text's
verdicts; hosts with few pages lean on their registered domain, and domains on all pages.
A page never votes for itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.llm.host_reputation import domain_of, host_of, suffix_of
from remitscope.llm.tables import on_workers, stored, unit_hash

#: Documents of known language that likelihoods are counted from, about; all languages have an equal part.
SAMPLE = 20_000
#: Neighbouring byte pairs are far from independent: each counts for this part of one.
TRUST = 0.2
_PAIRS = 1 << 16
_HIDDEN = re.compile(r"(?is)<(script|style|template)\b.*?</\1\s*>|<!--.*?-->")
_TAG = re.compile(r"(?s)<[^>]*>")


def visible_text(page: str | None) -> str:
    """The text of a page without markup, scripts, styles and comments."""
    return html.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", page or "")))


def _pair_counts(text: str) -> np.ndarray:
    raw = np.frombuffer(re.sub(r"[\W\d_]+", " ", text.lower()).encode(), np.uint8).astype(np.int64)
    return raw[:-1] * 256 + raw[1:]


def pair_likelihoods(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each byte pair in each, from ``text`` and ``lang`` of ``docs``."""
    known = docs.where("lang is not null and text is not null").select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    held = stored(known.groupBy("lang").agg(F.count(F.lit(1)).alias("held")), "languages")
    # a language with few documents is read whole, so that none drops out of a large corpus
    quota = max(1.0, sample / max(held.count(), 1))
    chosen = known.join(held, "lang").where(unit_hash("doc_id", seed=3) < quota / F.col("held")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                sums.setdefault(lang, np.zeros(_PAIRS, np.int64))[:] += np.bincount(_pair_counts(text), minlength=_PAIRS)
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])], ["lang", "pair", "n"])

    # the model itself: at most 65,536 sums for each language, as columns
    sums = on_workers(chosen).mapInArrow(count, "lang string, pair long, n long").groupBy("lang", "pair").agg(F.sum("n").alias("n")).toArrow()
    coded = sums["lang"].combine_chunks().dictionary_encode()
    names = coded.dictionary.to_pylist()
    langs = sorted(names) or ["und"]
    counts = np.full((len(langs), _PAIRS), 0.5)
    place = np.array([langs.index(x) for x in names], int)
    counts[place[coded.indices.to_numpy()], sums["pair"].to_numpy()] += sums["n"].to_numpy()
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def _smoothed(own: list[Column], above: list[Column], strength: float) -> list[Column]:
    """Shares of ``own`` counts with ``strength`` counts of the shares ``above`` added."""
    total = sum(own, F.lit(0.0)) + strength
    return [(o + strength * a) / total for o, a in zip(own, above)]


def page_languages(pages: DataFrame, docs: DataFrame, strength: float = 5.0) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, host, declared, lang, probability.

    ``docs`` (doc_id, text, lang) teaches the text likelihoods; without any the language is
    ``und``.  Pages without text are judged by the rest of the evidence.  ``declared`` is
    the primary subtag of the markup's language, or null.  Of languages that are equally
    likely the first by name is taken; repeated rows count as pages of their own and give equal
    rows.  An empty table gives an empty result.
    """
    langs, likely = pair_likelihoods(docs)
    k = len(langs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((batch.num_rows, k))
            for i, page in enumerate(batch.column(2).to_pylist()):
                total[i] = likely[:, _pair_counts(visible_text(page))].sum(axis=1) * TRUST
            total -= total.max(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), *map(pa.array, total.T)],
                                             ["page_id", "host", "declared", *(f"t{i}" for i in range(k))])

    declared = F.lower(F.regexp_extract("html", r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), F.col("html").cast("string"), F.when(declared != "", declared).alias("declared"))
    kind = rows.schema["page_id"].dataType.simpleString()
    texts = rows.mapInArrow(read, f"page_id {kind}, host string, declared string, {', '.join(f't{i} double' for i in range(k))}")
    whole = sum((F.exp(f"t{i}") for i in range(k)), F.lit(0.0))
    texts = texts.withColumns({f"p{i}": F.exp(f"t{i}") / whole for i in range(k)})
    texts = stored(texts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host"))), "page-texts")

    def sums(key: str | None, name: str) -> DataFrame:
        grouped = texts.groupBy(*([F.coalesce(F.col(key), F.lit("")).alias(f"_{key}")] if key else []))
        return grouped.agg(*(F.sum(f"p{i}").alias(f"{name}{i}") for i in range(k)))

    every = sums(None, "n").first()
    counts = [float(every[f"n{i}"] or 0) for i in range(k)]
    overall = [F.lit((c + 1) / (sum(counts) + k)) for c in counts]
    rows = texts
    for key, name in (("host", "h"), ("domain", "d"), ("suffix", "s"), ("declared", "m")):
        rows = rows.join(sums(key, name), F.coalesce(F.col(key), F.lit("")) == F.col(f"_{key}"))

    def others(name: str) -> list[Column]:
        return [F.greatest(F.col(f"{name}{i}") - F.col(f"p{i}"), F.lit(0.0)) for i in range(k)]

    domains = _smoothed(others("d"), overall, strength)
    prior = _smoothed(others("h"), domains, strength)
    # P(suffix | language) and P(declared | language), up to factors that all languages share
    evidence = [_smoothed(others(name), overall, strength) for name in ("s", "m")]
    logs = [F.col(f"t{i}") + F.log(prior[i]) + sum((F.log(e[i]) - F.log(overall[i]) for e in evidence), F.lit(0.0)) for i in range(k)]
    rows = rows.select("page_id", "host", "declared", F.array(*logs).alias("log"))
    best = F.array_max("log")
    total = F.aggregate("log", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    names = F.array(*map(F.lit, langs))
    return rows.select("page_id", "host", "declared", F.element_at(names, F.array_position("log", best).cast("int")).alias("lang"), (1 / total).alias("probability"))
