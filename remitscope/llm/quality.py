"""A text quality classifier: a generalised additive model with pairwise interactions.

Boosting visits the features in turn and fits a shallow tree on one binned feature at a
time; the trees of a feature add up to a lookup table with one value per bin.  The pairs
of features that explain most of what is left then get two-dimensional tables the same
way.  A score is the sum of one table entry per feature and pair, through a logistic
curve, so every score can be read off its parts.

The model is fitted on a bounded sample of labelled documents.  Features come from the
whole text, in one pass, and never from the id, language or source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.llm.tables import on_workers, unit_hash, without_ids
from remitscope.llm.text_chunks import portions

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 20_000
#: Score from which a document counts as good.
ACCEPT = 0.3

FEATURES = (
    "chars", "words", "word_length", "long_words", "distinct_words", "top_word", "distinct_pairs", "upper", "digits",
    "symbols", "stops", "line_words", "distinct_lines",
)
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~!?"


def text_features(text: str | None) -> list[float]:
    """Shape, repetition and character make-up of a whole text; all zero without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    counts = Counter(words)
    lines = text.split("\n")
    return [
        np.log1p(size),
        np.log1p(n),
        sum(map(len, words)) / n,
        max(map(len, counts)),
        len(counts) / n,
        max(counts.values()) / n,
        len(set(zip(words, words[1:]))) / n,
        raw[65:91].sum() / size,
        raw[48:58].sum() / size,
        raw[list(_SYMBOLS)].sum() / size,
        raw[[44, 46]].sum() / n,
        n / len(lines),
        len(set(lines)) / len(lines),
    ]


@dataclass
class AdditiveModel:
    """Bin edges per feature and a lookup table per feature or pair of features."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row of features; higher means label 1 is likelier."""
        total = np.full(len(x), self.base)
        if self.tables and len(x):
            b = self.bins(x)
            for at, table in self.tables.items():
                total += table[tuple(b[list(at)])]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Values of a tree over ordered bins, grown by best split; ``g``, ``h``: gradient and weight per bin."""
    spans = [(0, len(g))]
    while len(spans) < leaves:
        best = (1e-6, None)
        for k, (a, b) in enumerate(spans):
            gs, hs = np.cumsum(g[a:b]), np.cumsum(h[a:b])
            gain = _gain(gs[:-1], hs[:-1]) + _gain(gs[-1] - gs[:-1], hs[-1] - hs[:-1]) - _gain(gs[-1], hs[-1])
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (k, a + int(gain.argmax()) + 1, b))
        if best[1] is None:
            break
        k, cut, b = best[1]
        spans[k : k + 1] = [(spans[k][0], cut), (cut, b)]
    out = np.zeros(len(g))
    for a, b in spans:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts one of two features once and the other once on each side."""
    best, out = 0.0, np.zeros(g.shape)
    for flip in (False, True):
        gg, hh = (g.T, h.T) if flip else (g, h)
        # rows below the first cut and above it, each cut along the columns
        up_g, up_h = np.cumsum(gg, 0)[:-1], np.cumsum(hh, 0)[:-1]
        sides = [(up_g, up_h), (gg.sum(0) - up_g, hh.sum(0) - up_h)]
        gains, cuts = 0.0, []
        for sg, sh in sides:
            cg, ch = np.cumsum(sg, 1), np.cumsum(sh, 1)
            gain = _gain(cg, ch) + _gain(cg[:, -1:] - cg, ch[:, -1:] - ch)
            cuts.append(gain.argmax(1) + 1)
            gains = gains + gain.max(1)
        if not len(gains):
            continue
        r = int(gains.argmax())
        gain = gains[r] - _gain(gg.sum(), hh.sum())
        if gain > best:
            best, values = gain, np.zeros(gg.shape)
            for rows, cut in ((slice(0, r + 1), cuts[0][r]), (slice(r + 1, None), cuts[1][r])):
                for columns in (slice(0, cut), slice(cut, None)):
                    values[rows, columns] = gg[rows, columns].sum() / (hh[rows, columns].sum() + 1.0)
            out = values.T if flip else values
    return best, out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 8, bins: int = 48, rate: float = 0.15) -> AdditiveModel:
    """Fit the model; without rows, or with one label only, every score is the smoothed share of label 1."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    b = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    def sums(at: tuple[int, ...], values: np.ndarray) -> np.ndarray:
        shape = [sizes[j] for j in at]
        return np.bincount(np.ravel_multi_index(b[list(at)], shape), values, int(np.prod(shape))).reshape(shape)

    def add(at: tuple[int, ...], values: np.ndarray) -> None:
        model.tables[at] = model.tables.get(at, 0.0) + rate * values
        total[:] += rate * values[tuple(b[list(at)])]

    for _ in range(rounds):
        for j in range(len(sizes)):
            g, h = slopes()
            add((j,), _tree(sums((j,), g), sums((j,), h), 4))
    g, h = slopes()
    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda at: -_pair_tree(sums(at, g), sums(at, h))[0])
    for _ in range(rounds // 3):
        for at in ranked[:pairs]:
            g, h = slopes()
            add(at, _pair_tree(sums(at, g), sums(at, h))[1])
    return model


def is_held_out(doc_id):
    """One document in five, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _each_text(columns: int, schema: str, work):
    """A map over batches whose column 0 is a text; ``work`` turns features into the columns it replaces."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, 0)):
            x = np.array([text_features(t) for t in batch.column(0).to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:columns], *work(x)], names)

    return run


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth, chosen by a hash of the id.

    ``labels`` has doc_id and quality (0 or 1; null labels are left out).
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    known = known.select("doc_id", "quality").distinct().orderBy(unit_hash("doc_id", seed=8), "doc_id", "quality").limit(sample)
    # at most ``sample`` ids and labels are sent to the executors
    rows = on_workers(docs).select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id")
    schema = "quality int, x array<double>"
    found = rows.select("text", F.col("quality").cast("int")).mapInArrow(
        _each_text(2, schema, lambda x: [pa.array(list(x), pa.list_(pa.float64()))]), schema
    )
    found = found.limit(2 * sample).toPandas()
    x = np.stack(found["x"]) if len(found) else np.zeros((0, len(FEATURES)))
    order = np.lexsort((*x.T, found["quality"]))  # the same model whatever order the rows came in
    return fit(x[order], found["quality"].to_numpy(float)[order])


def quality_scores(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT, sample: int = SAMPLE) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score, predicted (1 from ``accept`` on).

    Only ``doc_id`` and ``text`` are read.  Null, empty and blank texts all have the same
    features and so the same score, as do repeated rows; an empty table gives an empty result.
    """
    model = learn(docs, labels, sample)
    scored = docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long")).mapInArrow(
        _each_text(2, "doc_id long, score double", lambda x: [pa.array(model.score(x))]), "doc_id long, score double"
    )
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT, sample: int = SAMPLE) -> DataFrame:
    """``docs`` without the documents that score under ``accept``; rows with a null id stay."""
    bad = quality_scores(docs, labels, accept, sample).where("predicted = 0").select("doc_id").distinct()
    return without_ids(docs, bad)
