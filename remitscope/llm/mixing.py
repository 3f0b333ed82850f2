"""Mixing documents to target shares of source, language and topic.

Iterative proportional fitting: token totals per cell (source, language, topic) are
scaled to the source targets, then to the language targets, then to the topic targets,
and round again until all three hold.  A cell's weight over its tokens says how much of it
the mixture wants; scaled to the size of the mixture, that is the probability with which
each of its documents is drawn.  A cell that has fewer tokens than the mixture wants is
taken whole and the other cells are fitted again around it, so a rare value never decides
how much of the rest is drawn.  Everything is DataFrame expressions; documents are never
shuffled, only the table of cells is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope.llm.tables import stored, unit_hash

DIMENSIONS = ("source", "lang", "topic")
#: Words that mark a topic; a document belongs to the topic with most of them.
TOPICS = {
    "legal": "license licensed copyright warranty gesetz droit ley".split(),
    "technology": "software server http https code token password".split(),
    "contact": "email phone contact kontakt correo".split(),
    "commerce": "price order buy shop discount preis prix precio".split(),
}
#: Exponent that flattens observed shares into targets; topics keep theirs.
TEMPER = {"source": 0.8, "lang": 0.8, "topic": 1.0}
#: Part of all tokens that a mixture holds unless its size or targets are given.
SIZE = 0.75
#: Part of a mixture whose cells may be too scarce for the given targets without making it smaller.
SCARCE = 0.01


def topic_of(text: Column, topics: dict[str, list[str]]) -> Column:
    """The topic whose words occur most often in the whole text; ``general`` without any."""
    words = [w for ws in topics.values() for w in ws]
    found = F.regexp_extract_all(F.lower(text), F.lit(rf"\b({'|'.join(words)})\b"), F.lit(1))

    def count(topic: str) -> Column:
        hits = F.size(F.filter(found, lambda w: w.isin(topics[topic])))
        return F.struct(hits.alias("n"), F.lit(topic).alias("topic"))

    best = F.array_max(F.array(*map(count, topics)))
    # never null, or a join on it would work out every topic once more to filter nulls
    return F.coalesce(F.when(F.size(found) > 0, best["topic"]), F.lit("general"))


def _with_cells(docs: DataFrame, topics: dict[str, list[str]]) -> DataFrame:
    """Add the cell of each document and its tokens (words; one at least)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
        "_lang": F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")),
        "_topic": F.concat(F.lit("="), topic_of(text, topics)),
        "_tokens": F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)).cast("long"),
    })


def _sweep(cells: DataFrame, most: Column | None = None) -> DataFrame:
    """Scale ``weight`` to the targets of each dimension in turn, to ``most`` at the most."""
    for d in DIMENSIONS:
        held = F.sum("weight").over(Window.partitionBy(f"_{d}"))
        scaled = F.when(held > 0, F.col("weight") * F.col(f"target_{d}") / held).otherwise(F.lit(0.0))
        cells = cells.withColumn("weight", scaled if most is None else F.least(scaled, most))
    return cells


def raked(cells: DataFrame, targets: dict[str, dict[str | None, float]], tolerance: float = 1e-6) -> DataFrame:
    """Scale ``weight`` of ``cells`` (_source, _lang, _topic, tokens) until each dimension has its target shares.

    Values that ``targets`` leaves out get their observed share to the power of ``TEMPER``.
    Targets that no weights can meet together end at the closest fit that fitting reaches
    in 100 sweeps.
    """
    every = Window.partitionBy(F.lit(0))
    total = F.sum("tokens").over(every)
    now = cells.withColumn("weight", F.col("tokens") / total)
    for d in DIMENSIONS:
        share = F.sum("weight").over(Window.partitionBy(f"_{d}"))
        given = {("" if k is None else f"={k}"): v for k, v in targets.get(d, {}).items()}
        wanted = F.pow(share, F.lit(TEMPER[d]))
        for value, target in given.items():
            wanted = F.when(F.col(f"_{d}") == value, F.lit(float(target))).otherwise(wanted)
        now = now.withColumn("_share", share).withColumn("_wanted", wanted)
        # each value of the dimension counts once: its cells' parts of it add up to one
        whole = F.sum(F.col("_wanted") * F.col("weight") / F.col("_share")).over(every)
        now = now.withColumn(f"target_{d}", F.col("_wanted") / whole).drop("_share", "_wanted")
    now = stored(now, "mixture-cells")
    for _ in range(20):
        for _ in range(5):
            now = _sweep(now)
        now = stored(now, "mixture-cells")
        gaps = [F.abs(F.sum("weight").over(Window.partitionBy(f"_{d}")) - F.col(f"target_{d}")) for d in DIMENSIONS]
        gap = now.select(reduce(F.greatest, gaps).alias("gap")).agg(F.max("gap")).first()[0]
        if gap is None or gap < tolerance:
            break
    return now


def _size_that_meets(fitted: DataFrame) -> float:
    """The largest part of all tokens that has the fitted shares, cells of ``SCARCE`` in all aside."""
    rate = F.col("weight") / F.col("tokens")
    scarcest = Window.partitionBy(F.lit(0)).orderBy(F.desc(rate))
    cells = fitted.select(rate.alias("rate"), "tokens", F.sum("weight").over(scarcest).alias("reached"))
    found = cells.agg(F.max(F.when(F.col("reached") > SCARCE, F.col("rate"))).alias("top"), F.sum("tokens").alias("tokens")).first()
    return min(1.0, 1 / (found["top"] * found["tokens"])) if found["top"] else 1.0


def sized(fitted: DataFrame, size: float, tolerance: float = 1e-6) -> DataFrame:
    """Add ``_probability`` to fitted cells so that ``size`` of all tokens is drawn in expectation.

    Cells too scarce for their weight get 1; the others are swept again with those held
    there, so that they still meet the targets as far as the tokens allow.
    """
    every = Window.partitionBy(F.lit(0))
    most = F.col("tokens") / (F.sum("tokens").over(every) * size)
    now = fitted.withColumn("_most", most)
    over = now.agg(F.max(F.col("weight") / F.col("_most"))).first()[0] or 0.0
    for _ in range(20 if over > 1 + tolerance else 0):
        for _ in range(4):
            now = _sweep(now, F.col("_most"))
        now = stored(_sweep(now.withColumn("_last", F.col("weight")), F.col("_most")), "mixture-cells")
        moved = now.agg(F.max(F.abs(F.col("weight") - F.col("_last")))).first()[0]
        now = now.drop("_last")
        if moved < tolerance:
            break
    # one factor for all cells that are not taken whole makes up the size: the largest over
    # all numbers of whole cells, scarcest first
    scarcest = every.orderBy(F.desc(F.col("weight") / F.col("_most")), *(f"_{d}" for d in DIMENSIONS))
    whole = F.coalesce(F.sum("_most").over(scarcest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(scarcest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factor = F.max(F.when(F.col("_rest") > 0, (1 - F.col("_whole")) / F.col("_rest"))).over(every)
    now = now.withColumn("_whole", whole).withColumn("_rest", rest).withColumn("_factor", factor)
    return now.withColumn("_probability", F.least(F.lit(1.0), F.col("_factor") * F.col("weight") / F.col("_most")))


def with_probabilities(
    docs: DataFrame,
    targets: dict[str, dict[str | None, float]] | None = None,
    topics: dict[str, list[str]] | None = None,
    seed: int = 29,
    size: float | None = None,
) -> DataFrame:
    """``docs`` with _source, _lang, _topic, _tokens, _probability and _drawn.

    ``targets`` maps a dimension (source, lang, topic) to shares of tokens by value; None
    stands for null.  ``size`` is the part of all tokens to draw: ``SIZE`` without it, or with
    ``targets`` as much as has the shares they ask for.  Drawing depends on the row's id and text alone, so repeated rows are
    drawn together.  Columns named like those added are replaced.  An empty table gives an
    empty result.
    """
    docs = _with_cells(docs, topics or TOPICS)
    keys = [f"_{d}" for d in DIMENSIONS]
    # one row for each combination that occurs; in one partition the sweeps need no shuffle
    cells = docs.groupBy(*keys).agg(F.sum("_tokens").alias("tokens"))
    cells = stored(cells, "mixture-cells")
    if cells.count() <= 100_000:
        cells = cells.coalesce(1)
    fitted = raked(cells, targets or {})
    if size is None:
        size = _size_that_meets(fitted) if targets else SIZE
    rates = stored(sized(fitted, size).select(*keys, "_probability"), "mixture-rates")
    drawn = unit_hash(F.col("doc_id"), F.col("text"), seed=seed) < F.col("_probability")
    return docs.drop("_probability").join(rates, keys).withColumn("_drawn", drawn)


def mixture_weights(
    docs: DataFrame, targets: dict[str, dict[str | None, float]] | None = None, size: float | None = None
) -> DataFrame:
    """One row per document: doc_id, source, lang, topic, tokens, probability, drawn."""
    return with_probabilities(docs, targets, size=size).select(
        "doc_id", "source", "lang", F.expr("substr(_topic, 2)").alias("topic"), F.col("_tokens").alias("tokens"),
        F.col("_probability").alias("probability"), F.col("_drawn").alias("drawn"),
    )


def draw_mixture(
    docs: DataFrame, targets: dict[str, dict[str | None, float]] | None = None, size: float | None = None
) -> DataFrame:
    """The documents drawn for the mixture, with the columns of ``docs`` as they are."""
    # the row travels whole, so that no column of it is in the way
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    return with_probabilities(rows, targets, size=size).where("_drawn").select("row.*")
