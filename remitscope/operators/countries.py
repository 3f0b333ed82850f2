"""Country and currency resolution of free-text corridor names.

All dimension tables here are fixed in size (the countries of the world, their
currencies, a hand-kept code list and a few overrides), so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.functions.text import letter_masks, letters, masked_lcs_length_sql, normalise_name, similarity_sql
from remitscope.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small, with_table_array


def country_name_index(countries: DataFrame) -> DataFrame:
    """Every official name and alias, lower-cased, with the country's codes and main currency.

    One row per country and distinct lower-cased name; ``is_official`` marks the
    official name.  Two countries sharing a name both keep their row.
    """
    names = F.concat(
        F.array(F.struct(F.col("name").alias("n"), F.lit(True).alias("official"))),
        F.transform(F.coalesce("aliases", F.array()), lambda a: F.struct(a.alias("n"), F.lit(False).alias("official"))),
    )
    exploded = countries.select("ord", "iso2", "numeric", "currencies", F.explode(names).alias("e"))
    return (
        exploded.where(F.col("e.n").isNotNull())
        .groupBy(F.lower("e.n").alias("name_key"), "ord")
        .agg(
            F.first("iso2").alias("iso2"),
            F.first("numeric").alias("numeric"),
            F.first(F.get("currencies", 0)).alias("currency"),
            F.max("e.official").alias("is_official"),
        )
        .select("name_key", "ord", "iso2", "numeric", "currency", "is_official")
    )


def _first_country_by_name(countries: DataFrame) -> DataFrame:
    """Per lower-cased name, the lowest-ord country's currency and number."""
    return country_name_index(countries).groupBy("name_key").agg(
        F.min_by("currency", "ord").alias("currency"), F.min_by("numeric", "ord").alias("numeric")
    )


def _resolve_ends(corridors: DataFrame, lookup: DataFrame, key_of, value: str) -> DataFrame:
    """Left-join ``lookup(key, value)`` onto both corridor ends; adds send_/receive_<value>."""
    small = broadcast_if_small(lookup.select("key", value))
    out = corridors
    for end in ("send", "receive"):
        side = small.select(F.col("key").alias(f"_{end}_key"), F.col(value).alias(f"{end}_{value}"))
        out = out.join(side, key_of(F.col(f"{end}_name")) == F.col(f"_{end}_key"), "left").drop(f"_{end}_key")
    return out


def currency_by_name(corridors: DataFrame, countries: DataFrame) -> DataFrame:
    """Both names to their country's first listed currency; lower-cased exact match, nothing trimmed."""
    lookup = _first_country_by_name(countries).withColumnRenamed("name_key", "key")
    return _resolve_ends(corridors, lookup, F.lower, "currency")


def currency_by_numeric(
    corridors: DataFrame, countries: DataFrame, currencies: DataFrame, overrides: DataFrame
) -> DataFrame:
    """An exact override first; else name to country number to the currency of that number.

    Countries whose currency is shared (its number belongs to no country) resolve to null.
    """
    by_number = _first_country_by_name(countries).join(
        broadcast_if_small(currencies.select(F.col("numeric"), F.col("code"))), "numeric", "left"
    )
    numeric = _resolve_ends(corridors, by_number.select(F.col("name_key").alias("key"), "code"), F.lower, "code")
    manual = _resolve_ends(
        numeric, overrides.select(F.col("name").alias("key"), F.col("currency").alias("manual")), lambda c: c, "manual"
    )
    return manual.withColumns(
        {
            "send_currency": F.coalesce("send_manual", "send_code"),
            "receive_currency": F.coalesce("receive_manual", "receive_code"),
        }
    ).drop("send_manual", "send_code", "receive_manual", "receive_code")


def best_country_match(names: DataFrame, countries: DataFrame, name_col: str = "name") -> DataFrame:
    """Most similar official country name for each distinct ``name_col``: (name, iso2, score).

    Score is ``round_half_even(200 * LCS / (len(a) + len(b)))`` of the normalised
    strings; the highest wins, ties to the lowest ord, with no cutoff.  The
    country table is attached to each name as one array of candidates (folded
    once by a scalar subquery; in chunks when the table is large, then the
    best of each chunk is combined per name), so each name is scored inside one
    expression and no pair of rows is ever formed.  A candidate whose length alone
    rules out a better score than the best so far is not compared.
    """
    table = countries.select(F.col("ord"), F.col("iso2"), normalise_name("name").alias("norm"))
    table = table.withColumn("letters", letters("norm"))
    distinct = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    # through a generator, so that both are worked out once per name and not within the loop over candidates
    norm = normalise_name("name")
    keyed = distinct.select("name", F.inline(F.array(F.struct(norm.alias("a"), letters(norm).alias("letters")))))
    keyed = keyed.select("name", "a", F.explode(F.array(letter_masks("letters"))).alias("masks"))
    with_cands, chunked = with_table_array(keyed, table, "cands")
    most = similarity_sql("least(length(a), length(c.norm))", "a", "c.norm")
    score = similarity_sql(masked_lcs_length_sql("a", "masks", "c.norm", "c.letters"), "a", "c.norm")
    scored = with_cands.withColumn(
        "best",
        F.expr(
            "aggregate(cands, named_struct('score', -1, 'neg_ord', 0, 'iso2', CAST(NULL AS STRING)), (best, c) -> "
            f"CASE WHEN {most} < best.score THEN best "
            f"ELSE greatest(best, named_struct('score', {score}, 'neg_ord', -c.ord, 'iso2', c.iso2)) END)"
        ),
    )
    if chunked:
        scored = scored.groupBy("name", "a").agg(F.max("best").alias("best"))
    usable = F.length("a") > 0
    return scored.select(
        "name",
        F.when(usable, F.col("best.iso2")).alias("iso2"),
        F.when(usable, F.col("best.score")).alias("score"),
    )


def fuzzy_country(corridors: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds send_iso2, send_score, receive_iso2, receive_score to corridor rows."""
    names = corridors.select(F.col("send_name").alias("name")).unionByName(
        corridors.select(F.col("receive_name").alias("name"))
    )
    # At most two names per corridor row.
    matches = broadcast_if_small(
        best_country_match(names, countries), MAX_BROADCAST_ROWS // 2, bounded_by=corridors
    )
    out = corridors
    for end in ("send", "receive"):
        m = matches.select(
            F.col("name").alias(f"_{end}_n"), F.col("iso2").alias(f"{end}_iso2"), F.col("score").alias(f"{end}_score")
        )
        out = out.join(m, F.col(f"{end}_name") == F.col(f"_{end}_n"), "left").drop(f"_{end}_n")
    return out


def iso2_currency_lookup(iso_currency: DataFrame) -> DataFrame:
    """Code to currency where the code appears exactly once; repeated codes give null."""
    return iso_currency.groupBy("iso2").agg(
        F.when(F.count(F.lit(1)) == 1, F.first("currency")).alias("currency")
    )


def currency_by_iso2(resolved: DataFrame, iso_currency: DataFrame) -> DataFrame:
    """send_currency/receive_currency from send_iso2/receive_iso2, exact codes (case and spaces matter)."""
    lookup = broadcast_if_small(iso2_currency_lookup(iso_currency), bounded_by=iso_currency)
    out = resolved
    for end in ("send", "receive"):
        m = lookup.select(F.col("iso2").alias(f"_{end}_c"), F.col("currency").alias(f"{end}_currency"))
        out = out.join(m, F.col(f"{end}_iso2") == F.col(f"_{end}_c"), "left").drop(f"_{end}_c")
    return out
