"""Text expressions: trimming, name normalisation and similarity scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(_c(col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def normalise_name(col) -> Column:
    """Every character that is not a letter, digit or underscore becomes a space;
    then lower-case and trim.  Runs of spaces are kept."""
    spaced = F.regexp_replace(_c(col), r"[^\p{L}\p{N}_]", " ")
    return F.trim(F.lower(spaced))


#: Letters that fit the bits of a long, with room for the carry of an addition.
MASK_LETTERS = 62


def letters(col) -> Column:
    """The characters of a string, in order."""
    text = _c(col)
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )


def letter_masks(col) -> Column:
    """For each distinct character of ``letters``, a long whose bits are the places where it stands.

    Only the first ``MASK_LETTERS`` places count; longer strings are compared by :func:`lcs_length_sql`.
    """
    own = F.slice(_c(col), 1, MASK_LETTERS)
    bits = F.transform(own, lambda letter, i: F.struct(letter.alias("letter"), F.call_function("shiftleft", F.lit(1).cast("long"), i).alias("bit")))
    distinct = F.array_distinct(own)

    def mask(letter: Column) -> Column:
        return F.aggregate(
            bits, F.lit(0).cast("long"), lambda held, b: F.when(b["letter"] == letter, held.bitwiseOR(b["bit"])).otherwise(held)
        )

    return F.map_from_arrays(distinct, F.transform(distinct, mask))


def lcs_length_sql(a: str, b: str) -> str:
    """SQL for the longest common subsequence length of string columns ``a`` and ``b``, of any length.

    Classic dynamic programme, one row of the table per character of ``a``,
    written with two nested ``aggregate`` calls so it stays inside the JVM.
    Empty strings are guarded because ``sequence(1, 0)`` counts down.
    """
    row = (
        f"aggregate(sequence(1, length({b})), array(0), (cur, j) -> concat(cur, array("
        f"CASE WHEN substring({a}, i, 1) = substring({b}, j, 1) THEN prev[j - 1] + 1 "
        f"ELSE greatest(prev[j], cur[j - 1]) END)))"
    )
    table = f"aggregate(sequence(1, length({a})), array_repeat(0, length({b}) + 1), (prev, i) -> {row})"
    return f"CASE WHEN length({a}) = 0 OR length({b}) = 0 THEN 0 ELSE element_at({table}, -1) END"


def masked_lcs_length_sql(a: str, masks: str, b: str, b_letters: str) -> str:
    """SQL for the same length, a whole row of the table at a time.

    The row is a long with a zero bit at every place of ``a`` where the length grows.  Each
    character of ``b`` updates it with one addition, given the :func:`letter_masks` of ``a``.
    """
    full = f"(shiftleft(1L, length({a})) - 1L)"
    found = f"transform({b_letters}, letter -> coalesce(try_element_at({masks}, letter), 0L))"
    row = f"aggregate({found}, {full}, (row, at) -> ((row + (row & at)) | (row & ~at)) & {full})"
    return f"CASE WHEN length({a}) <= {MASK_LETTERS} THEN length({a}) - bit_count({row}) ELSE {lcs_length_sql(a, b)} END"


def similarity_sql(common: str, a: str, b: str) -> str:
    """SQL for ``round_half_even(200 * common / (len(a) + len(b)))``; with the shorter length as ``common``, the most it can be."""
    return f"CAST(rint(200.0 * ({common}) / (length({a}) + length({b}))) AS INT)"
