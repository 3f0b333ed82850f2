"""Number parsing, rounding and number-to-text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitscope.settings import NUMBER_PATTERN


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_amount(col) -> Column:
    """First run of digits and commas (with an optional fraction), commas removed, as double.

    No match, a match of commas only, or null gives null.  Signs, exponents and
    decimal commas are not understood: '-3.5' is 3.5 and '1,99' is 199.
    """
    matched = F.regexp_extract(_c(col), NUMBER_PATTERN, 0)
    return F.regexp_replace(matched, F.lit(","), F.lit("")).try_cast("double")


def round_half_even(col, scale: int = 4) -> Column:
    """Round a double half to even at ``scale`` decimals by scaling, as numpy does.

    ``rint(x * 10^s) / 10^s`` equals ``numpy.round(x, s)`` bit for bit; adding
    0.0 turns a negative zero into zero.
    """
    factor = float(10**scale)
    return F.rint(_c(col) * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def amount_received(ticket, fee, rate) -> Column:
    """What the recipient gets: ``(ticket - fee) * rate`` at four decimals; negatives kept."""
    return round_half_even((_c(ticket) - _c(fee)) * _c(rate), 4)


def spread_bps(anchor_rate, own_rate) -> Column:
    """Basis points by which the anchor's rate beats ``own_rate``, half to even."""
    ratio = F.try_divide(_c(anchor_rate), _c(own_rate))
    return F.rint(F.lit(10000.0) * (ratio - F.lit(1.0))).try_cast("bigint")


def plain_number_text(col, scale: int = 4) -> Column:
    """A number as plain text at ``scale`` decimals, trailing zeros and point removed.

    ``1000.0`` becomes '1000' and ``0.5`` becomes '0.5'; no exponent is ever used.
    """
    text = _c(col).try_cast(f"decimal(38,{scale})").cast("string")
    return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))


def integer_part(col) -> Column:
    """Integer part of a double (toward zero), null when out of range."""
    return _c(col).try_cast("bigint")
