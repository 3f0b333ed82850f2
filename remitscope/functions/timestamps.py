"""Zone-free timestamp parsing and formatting.

Snapshots carry local time without a zone in two layouts.  Parsing builds a
``timestamp_ntz`` from the matched fields, so the result never depends on the
session time zone (no daylight-saving gaps).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"  # yyyy-MM-dd HH:mm:ss
_US = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"  # M/d/yyyy H:mm, month first


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_local_timestamp(col) -> Column:
    """'yyyy-MM-dd HH:mm:ss', else 'M/d/yyyy H:mm' (unpadded fields allowed), else null."""
    t = _c(col)
    iso = [F.substring(t, start, length).try_cast("int") for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    month, day, year, hour, minute = (F.get(F.split(t, "[/ :]"), i).try_cast("int") for i in range(5))
    return F.when(t.rlike(_ISO), F.try_make_timestamp_ntz(*iso)).when(
        t.rlike(_US), F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    )


def format_local_timestamp(col) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a zone-free timestamp; fractions are dropped, not rounded."""
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 1, 19)


def run_date(run_id) -> Column:
    """The run's date: the first ten characters of its id."""
    return F.try_to_date(F.substring(_c(run_id), 1, 10), "yyyy-MM-dd")
