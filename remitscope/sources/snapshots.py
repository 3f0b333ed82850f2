"""Typed ingest of scraped quote snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.functions.timestamps import parse_local_timestamp
from remitscope.storage import stored

TYPED_COLUMNS = (
    "seq", "run_id", "source_file", "country_send", "country_receive", "company_name",
    "ticket_size", "timestamp", "fx_rate_3", "service_fee",
)


def type_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine): one row per seq with the timestamp read in either snapshot format.

    Exact repeats (a file loaded twice) appear once.  Rows whose timestamp fits
    neither format go to the quarantine with reason 'bad_timestamp'; all other
    values stay text, sentinels included.
    """
    # Repeats are whole-row copies.  Both results read the stored rows, so copies are removed once.
    distinct = snapshots.select(*TYPED_COLUMNS).distinct().withColumn("_ts", parse_local_timestamp("timestamp"))
    distinct = stored(distinct, "snapshot_rows")
    typed = distinct.where(F.col("_ts").isNotNull()).withColumn("timestamp", F.col("_ts")).select(*TYPED_COLUMNS)
    quarantine = distinct.where(F.col("_ts").isNull()).drop("_ts").withColumn(
        "reason", F.lit("bad_timestamp")
    )
    return typed, quarantine
