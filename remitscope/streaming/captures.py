"""Stored pages read as a stream, kept current as one raw quote table plus rejects.

Pages are read once, as they arrive; only the few values that each gives are landed.  Each
run touched by a batch is then rebuilt from all its landed captures, so a
failed capture that arrives after its corridor's good pages still removes that
corridor's quotes, and the lumen run time is the earliest capture seen so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitscope import schemas, settings
from remitscope.operators.pages import (
    RAW_QUOTE_OUTPUT,
    labelled_outcomes,
    parse_captures,
    read_labelled,
    read_routed,
    routed_outcomes,
    run_first_capture,
    spread_pages,
    stamp_labelled,
)
from remitscope.storage import stored
from remitscope.streaming.runs import RunRecompute, run_stream, stream_table

OUTCOMES = "outcomes"
OUTCOME_COLUMNS = (*RAW_QUOTE_OUTPUT, "reason", "detail")
OUTCOME_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in ("seq", "row_no") else T.StringType()) for c in OUTCOME_COLUMNS]
)


def read_pages(captures: DataFrame) -> DataFrame:
    """One row per capture of a known provider, with the values it gives by itself."""

    def read(provider: str, values: Callable[[DataFrame], DataFrame]) -> DataFrame:
        own = captures.where(F.col("company_name") == F.lit(provider))
        return values(parse_captures(spread_pages(own))).withColumn("company_name", F.lit(provider))

    labelled = read(settings.LABELLED_PROVIDER, read_labelled).drop("extras")
    return labelled.unionByName(read(settings.ROUTED_PROVIDER, read_routed), allowMissingColumns=True)


def capture_outcomes(read: DataFrame) -> DataFrame:
    """One row per row of :func:`read_pages`: the capture's raw quote, or why it gave none.

    Quote rows have a null ``reason``.  Repeated deliveries of a capture count once.
    """
    once = stored(read.dropDuplicates(["seq"]), "captures")
    lumen = once.where(F.col("company_name") == settings.LABELLED_PROVIDER)
    orbit = once.where(F.col("company_name") == settings.ROUTED_PROVIDER)
    lq, lr = labelled_outcomes(stamp_labelled(lumen.withColumn("extras", F.lit(None)), run_first_capture(lumen)))
    rq, rr = routed_outcomes(orbit)
    no_reason = {"reason": F.lit(None).cast("string"), "detail": F.lit(None).cast("string")}
    quotes = (
        lq.withColumn("row_no", F.lit(None).cast("bigint")).withColumns(no_reason).select(*OUTCOME_COLUMNS)
        .unionByName(rq.withColumns(no_reason).select(*OUTCOME_COLUMNS))
    )
    rejects = lr.unionByName(rr).select(
        "seq", "run_id", "company_name", "reason", "detail"
    )
    return quotes.unionByName(rejects, allowMissingColumns=True).select(*OUTCOME_COLUMNS)


def capture_ingest_handler(state_dir: str) -> RunRecompute:
    return RunRecompute(
        state_dir=state_dir,
        prepare=read_pages,
        recompute=lambda landed: {OUTCOMES: capture_outcomes(landed)},
        partition_by={OUTCOMES: ["run_id"]},
    )


def ingest_captures(spark: SparkSession, source_path: str, state_dir: str, files_per_batch: int | None = None) -> None:
    """Bring the quote table under ``state_dir`` up to date with every capture now in ``source_path``.

    Progress lives in ``state_dir/checkpoint``; call again after new files land.
    """
    source = stream_table(spark, source_path, schemas.PAGE_CAPTURES, files_per_batch)
    run_stream(source, capture_ingest_handler(state_dir), f"{state_dir}/checkpoint")


def _outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{state_dir}/{OUTCOMES}")


def current_quotes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The raw quote table as the stream has left it."""
    return _outcomes(spark, state_dir).where(F.col("reason").isNull()).select(*RAW_QUOTE_OUTPUT)


def current_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Captures that gave no quote, with the reason."""
    return _outcomes(spark, state_dir).where(F.col("reason").isNotNull()).select(
        "seq", "run_id", "company_name", "reason", "detail"
    )
