"""Raw quote snapshots read as a stream, kept current as the priced quote table.

The quote key includes the run, so pricing a run needs only that run's rows.
Each batch is landed raw and every run it touches is re-priced from all its
landed rows: a quote priced before its key's first anchor quote arrived is
re-priced against it, an earlier anchor arriving late replaces a later one,
and repeated loads of a file collapse to one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from remitscope import schemas, settings
from remitscope.operators.quotes import PRICED_COLUMNS, price_quotes
from remitscope.streaming.runs import RunRecompute, run_stream, stream_table

PRICED = "priced"
_TYPES = {
    "seq": T.LongType(), "ticket_size": T.DoubleType(), "timestamp": T.TimestampNTZType(),
    "fx_rate_3": T.DoubleType(), "service_fee": T.DoubleType(), "amount_receive": T.DoubleType(),
    "bps": T.LongType(),
}
PRICED_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in PRICED_COLUMNS])


def pricing_handler(state_dir: str, anchor: str = settings.ANCHOR) -> RunRecompute:
    return RunRecompute(
        state_dir=state_dir,
        prepare=lambda batch: batch,
        recompute=lambda landed: {PRICED: price_quotes(landed, anchor)},
        partition_by={PRICED: ["run_id", "company_name"]},
    )


def price_stream(
    spark: SparkSession, source_path: str, state_dir: str, files_per_batch: int | None = None,
    anchor: str = settings.ANCHOR,
) -> None:
    """Bring the priced table under ``state_dir`` up to date with every snapshot in ``source_path``."""
    source = stream_table(spark, source_path, schemas.QUOTE_SNAPSHOTS, files_per_batch)
    run_stream(source, pricing_handler(state_dir, anchor), f"{state_dir}/checkpoint")


def current_priced(spark: SparkSession, state_dir: str) -> DataFrame:
    """The priced table as the stream has left it, with the batch job's columns."""
    return spark.read.schema(PRICED_SCHEMA).parquet(f"{state_dir}/{PRICED}").select(*PRICED_COLUMNS)
