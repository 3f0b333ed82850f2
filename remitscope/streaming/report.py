"""The side-by-side report kept current from quote snapshots read as a stream.

Each micro-batch re-prices the runs it touches (as :mod:`remitscope.streaming.pricing`
does); then the report of those runs is laid out again from the stored priced
rows and published (see :mod:`remitscope.plans.report`).  The layout of a run
depends only on that run's quotes and the corridor grid, so untouched runs keep
their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope import schemas, settings
from remitscope.operators.corridors import corridor_grid
from remitscope.plans.report import publish_report, published_report
from remitscope.streaming.pricing import PRICED, PRICED_SCHEMA, pricing_handler
from remitscope.streaming.runs import RunRecompute, of_runs, run_stream, stream_table

REPORT = "report"


def report_handler(
    state_dir: str, corridor_rows: DataFrame, countries: DataFrame, anchor: str = settings.ANCHOR
) -> RunRecompute:
    """Re-price the touched runs, then publish their report from the stored priced rows."""
    handler = pricing_handler(state_dir, anchor)
    grid = corridor_grid(corridor_rows, countries)

    def publish(spark: SparkSession, runs: DataFrame) -> None:
        priced = spark.read.schema(PRICED_SCHEMA).parquet(handler.output_path(PRICED))
        publish_report(of_runs(priced, runs), grid, handler.output_path(REPORT))

    handler.afterwards = publish
    return handler


def report_stream(
    spark: SparkSession, source_path: str, state_dir: str, corridor_rows: DataFrame, countries: DataFrame,
    files_per_batch: int | None = None, anchor: str = settings.ANCHOR,
) -> None:
    """Bring the priced table and the report under ``state_dir`` up to date with ``source_path``."""
    source = stream_table(spark, source_path, schemas.QUOTE_SNAPSHOTS, files_per_batch)
    run_stream(source, report_handler(state_dir, corridor_rows, countries, anchor), f"{state_dir}/checkpoint")


def current_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report cells as the stream has left them."""
    return published_report(spark, f"{state_dir}/{REPORT}").cells
