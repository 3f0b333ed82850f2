"""The flagship job: price every scraped quote against the anchor provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope import settings
from remitscope.operators.quotes import PRICED_COLUMNS, price_quotes
from remitscope.sources.sinks import write_partitioned


def quote_comparison(snapshots: DataFrame, anchor: str = settings.ANCHOR) -> DataFrame:
    """Priced quotes: parsed numbers, amount received and basis-point spread with its status."""
    return price_quotes(snapshots, anchor)


def store_priced(spark: SparkSession, priced: DataFrame, path: str) -> DataFrame:
    """Write priced quotes partitioned by run and provider; return the stored table."""
    write_partitioned(priced, path, ["run_id", "company_name"])
    return spark.read.schema(priced.schema).parquet(path).select(*PRICED_COLUMNS)
