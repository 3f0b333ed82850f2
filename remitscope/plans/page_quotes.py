"""Captured pages to raw quotes, per provider layout.

Pages are parsed by :func:`parse_once` into a stored table of parts, so the
quote, reject and snapshot branches that follow never run the parser again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.storage import ensure_checkpoint_dir
from remitscope.operators.pages import (
    RAW_QUOTE_OUTPUT,
    labelled_quotes,
    parse_captures,
    routed_quotes,
    run_first_capture,
    spread_pages,
)


def parse_once(spark: SparkSession, captures: DataFrame, path: str) -> DataFrame:
    """Parse every page once, store capture metadata with the parts (no page text), read it back."""
    parsed = parse_captures(spread_pages(captures))
    parsed.write.mode("overwrite").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def parsed_pages(captures: DataFrame) -> DataFrame:
    """Parse every page once and cut the lineage there.

    The parts go to a reliable checkpoint in the shared checkpoint folder, so
    the branches that follow (quotes, rejects, and the per-run and per-corridor
    flags joined back) read stored parts instead of running the parser again,
    and a lost executor costs a re-read, not a re-parse.
    """
    ensure_checkpoint_dir(captures.sparkSession)
    return parse_captures(spread_pages(captures)).checkpoint()


def labelled_from_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of the label/value provider from parsed captures."""
    lumen = parsed.where(F.col("company_name") == settings.LABELLED_PROVIDER)
    return labelled_quotes(lumen, run_first_capture(lumen))


def routed_from_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of the routed provider from parsed captures."""
    return routed_quotes(parsed.where(F.col("company_name") == settings.ROUTED_PROVIDER))


def quotes_from_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of both providers; label/value rows have no corridor row number."""
    lq, lr = labelled_from_parsed(parsed)
    rq, rr = routed_from_parsed(parsed)
    quotes = lq.withColumn("row_no", F.lit(None).cast("bigint")).select(*RAW_QUOTE_OUTPUT).unionByName(
        rq.select(*RAW_QUOTE_OUTPUT)
    )
    return quotes, lr.unionByName(rr)


def labelled_page_quotes(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of the label/value provider's stored pages."""
    return labelled_from_parsed(parsed_pages(captures.where(F.col("company_name") == settings.LABELLED_PROVIDER)))


def routed_page_quotes(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of the routed provider's stored pages."""
    return routed_from_parsed(parsed_pages(captures.where(F.col("company_name") == settings.ROUTED_PROVIDER)))


def page_quotes(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of both providers' stored pages."""
    known = F.col("company_name").isin(settings.LABELLED_PROVIDER, settings.ROUTED_PROVIDER)
    return quotes_from_parsed(parsed_pages(captures.where(known)))
