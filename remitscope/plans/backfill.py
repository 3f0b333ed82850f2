"""The priced history rebuilt from stored pages, for runs whose snapshots are lost or in doubt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.operators.quotes import price_quotes, relabel_provider
from remitscope.plans.comparison import store_priced
from remitscope.plans.page_quotes import parse_once, quotes_from_parsed
from remitscope.storage import stored


def priced_from_pages(spark: SparkSession, captures: DataFrame, out_dir: str) -> DataFrame:
    """Price the quotes on all stored pages and store them by run and provider under ``out_dir``.

    The anchor provider has no stored pages, so the routed provider's quotes are
    copied under its name and stand in for it.
    """
    known = F.col("company_name").isin(settings.LABELLED_PROVIDER, settings.ROUTED_PROVIDER)
    quotes, _ = quotes_from_parsed(parse_once(spark, captures.where(known), f"{out_dir}/parsed"))
    # written once: pricing reads the quotes for themselves, as stand-ins and as anchors
    quotes = stored(quotes.drop("row_no"), "page_quotes")
    anchor = relabel_provider(quotes, settings.ROUTED_PROVIDER, settings.ANCHOR)
    return store_priced(spark, price_quotes(quotes.unionByName(anchor)), f"{out_dir}/priced")
