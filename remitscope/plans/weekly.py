"""One weekly comparison run, end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.operators.corridors import corridor_grid
from remitscope.operators.payments import preferred_payment
from remitscope.operators.quotes import distinct_quotes, price_quotes
from remitscope.plans.page_quotes import parse_once, quotes_from_parsed
from remitscope.plans.report import publish_report, published_report
from remitscope.plans.requests import plan_country_requests, plan_currency_requests
from remitscope.sources.sinks import write_partitioned
from remitscope.sources.tables import Tables


def latest_run(captures: DataFrame) -> str | None:
    """The most recent run id among the captures (a single scalar)."""
    row = captures.agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None


def weekly_comparison_run(spark: SparkSession, tables: Tables, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Plan requests, turn captured pages into quotes, price them, lay out and store the report.

    ``run_id`` names the run to process (the weekly schedule passes the run it
    just captured, see :func:`latest_run`); without it every run in the tables
    is processed at once, as a backfill.  Every step is keyed by run, so one run
    or all of them is the same plan over more rows.

    Scraped quotes come from the captured pages; the anchor's quotes from the
    stored snapshots of the same runs.  Writes ``requests_currency``,
    ``requests_country`` (and its rejects), ``payments``, ``quotes``, ``rejects``, ``priced`` and
    ``report`` under ``out_dir``; returns the stored report cells.
    """

    def scoped(df: DataFrame) -> DataFrame:
        return df if run_id is None else df.where(F.col("run_id") == F.lit(run_id))

    currency_plan = plan_currency_requests(
        scoped(tables.site_offers), tables.corridor_rows, tables.countries_ref,
        tables.currency_ref, tables.name_overrides,
    )
    write_partitioned(currency_plan, f"{out_dir}/requests_currency", ["run_id"])
    country_plan, unaddressed = plan_country_requests(tables.corridor_rows, tables.countries_ref, tables.iso_currency)
    country_plan.write.mode("overwrite").parquet(f"{out_dir}/requests_country")
    unaddressed.write.mode("overwrite").parquet(f"{out_dir}/requests_country_rejects")
    preferred_payment(scoped(tables.pay_methods)).write.mode("overwrite").parquet(f"{out_dir}/payments")

    known = F.col("company_name").isin(settings.LABELLED_PROVIDER, settings.ROUTED_PROVIDER)
    parsed = parse_once(spark, scoped(tables.page_captures).where(known), f"{out_dir}/parsed")
    quotes, rejects = quotes_from_parsed(parsed)
    write_partitioned(quotes, f"{out_dir}/quotes", ["run_id", "company_name"])
    write_partitioned(rejects, f"{out_dir}/rejects", ["run_id", "company_name"])
    scraped = spark.read.schema(quotes.schema).parquet(f"{out_dir}/quotes")

    columns = scraped.drop("row_no").columns
    anchors = distinct_quotes(
        scoped(tables.quote_snapshots).where(F.col("company_name") == F.lit(settings.ANCHOR)), columns
    ).select(*columns)
    raw = scraped.drop("row_no").unionByName(anchors)
    priced = price_quotes(raw)
    write_partitioned(priced, f"{out_dir}/priced", ["run_id", "company_name"])
    stored = spark.read.schema(priced.schema).parquet(f"{out_dir}/priced")

    publish_report(stored, corridor_grid(tables.corridor_rows, tables.countries_ref), f"{out_dir}/report")
    return published_report(spark, f"{out_dir}/report").cells
