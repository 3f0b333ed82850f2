"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``.
Jobs that store results write them under a fresh folder in the cluster's
shared checkpoint location (see :mod:`remitscope.storage`) and return what
was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.functions.amounts import parse_amount
from remitscope.operators import analytics, corridors, countries, offers, pages, payments, quotes, report, workbook_corridors
from remitscope.operators.pages import RAW_QUOTE_OUTPUT
from remitscope.plans import backfill, comparison, page_quotes, report_workbooks, requests, weekly, workbooks
from remitscope.plans import report as report_plan
from remitscope.sources import sinks, snapshots
from remitscope.sources.tables import Tables
from remitscope.sources.workbooks import parse_workbooks
from remitscope.storage import ensure_checkpoint_dir, fresh_dir, stored

RAW_COLUMNS = (
    "seq", "run_id", "country_send", "country_receive", "company_name", "ticket_size", "timestamp",
    "fx_rate_3", "service_fee",
)


def _t(spark, tables_dir) -> Tables:
    return Tables(spark, tables_dir)


def _quotes(t: Tables, *columns: str) -> DataFrame:
    """Distinct quotes, narrowed to ``columns`` (plus seq) when given."""
    return quotes.distinct_quotes(t.quote_snapshots, columns or None)


def _priced(t: Tables) -> DataFrame:
    return comparison.quote_comparison(t.quote_snapshots)


def _grid(t: Tables) -> DataFrame:
    return corridors.corridor_grid(t.corridor_rows, t.countries_ref)


def _configured(t: Tables) -> DataFrame:
    return countries.currency_by_numeric(t.corridor_rows, t.countries_ref, t.currency_ref, t.name_overrides)


def _orbit_parsed(t: Tables) -> DataFrame:
    return page_quotes.parsed_pages(t.page_captures.where(F.col("company_name") == settings.ROUTED_PROVIDER))


def _orbit_layout(t: Tables, layout: str) -> DataFrame:
    """Parsed pages of one layout of the routed provider; only those reach the parser."""
    caps = t.page_captures.where((F.col("company_name") == settings.ROUTED_PROVIDER) & F.col("html").isNotNull())
    return pages.parse_captures(pages.spread_pages(caps.where(pages.route_layout("final_url") == layout)))


# Quotes: filters, parsing and pricing ---------------------------------------------------


def filter_receiver(spark, tables_dir, receiver: str = "INR"):
    q = quotes.filter_receiver(
        _quotes(_t(spark, tables_dir), "run_id", "country_send", "country_receive", "company_name", "ticket_size"),
        receiver,
    )
    return q.select("seq", "run_id", "country_send", "company_name", "ticket_size")


def filter_sender_ticket(spark, tables_dir, sender: str = "USD", ticket: float = 1000.0):
    q = quotes.filter_sender_ticket(
        _quotes(_t(spark, tables_dir), "run_id", "country_send", "country_receive", "company_name", "ticket_size"),
        sender,
        ticket,
    )
    return q.select("seq", "run_id", "country_receive", "company_name", "ticket_size")


def drop_incomplete(spark, tables_dir):
    q = quotes.drop_incomplete(_quotes(_t(spark, tables_dir)))
    return q.select("seq", "run_id", "company_name", "fx_rate_3", "service_fee")


def relabel_provider(spark, tables_dir, source: str = settings.ROUTED_PROVIDER, target: str = "orbit_anchor"):
    return quotes.relabel_provider(_quotes(_t(spark, tables_dir)), source, target).select(*RAW_COLUMNS)


def parse_amounts(spark, tables_dir):
    return quotes.parse_amounts(_quotes(_t(spark, tables_dir))).select("seq", "ticket_size", "fx_rate_3", "service_fee")


def amount_received(spark, tables_dir):
    q = quotes.with_amount_received(quotes.parse_amounts(_quotes(_t(spark, tables_dir))))
    return q.select("seq", "ticket_size", "service_fee", "fx_rate_3", "amount_receive")


def anchor_lookup(spark, tables_dir, anchor: str = settings.ANCHOR):
    q = quotes.attach_anchor(quotes.parse_amounts(_quotes(_t(spark, tables_dir))), anchor)
    return q.select("seq", "anchor_seq", "anchor_rate")


def bps_spread(spark, tables_dir, anchor: str = settings.ANCHOR):
    q = quotes.with_spread(quotes.attach_anchor(quotes.parse_amounts(_quotes(_t(spark, tables_dir))), anchor), anchor)
    return q.select("seq", "bps", "bps_status")


def quote_comparison(spark, tables_dir):
    """Price every quote and store the priced table partitioned by run and provider."""
    priced = _priced(_t(spark, tables_dir))
    return comparison.store_priced(spark, priced, fresh_dir(spark, "quote_comparison"))


def sort_quotes(spark, tables_dir):
    return quotes.sort_quotes(_quotes(_t(spark, tables_dir), "country_receive", "country_send")).select("seq", "country_receive", "country_send", "rank")


def quotes_preview(spark, tables_dir):
    return quotes.quotes_preview(_quotes(_t(spark, tables_dir), "company_name"))


def append_run_trailer(spark, tables_dir):
    return quotes.append_run_trailer(_quotes(_t(spark, tables_dir)))


def ingest_quote_snapshots(spark, tables_dir):
    """Typed snapshot table (partitioned by run and provider) plus a quarantine of unreadable times."""
    typed, quarantine = snapshots.type_snapshots(_t(spark, tables_dir).quote_snapshots)
    out = fresh_dir(spark, "ingest_quote_snapshots")
    sinks.write_partitioned(quarantine, f"{out}/quarantine", ["run_id"])
    sinks.write_partitioned(typed, f"{out}/quotes", ["run_id", "company_name"])
    return spark.read.schema(typed.schema).parquet(f"{out}/quotes").select(*snapshots.TYPED_COLUMNS)


def upsert_run_quotes(spark, tables_dir):
    """Apply snapshot files as replace-by-(run, provider) batches; the latest file per partition wins."""
    t = _t(spark, tables_dir)
    snaps = t.quote_snapshots.drop("row_index")
    file_order = snaps.groupBy("source_file").agg(F.min("seq").alias("_file_seq"))
    parts = snaps.select("run_id", "company_name", "source_file").distinct().join(file_order, "source_file")
    latest = parts.groupBy("run_id", "company_name").agg(
        F.max_by("source_file", F.struct("_file_seq", "source_file")).alias("source_file")
    )
    # one row for each run and provider, so the snapshots need not be shuffled to meet it
    batch = snaps.join(F.broadcast(latest), ["run_id", "company_name", "source_file"], "left_semi")
    path = fresh_dir(spark, "upsert_run_quotes")
    sinks.replace_run_partitions(batch, path)
    cols = ["seq", "run_id", "company_name", "source_file", "country_send", "country_receive", "ticket_size",
            "timestamp", "fx_rate_3", "service_fee"]
    return spark.read.schema(batch.schema).parquet(path).select(*cols)


def sink_quotes_csv(spark, tables_dir):
    """Write one CSV snapshot per run and provider, then read the files back."""
    path = fresh_dir(spark, "sink_quotes_csv")
    sinks.write_quote_csv(_quotes(_t(spark, tables_dir)), path)
    back = sinks.read_quote_csv(spark, path)
    return back.select("seq", "run_id", "company_name", "country_send", "country_receive", "ticket_size",
                       "timestamp", "fx_rate_3", "service_fee")


# Countries and corridors -----------------------------------------------------------------


def scan_corridors(spark, tables_dir, sheet: str = "Corridor pair"):
    return corridors.scan_corridors(_t(spark, tables_dir).corridor_rows, sheet)


def scan_workbook_rows(spark, tables_dir):
    """Every sheet row of all stored workbooks that can be read."""
    rows = parse_workbooks(_t(spark, tables_dir).workbooks)
    return rows.where("problem is null").drop("problem")


def load_corridor_workbooks(spark, tables_dir):
    """Store the corridors of all workbooks as a typed table, and beside it what could not be read."""
    out = fresh_dir(spark, "load_corridor_workbooks")
    rows = stored(parse_workbooks(_t(spark, tables_dir).workbooks), "workbook_rows")
    loaded, rejects = workbook_corridors.workbook_corridors(rows)
    rejects.write.parquet(f"{out}/rejects")
    loaded.write.parquet(f"{out}/corridors")
    return spark.read.schema(loaded.schema).parquet(f"{out}/corridors")


def plan_requests_from_workbooks(spark, tables_dir):
    """Each run's requests for the provider addressed by country, from the workbooks kept for the run."""
    t = _t(spark, tables_dir)
    return workbooks.workbook_requests(stored(parse_workbooks(t.workbooks), "workbook_rows"), t.countries_ref)


def corridor_workbook_changes(spark, tables_dir):
    """Requests added to and dropped from each corridor workbook since its previous version."""
    return workbooks.workbook_changes(load_corridor_workbooks(spark, tables_dir), _t(spark, tables_dir).countries_ref)


def scan_country_dims(spark, tables_dir):
    return countries.country_name_index(_t(spark, tables_dir).countries_ref)


def currency_by_name(spark, tables_dir):
    t = _t(spark, tables_dir)
    return countries.currency_by_name(t.corridor_rows, t.countries_ref).select("row_no", "send_currency", "receive_currency")


def currency_by_numeric(spark, tables_dir):
    return _configured(_t(spark, tables_dir)).select("row_no", "send_currency", "receive_currency")


def fuzzy_country(spark, tables_dir):
    t = _t(spark, tables_dir)
    return countries.fuzzy_country(t.corridor_rows, t.countries_ref).select(
        "row_no", "send_iso2", "send_score", "receive_iso2", "receive_score"
    )


def currency_by_iso2(spark, tables_dir):
    t = _t(spark, tables_dir)
    resolved = countries.fuzzy_country(t.corridor_rows, t.countries_ref)
    return countries.currency_by_iso2(resolved, t.iso_currency).select("row_no", "send_currency", "receive_currency")


def exclude_senders(spark, tables_dir):
    t = _t(spark, tables_dir)
    return corridors.exclude_senders(countries.fuzzy_country(t.corridor_rows, t.countries_ref)).select("row_no", "send_iso2")


def unpivot_tickets(spark, tables_dir):
    return corridors.unpivot_tickets(_t(spark, tables_dir).corridor_rows).select(
        "row_no", "send_name", "receive_name", "ticket_type", "ticket_size"
    )


def filter_tickets(spark, tables_dir):
    slots = corridors.unpivot_tickets(_t(spark, tables_dir).corridor_rows, keep=("row_no",))
    return corridors.filter_tickets(slots).select("row_no", "slot", "ticket_size")


def request_urls(spark, tables_dir):
    t = _t(spark, tables_dir)
    slots = corridors.routed_request_slots(t.corridor_rows, t.countries_ref, t.iso_currency)
    return corridors.request_urls(slots).select("row_no", "slot", "url")


def sort_grid(spark, tables_dir):
    g = corridors.sort_grid(_grid(_t(spark, tables_dir)))
    return g.select(
        "row_no", "slot", F.col("country_receive").alias("receive_currency"),
        F.col("country_send").alias("send_currency"), "ticket_size", "rank",
    )


def distinct_receivers(spark, tables_dir):
    return corridors.distinct_receivers(_grid(_t(spark, tables_dir)))


def block_layout(spark, tables_dir):
    return corridors.block_layout(_grid(_t(spark, tables_dir))).select(
        "sheet", "row_no", "slot", "country_send", "ticket_size", "start_row", "start_col"
    )


def corridor_config_issues(spark, tables_dir):
    """Validate the corridor workbook and store the quarantine of failing rows."""
    t = _t(spark, tables_dir)
    issues = corridors.corridor_config_issues(t.corridor_rows, t.countries_ref)
    path = fresh_dir(spark, "corridor_config_issues")
    issues.write.mode("overwrite").parquet(path)
    return spark.read.schema(issues.schema).parquet(path)


def plan_country_requests(spark, tables_dir):
    """Requests that can be addressed; the other slots are stored as rejects with a reason."""
    t = _t(spark, tables_dir)
    planned, rejects = requests.plan_country_requests(t.corridor_rows, t.countries_ref, t.iso_currency)
    rejects.write.parquet(f"{fresh_dir(spark, 'plan_country_requests')}/rejects")
    return planned


# Offers and payments -------------------------------------------------------------------------


def filter_option_codes(spark, tables_dir):
    return offers.filter_option_codes(_t(spark, tables_dir).site_offers).select(
        "run_id", "company_name", "side", "country_send", "pos", "text"
    )


def distinct_options(spark, tables_dir):
    return offers.distinct_options(_t(spark, tables_dir).site_offers)


def offered_senders(spark, tables_dir):
    t = _t(spark, tables_dir)
    return offers.offered_senders(t.site_offers, _configured(t))


def offered_corridors(spark, tables_dir):
    t = _t(spark, tables_dir)
    return offers.offered_corridors(t.site_offers, _configured(t))


def corridor_offer_gaps(spark, tables_dir):
    """Configured corridors the sites do not offer, and offered pairs nobody configured, per run."""
    t = _t(spark, tables_dir)
    return offers.corridor_offer_gaps(t.site_offers, _configured(t))

def corridor_tickets(spark, tables_dir):
    t = _t(spark, tables_dir)
    configured = _configured(t)
    return offers.corridor_tickets(offers.offered_corridors(t.site_offers, configured), configured).select(
        "run_id", "country_send", "country_receive", "slot", "row_no", "ticket_size"
    )


def same_currency_cutoff(spark, tables_dir, mode: str = "stop"):
    return offers.same_currency_cutoff(_t(spark, tables_dir).site_offers, mode)


def plan_currency_requests(spark, tables_dir):
    t = _t(spark, tables_dir)
    return requests.plan_currency_requests(
        t.site_offers, t.corridor_rows, t.countries_ref, t.currency_ref, t.name_overrides
    )


def preferred_payment(spark, tables_dir):
    return payments.preferred_payment(_t(spark, tables_dir).pay_methods)


# Pages ---------------------------------------------------------------------------------------


def scan_captures(spark, tables_dir):
    return pages.scan_captures(_t(spark, tables_dir).page_captures)


def route_layout(spark, tables_dir):
    caps = _t(spark, tables_dir).page_captures.where(F.col("company_name") == settings.ROUTED_PROVIDER)
    return caps.select("seq", pages.route_layout("final_url").alias("layout"))


def extract_fields(
    spark, tables_dir, pattern: str = r"Transfer amount</span><span>([\d.,]+)\s[A-Z]{3}", group: int = 1
):
    return pages.extract_fields(_t(spark, tables_dir).page_captures, pattern, group)


def _containers(t: Tables) -> DataFrame:
    caps = t.page_captures.where(
        F.col("company_name").isin(settings.LABELLED_PROVIDER, settings.ROUTED_PROVIDER)
    )
    return pages.page_container_text(pages.parse_captures(caps))


def page_container_text(spark, tables_dir):
    return _containers(_t(spark, tables_dir))


def clean_page_text(spark, tables_dir):
    return pages.clean_page_text(_containers(_t(spark, tables_dir)))


def page_fields(spark, tables_dir):
    return pages.page_fields(_orbit_layout(_t(spark, tables_dir), "form"))


def _lumen_paired(t: Tables) -> DataFrame:
    lumen = t.page_captures.where(F.col("company_name") == settings.LABELLED_PROVIDER)
    parsed = pages.parse_captures(lumen).where("has_page")
    pairs, extras = pages.pair_labels(pages.page_tokens("labelled_text"))
    return parsed.select("seq", pairs.alias("pairs"), extras.alias("extras"))


def pair_labels(spark, tables_dir):
    return _lumen_paired(_t(spark, tables_dir))


def pivot_labels(spark, tables_dir):
    return pages.pivot_labels(_lumen_paired(_t(spark, tables_dir)))


def conform_quotes(spark, tables_dir):
    conformed = pages.conform_quotes(_lumen_paired(_t(spark, tables_dir)))
    return conformed.select("seq", "country_send", "country_receive", "fx_rate_3", "service_fee", "missing")


def parse_summary_quotes(spark, tables_dir):
    summary = _orbit_layout(_t(spark, tables_dir), "summary")
    q = pages.parse_summary_quotes(pages.summary_text("summary_text"))
    return summary.select("seq", q.alias("q")).select("seq", "q.*")


def parse_form_quotes(spark, tables_dir):
    fields = pages.page_fields(_orbit_layout(_t(spark, tables_dir), "form"))
    return fields.select("seq", pages.parse_form_quotes().alias("q")).select("seq", "q.*")


def format_timestamps(spark, tables_dir):
    return pages.format_timestamps(_t(spark, tables_dir).page_captures)


def stamp_metadata(spark, tables_dir):
    """Provider, ticket and time attached to the values of every parsed page of both providers."""
    known = F.col("company_name").isin(settings.LABELLED_PROVIDER, settings.ROUTED_PROVIDER)
    return pages.stamp_metadata(page_quotes.parsed_pages(_t(spark, tables_dir).page_captures.where(known)))


def _store_raw_quotes(spark, out, quotes_df, rejects_df):
    """Store the rejects table and one CSV snapshot per run and provider; return the quotes.

    Both read the stored parse, so returning the quotes recomputes only Spark
    expressions over it, never the page parser.
    """
    sinks.write_partitioned(rejects_df, f"{out}/rejects", ["run_id", "company_name"])
    sinks.write_quote_csv(quotes_df.select(*RAW_COLUMNS), f"{out}/snapshots")
    return quotes_df


def _provider_pages(spark, tables_dir, provider, job):
    out = fresh_dir(spark, job)
    caps = _t(spark, tables_dir).page_captures.where(F.col("company_name") == provider)
    return out, page_quotes.parse_once(spark, caps, f"{out}/parsed")


def labelled_page_quotes(spark, tables_dir):
    """Label/value pages to raw quotes; rejects and per-run snapshots are stored alongside."""
    out, parsed = _provider_pages(spark, tables_dir, settings.LABELLED_PROVIDER, "labelled_page_quotes")
    q, r = page_quotes.labelled_from_parsed(parsed)
    return _store_raw_quotes(spark, out, q, r)


def routed_page_quotes(spark, tables_dir):
    """Summary and form pages to raw quotes; rejects and per-run snapshots are stored alongside."""
    out, parsed = _provider_pages(spark, tables_dir, settings.ROUTED_PROVIDER, "routed_page_quotes")
    q, r = page_quotes.routed_from_parsed(parsed)
    return _store_raw_quotes(spark, out, q, r)


def union_quotes(spark, tables_dir):
    q, _ = page_quotes.page_quotes(_t(spark, tables_dir).page_captures)
    return q


def backfill_from_pages(spark, tables_dir):
    """Rebuild and store the priced history of every run from its stored pages alone."""
    out = fresh_dir(spark, "backfill_from_pages")
    return backfill.priced_from_pages(spark, _t(spark, tables_dir).page_captures, out)


def drop_failed_corridors(spark, tables_dir):
    staged = pages.with_corridor_failure(_orbit_parsed(_t(spark, tables_dir)))
    return pages.drop_failed_corridors(staged).select("seq", "run_id", "row_no")


def _orbit_codes(t: Tables) -> DataFrame:
    return countries.fuzzy_country(t.corridor_rows, t.countries_ref).select("row_no", "send_iso2", "receive_iso2")


def evidence_paths(spark, tables_dir):
    t = _t(spark, tables_dir)
    return pages.evidence_paths(t.page_captures.drop("html"), _orbit_codes(t))


def evidence_bundle(spark, tables_dir, target_file_bytes: int = 128 << 20):
    """Pack all screenshots into a few large Parquet files, each tied to its request."""
    path = fresh_dir(spark, "evidence_bundle")
    sinks.write_packed(analytics.evidence_parts(_t(spark, tables_dir).evidence_files), path, "path", "bytes", target_file_bytes)
    return spark.read.parquet(path).select("path", "run_id", "company_name", "send_code", "receive_code", "ticket", "bytes", "empty")


def evidence_coverage(spark, tables_dir):
    t = _t(spark, tables_dir)
    ok = t.page_captures.where(F.col("html").isNotNull()).drop("html")
    return analytics.evidence_coverage(pages.evidence_paths(ok, _orbit_codes(t)), t.evidence_files)


def capture_failure_summary(spark, tables_dir):
    return analytics.capture_failure_summary(_t(spark, tables_dir).page_captures)


# Report ----------------------------------------------------------------------------------------


def grid_quotes(spark, tables_dir):
    t = _t(spark, tables_dir)
    return report.grid_quotes(report.parsed_ticket_quotes(t.quote_snapshots), _grid(t))


def comparison_block(spark, tables_dir):
    return report.comparison_block(_priced(_t(spark, tables_dir)))


def report_cells(spark, tables_dir):
    t = _t(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    return report.report_cells(_priced(t), _grid(t))


def column_widths(spark, tables_dir):
    t = _t(spark, tables_dir)
    return report.column_widths(report.report_cells(_priced(t), _grid(t), stacked=True))


def corridor_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return report.report_cells(_priced(t), _grid(t))


def sink_report(spark, tables_dir):
    """Publish the report of every run, a row for each cell, and return its cells as readers find them."""
    t, path = _t(spark, tables_dir), fresh_dir(spark, "sink_report")
    report_plan.publish_report(_priced(t), _grid(t), path, by_cell=True)
    return report_plan.published_report(spark, path, by_cell=True).cells


def export_report_workbooks(spark, tables_dir):
    """Write the report as one spreadsheet workbook per run, and return the quotes that these show."""
    t, folder = _t(spark, tables_dir), fresh_dir(spark, "export_report_workbooks")
    report_workbooks.export_workbooks(stored(_priced(t), "export_report_workbooks"), _grid(t), folder)
    return report_workbooks.exported_quotes(spark, folder)


def weekly_comparison_run(spark, tables_dir, run_id: str | None = None):
    """The weekly pipeline for one run, or for every run in the tables when ``run_id`` is None."""
    return weekly.weekly_comparison_run(spark, _t(spark, tables_dir), fresh_dir(spark, "weekly_comparison_run"), run_id)


# Analytics -------------------------------------------------------------------------------------


def best_provider_per_corridor(spark, tables_dir):
    return analytics.best_provider_per_corridor(_priced(_t(spark, tables_dir)))


def spread_change_by_run(spark, tables_dir):
    return analytics.spread_change_by_run(_priced(_t(spark, tables_dir)))


def anchor_rate_drift(spark, tables_dir):
    """The anchor provider's rate per corridor and ticket from run to run."""
    return analytics.anchor_rate_drift(_t(spark, tables_dir).quote_snapshots)

def fee_change_by_run(spark, tables_dir):
    """Each provider's fee per corridor and ticket from run to run."""
    return analytics.fee_change_by_run(_priced(_t(spark, tables_dir)))

def quote_quality_flags(spark, tables_dir):
    t = _t(spark, tables_dir)
    return analytics.quote_quality_flags(_priced(t), _grid(t))


def provider_coverage(spark, tables_dir):
    return analytics.provider_coverage(
        _quotes(_t(spark, tables_dir), "run_id", "company_name", "country_send", "country_receive", "ticket_size", "fx_rate_3")
    )


def weekly_spread_summary(spark, tables_dir):
    return analytics.weekly_spread_summary(_priced(_t(spark, tables_dir)))


def latest_quote_per_corridor(spark, tables_dir):
    return analytics.latest_quote_per_corridor(_priced(_t(spark, tables_dir)))


def approx_spread_quantiles(spark, tables_dir):
    return analytics.approx_spread_quantiles(_priced(_t(spark, tables_dir)))


def approx_keys_per_run(spark, tables_dir):
    return analytics.approx_keys_per_run(
        _quotes(_t(spark, tables_dir), "run_id", "company_name", "country_send", "country_receive", "ticket_size")
    )


# Streams -------------------------------------------------------------------------------


def incremental_capture_ingest(spark, tables_dir):
    """Stream the stored pages into a run-partitioned quote table and return it when caught up."""
    from remitscope.streaming import captures as capture_stream
    from remitscope.sources.tables import table_path

    state = fresh_dir(spark, "incremental_capture_ingest")
    capture_stream.ingest_captures(spark, table_path(tables_dir, "page_captures"), state)
    return capture_stream.current_quotes(spark, state)


def incremental_report_refresh(spark, tables_dir):
    """Stream the quote snapshots, keep the priced table and the report current, return the report."""
    from remitscope.streaming import report as report_stream
    from remitscope.sources.tables import table_path

    t = _t(spark, tables_dir)
    state = fresh_dir(spark, "incremental_report_refresh")
    report_stream.report_stream(
        spark, table_path(tables_dir, "quote_snapshots"), state, t.corridor_rows, t.countries_ref
    )
    return report_stream.current_report(spark, state)

def incremental_quote_comparison(spark, tables_dir):
    """Stream the quote snapshots into the run-partitioned priced table and return it when caught up."""
    from remitscope.streaming import pricing
    from remitscope.sources.tables import table_path

    state = fresh_dir(spark, "incremental_quote_comparison")
    pricing.price_stream(spark, table_path(tables_dir, "quote_snapshots"), state)
    return pricing.current_priced(spark, state)


def default_sender_requests(spark, tables_dir):
    """Default requests for offered senders whose receiver list was never read."""
    t = _t(spark, tables_dir)
    return offers.default_sender_requests(t.site_offers, _configured(t))


def quote_outages(spark, tables_dir):
    """Stretches of runs without a usable rate, per provider, corridor and ticket."""
    q = _t(spark, tables_dir).quote_snapshots.select(
        "run_id", "company_name", "country_send", "country_receive",
        parse_amount("ticket_size").alias("ticket_size"), parse_amount("fx_rate_3").alias("fx_rate_3"),
    )
    return analytics.quote_outages(q)


def outlying_rates(spark, tables_dir):
    """Quotes whose rate is out of line with all rates of their currencies that week, as misread pages give."""
    q = _quotes(_t(spark, tables_dir), "run_id", "company_name", "country_send", "country_receive", "fx_rate_3")
    return analytics.outlying_rates(q.withColumn("fx_rate_3", parse_amount("fx_rate_3")))


def audit_quotes_against_pages(spark, tables_dir):
    """Published quotes of the scraped providers against the stored pages they should come from."""
    t = _t(spark, tables_dir)
    scraped = F.col("company_name").isin(settings.LABELLED_PROVIDER, settings.ROUTED_PROVIDER)
    read, _ = page_quotes.page_quotes(t.page_captures)
    return analytics.audit_quotes(quotes.parse_amounts(_quotes(t).where(scraped)), quotes.parse_amounts(read))


def unanswered_requests(spark, tables_dir):
    """Requests of each run that ended without a quote: the list to capture again."""
    captures = _t(spark, tables_dir).page_captures
    answered, _ = page_quotes.page_quotes(captures)
    return pages.unanswered_requests(captures, answered)
