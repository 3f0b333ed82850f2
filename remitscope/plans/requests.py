"""Request plans: which corridor and ticket pages to capture for each provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.functions.amounts import integer_part, plain_number_text
from remitscope.operators.corridors import request_urls, routed_request_slots
from remitscope.operators.countries import currency_by_numeric
from remitscope.operators.offers import corridor_tickets, offered_corridors, same_currency_cutoff
from remitscope.storage import stored


def screenshot_path(provider, send, receive, ticket, run_id=None):
    """'[runs/<run>/]screenshots/<provider>/<send>_<receive>_<ticket>.png'; null if a part is null."""
    tail = [F.lit("screenshots/"), provider, F.lit("/"), send, F.lit("_"), receive, F.lit("_"),
            integer_part(ticket).cast("string"), F.lit(".png")]
    head = [] if run_id is None else [F.lit("runs/"), run_id, F.lit("/")]
    return F.concat(*head, *tail)


def plan_currency_requests(
    offers: DataFrame,
    corridor_rows: DataFrame,
    countries: DataFrame,
    currencies: DataFrame,
    overrides: DataFrame,
    mode: str = "stop",
) -> DataFrame:
    """Per run, the (pair, ticket) requests of the provider addressed by currency.

    Offered receivers are cut at the sender's own currency, kept only when the
    pair is configured and its sender offered, and given the tickets of the
    pair's first configured row (or the default ticket).  Blank tickets are not
    requested; a configured zero is.
    """
    configured = currency_by_numeric(corridor_rows, countries, currencies, overrides)
    pairs = same_currency_cutoff(offers, mode).join(
        offered_corridors(offers, configured),
        ["run_id", "company_name", "country_send", "country_receive"],
        "left_semi",
    )
    tickets = corridor_tickets(pairs, configured)
    t = F.col("ticket_size")
    planned = pairs.join(tickets, ["run_id", "country_send", "country_receive"]).where(t.isNotNull() & ~F.isnan(t))
    return planned.select(
        "run_id", "company_name", "country_send", "country_receive", "slot", "row_no", "ticket_size",
        plain_number_text("ticket_size").alias("ticket_text"),
        screenshot_path(F.col("company_name"), F.col("country_send"), F.col("country_receive"), t, F.col("run_id")).alias(
            "evidence_path"
        ),
    )


def plan_country_requests(
    corridor_rows: DataFrame, countries: DataFrame, iso_currency: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(requests, rejects) of the provider addressed by country, one per corridor row and ticket slot.

    Names are fuzzy-resolved to country codes, excluded senders skipped, the
    receiving currency looked up in the code workbook, blank and zero tickets
    dropped; each request has its address and screenshot path.  Slots that cannot
    be addressed are rejects, with the missing part as ``reason``.
    """
    # both results read the stored slots, so names are matched once
    slots = stored(request_urls(routed_request_slots(corridor_rows, countries, iso_currency)), "request_slots")
    requests = slots.where("url is not null").select(
        "row_no", "slot", "send_iso2", "receive_iso2", "receive_currency", "ticket_size", "url",
        screenshot_path(
            F.lit(settings.ROUTED_PROVIDER), F.col("send_iso2"), F.col("receive_iso2"), F.col("ticket_size")
        ).alias("evidence_path"),
    )
    reason = F.when(F.col("receive_iso2").isNull(), "unresolved receiver").otherwise("no single receiving currency")
    rejects = slots.where("url is null").select("row_no", "slot", "send_iso2", "receive_iso2", "ticket_size", reason.alias("reason"))
    return requests, rejects
