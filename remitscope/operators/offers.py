"""Currencies a site offers in its dropdowns, and the requests they allow.

Dropdown lists are bounded by the number of currencies, so collecting one list
per run and sender is bounded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.operators.sizing import broadcast_if_small, with_table_array

LIST_KEY = ("run_id", "company_name", "side", "country_send")


def filter_option_codes(offers: DataFrame) -> DataFrame:
    """Option texts that can be currency codes: 1 to 3 characters, no trimming; repeats kept."""
    return offers.where(F.length("text").between(1, 3))


def distinct_options(offers: DataFrame) -> DataFrame:
    """Per dropdown list (run, provider, side, chosen sender), its sorted distinct codes."""
    return (
        filter_option_codes(offers)
        .groupBy(*LIST_KEY)
        .agg(F.array_sort(F.collect_set("text")).alias("codes"))
    )


def offered_senders(offers: DataFrame, configured: DataFrame) -> DataFrame:
    """Per run and provider, offered sending codes that some configured corridor sends from.

    ``configured`` is the resolved corridor table with ``send_currency``.
    """
    senders = configured.select(F.col("send_currency").alias("country_send")).where(
        F.col("country_send").isNotNull()
    ).distinct()
    sent = filter_option_codes(offers.where(F.col("side") == F.lit("send"))).select(
        "run_id", "company_name", F.col("text").alias("country_send")
    )
    return sent.join(broadcast_if_small(senders), "country_send", "left_semi").distinct().select(
        "run_id", "company_name", "country_send"
    )


def offered_receivers(offers: DataFrame) -> DataFrame:
    """Distinct (run, provider, sender, receiver) pairs offered in receive lists."""
    return (
        filter_option_codes(offers.where(F.col("side") == F.lit("receive")))
        .select("run_id", "company_name", "country_send", F.col("text").alias("country_receive"))
        .distinct()
    )


def offered_corridors(offers: DataFrame, configured: DataFrame) -> DataFrame:
    """Offered pairs equal to a configured pair whose sender is offered in that run."""
    pairs = configured.where(
        F.col("send_currency").isNotNull() & F.col("receive_currency").isNotNull()
    ).select(F.col("send_currency").alias("country_send"), F.col("receive_currency").alias("country_receive")).distinct()
    offered = offered_receivers(offers).join(broadcast_if_small(pairs), ["country_send", "country_receive"], "left_semi")
    return offered.join(
        offered_senders(offers, configured), ["run_id", "company_name", "country_send"], "left_semi"
    ).select("run_id", "company_name", "country_send", "country_receive")


def corridor_offer_gaps(offers: DataFrame, configured: DataFrame) -> DataFrame:
    """Per run and provider, where the offered pairs and the configured corridors disagree.

    ``gap`` is 'not_configured' for an offered pair (a receive option of a sender
    that is itself offered, codes of one to three characters) that no
    configured corridor has, and 'not_offered' for a configured pair (both ends
    resolved) missing from a run and provider whose dropdowns were read.  It
    keeps the corridor workbook in step with what the sites offer.

    The configured pairs are the workbook's: broadcast after a size check, and
    attached to each (run, provider) row to list what each run should offer.
    """
    pairs = (
        configured.where(F.col("send_currency").isNotNull() & F.col("receive_currency").isNotNull())
        .select(F.col("send_currency").alias("country_send"), F.col("receive_currency").alias("country_receive"))
        .distinct()
    )
    senders = filter_option_codes(offers.where(F.col("side") == F.lit("send"))).select(
        "run_id", "company_name", F.col("text").alias("country_send")
    ).distinct()
    key = ["run_id", "company_name", "country_send", "country_receive"]
    offered = offered_receivers(offers).join(senders, ["run_id", "company_name", "country_send"], "left_semi")
    not_configured = offered.join(
        broadcast_if_small(pairs), ["country_send", "country_receive"], "left_anti"
    ).select(*key, F.lit("not_configured").alias("gap"))
    lists, _ = with_table_array(offers.select("run_id", "company_name").distinct(), pairs, "_pairs")
    expected = lists.select("run_id", "company_name", F.inline("_pairs"))
    not_offered = expected.join(offered, key, "left_anti").select(*key, F.lit("not_offered").alias("gap"))
    return not_configured.unionByName(not_offered)


def same_currency_cutoff(offers: DataFrame, mode: str = "stop") -> DataFrame:
    """Per run, provider and sender, the sorted offered receivers cut at the sender's own code.

    ``stop`` keeps the receivers before it and none after; ``skip`` drops only it.
    """
    if mode not in ("stop", "skip"):
        raise ValueError("mode must be 'stop' or 'skip'")
    lists = (
        filter_option_codes(offers.where(F.col("side") == F.lit("receive")))
        .groupBy("run_id", "company_name", "country_send")
        .agg(F.array_sort(F.collect_set("text")).alias("codes"))
    )
    own = F.coalesce(F.array_position("codes", F.col("country_send")), F.lit(0))
    if mode == "stop":
        kept = F.when(own > 0, F.slice("codes", F.lit(1), own - 1)).otherwise(F.col("codes"))
    else:
        kept = F.filter("codes", lambda c: ~F.coalesce(c == F.col("country_send"), F.lit(False)))
    return lists.select(
        "run_id", "company_name", "country_send", F.explode(kept).alias("country_receive")
    )


def corridor_tickets(pairs: DataFrame, configured: DataFrame, default_ticket: float = settings.DEFAULT_TICKET) -> DataFrame:
    """Tickets of each pair's lowest-numbered configured row, or one default ticket.

    A matched pair gives three rows (slots 1-3, nulls and zeros kept); an
    unmatched one gives slot 0 with ``default_ticket`` and a null row number.
    """
    first_rows = (
        configured.where(F.col("send_currency").isNotNull() & F.col("receive_currency").isNotNull())
        .groupBy(F.col("send_currency").alias("country_send"), F.col("receive_currency").alias("country_receive"))
        .agg(F.min_by(F.struct("row_no", "ticket_1", "ticket_2", "ticket_3"), "row_no").alias("r"))
    )
    joined = pairs.select("run_id", "country_send", "country_receive").distinct().join(
        broadcast_if_small(first_rows), ["country_send", "country_receive"], "left"
    )
    configured_slots = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.col("r.row_no").alias("row_no"), F.col(f"r.ticket_{i}").alias("ticket_size"))
            for i in (1, 2, 3)
        ]
    )
    default_slot = F.array(
        F.struct(F.lit(0).alias("slot"), F.lit(None).cast("bigint").alias("row_no"), F.lit(float(default_ticket)).alias("ticket_size"))
    )
    slots = F.when(F.col("r").isNotNull(), configured_slots).otherwise(default_slot)
    return joined.select("run_id", "country_send", "country_receive", F.inline(slots))


def default_sender_requests(offers: DataFrame, configured: DataFrame, ticket: float = 1000.0) -> DataFrame:
    """One default request for each offered and configured sender that has no receiver list.

    The site then keeps its own choice of receiver, so ``country_receive`` is null.  A
    list that holds only blanks or long names still counts as a list.
    """
    key = ["run_id", "company_name", "country_send"]
    listed = offers.where(F.col("side") == F.lit("receive")).select(*key).distinct()
    return offered_senders(offers, configured).join(listed, key, "left_anti").select(
        *key, F.lit(None).cast("string").alias("country_receive"), F.lit(ticket).alias("ticket_size")
    )
