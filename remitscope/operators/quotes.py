"""Operators on raw and priced quotes.

A quote key is ``(run_id, country_send, country_receive, ticket_size)`` with the
ticket parsed; it is compared exactly and a null ticket never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.functions.amounts import amount_received, parse_amount, spread_bps
from remitscope.functions.timestamps import parse_local_timestamp
from remitscope.operators.ranking import global_rank
from remitscope.schemas import RAW_QUOTE_COLUMNS

KEY = ("run_id", "country_send", "country_receive", "ticket_size")


def distinct_quotes(snapshots: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``seq``: rows equal in ``seq`` are copies of one loaded file row.

    Because repeats are whole-row copies, ``distinct`` over any projection that
    keeps ``seq`` is exact; it runs as a hash aggregate with a map-side partial
    step, so a file loaded twice collapses before the shuffle.  Pass the
    columns a job needs so only those are read and shuffled.
    """
    if columns is not None:
        wanted = ["seq", *[c for c in columns if c != "seq"]]
        snapshots = snapshots.select(*wanted)
    return snapshots.distinct()


def filter_receiver(quotes: DataFrame, receiver: str) -> DataFrame:
    """Quotes of one receiving currency, compared exactly."""
    return quotes.where(F.col("country_receive") == F.lit(receiver))


def filter_sender_ticket(quotes: DataFrame, sender: str, ticket: float) -> DataFrame:
    """Quotes of one sending currency at one exact (parsed) ticket amount."""
    parsed = parse_amount("ticket_size")
    return quotes.where((F.col("country_send") == F.lit(sender)) & (parsed == F.lit(float(ticket)))).withColumn(
        "ticket_size", parsed
    )


def drop_incomplete(quotes: DataFrame) -> DataFrame:
    """Drop rows missing any of the seven raw values; sentinels such as 'Error' pass."""
    return quotes.dropna(how="any", subset=list(RAW_QUOTE_COLUMNS))


def relabel_provider(quotes: DataFrame, source: str, target: str) -> DataFrame:
    """Copy one provider's quotes under another name (how a placeholder anchor is built)."""
    return quotes.where(F.col("company_name") == F.lit(source)).withColumn("company_name", F.lit(target))


def parse_amounts(quotes: DataFrame) -> DataFrame:
    """Ticket, rate and fee texts to doubles."""
    return quotes.withColumns(
        {c: parse_amount(c) for c in ("ticket_size", "fx_rate_3", "service_fee")}
    )


def with_amount_received(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "amount_receive", amount_received("ticket_size", "service_fee", "fx_rate_3")
    )


def anchor_rates(parsed: DataFrame, anchor: str = settings.ANCHOR) -> DataFrame:
    """Per key, the lowest-seq anchor quote's seq and rate (rate may be null).

    A map-side partial aggregate, so each key leaves a task as one row however
    hot it is.
    """
    rows = parsed.where((F.col("company_name") == F.lit(anchor)) & F.col("ticket_size").isNotNull())
    return rows.groupBy(*KEY).agg(
        F.min("seq").alias("anchor_seq"), F.min_by("fx_rate_3", "seq").alias("anchor_rate")
    )


def attach_anchor(parsed: DataFrame, anchor: str = settings.ANCHOR) -> DataFrame:
    """Give every quote its key's first anchor quote, never multiplying rows.

    The anchor side grows with history, so no broadcast is forced; adaptive
    execution broadcasts it when it is small and splits hot keys otherwise.
    """
    return parsed.join(anchor_rates(parsed, anchor), on=list(KEY), how="left")


def with_spread(anchored: DataFrame, anchor: str = settings.ANCHOR) -> DataFrame:
    """``bps`` and ``bps_status``: the first case that holds, in this order."""
    rate, anchor_rate = F.col("fx_rate_3"), F.col("anchor_rate")

    def outcome(bps, status):
        return F.struct(bps.cast("bigint").alias("bps"), F.lit(status).alias("bps_status"))

    zero, none = F.lit(0), F.lit(None)
    cases = (
        F.when(F.col("company_name") == F.lit(anchor), outcome(zero, "anchor"))
        .when(rate.isNull(), outcome(zero, "no_rate"))
        .when(rate == F.lit(0.0), outcome(none, "zero_rate"))
        .when(F.col("anchor_seq").isNull(), outcome(zero, "no_anchor"))
        .when(anchor_rate.isNull(), outcome(zero, "no_anchor_rate"))
        .otherwise(outcome(spread_bps(anchor_rate, rate), "ok"))
    )
    return anchored.withColumn("_spread", cases).withColumns(
        {"bps": F.col("_spread.bps"), "bps_status": F.col("_spread.bps_status")}
    ).drop("_spread")


PRICED_COLUMNS = (
    "seq", "run_id", "country_send", "country_receive", "company_name", "ticket_size",
    "timestamp", "fx_rate_3", "service_fee", "amount_receive", "bps", "bps_status",
)


def price_quotes(snapshots: DataFrame, anchor: str = settings.ANCHOR) -> DataFrame:
    """Raw snapshots to priced quotes: parse, amount received, spread against the anchor.

    The anchor side is aggregated from the raw rows: ``min`` and ``min_by`` are
    unchanged by repeated copies, so only the quote side pays for de-duplication,
    and it reads and shuffles only the columns pricing uses.
    """
    needed = ("run_id", "country_send", "country_receive", "company_name", "ticket_size", "timestamp", "fx_rate_3", "service_fee")
    parsed = parse_amounts(distinct_quotes(snapshots, needed)).withColumn(
        "timestamp", parse_local_timestamp("timestamp")
    )
    anchors = anchor_rates(parse_amounts(snapshots), anchor)
    anchored = with_amount_received(parsed).join(anchors, on=list(KEY), how="left")
    return with_spread(anchored, anchor).select(*PRICED_COLUMNS)


def union_quotes(*frames: DataFrame) -> DataFrame:
    """Append partial results by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sort_quotes(quotes: DataFrame) -> DataFrame:
    """Rank by receiving and sending currency; arrival order (seq) breaks ties."""
    order = [F.col("country_receive").asc(), F.col("country_send").asc(), F.col("seq").asc()]
    return global_rank(quotes.select("seq", "country_receive", "country_send"), order)


def quotes_preview(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Per provider, its row count and its ``n`` lowest seq.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows per provider
    in each task before the shuffle, so a provider holding most rows costs no more.
    """
    first = Window.partitionBy("company_name").orderBy("seq")
    heads = (
        quotes.select("company_name", "seq")
        .withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") <= n)
        .groupBy("company_name")
        .agg(F.array_sort(F.collect_list("seq")).alias("first_seqs"))
    )
    counts = quotes.groupBy("company_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(heads, "company_name").select("company_name", "n_rows", "first_seqs")


def append_run_trailer(quotes: DataFrame) -> DataFrame:
    """Add one trailer row per run and provider holding only the run's earliest timestamp text."""
    cols = ["seq", "run_id", "company_name", *[c for c in RAW_QUOTE_COLUMNS if c != "company_name"]]
    body = quotes.select(*cols).withColumn("is_trailer", F.lit(False))
    trailer = quotes.groupBy("run_id", "company_name").agg(F.min("timestamp").alias("timestamp"))
    trailer = trailer.withColumn("is_trailer", F.lit(True))
    out = body.unionByName(trailer, allowMissingColumns=True)
    return out.select(
        "seq", "run_id", "company_name", "country_send", "country_receive", "ticket_size",
        "timestamp", "fx_rate_3", "service_fee", "is_trailer",
    )
