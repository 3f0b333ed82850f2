"""The corridor workbook: sheets, ticket slots, the report grid and its checks.

The workbook is a fixed-size configuration table (about 1,500 rows), so windows
over it without a partition key are bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.functions.amounts import plain_number_text
from remitscope.operators.countries import currency_by_iso2, currency_by_name, fuzzy_country

TICKET_COLUMNS = ("ticket_1", "ticket_2", "ticket_3")


def scan_corridors(corridor_rows: DataFrame, sheet: str) -> DataFrame:
    """The rows of one sheet, names and tickets unchanged (nulls, zeros, repeats kept)."""
    return corridor_rows.where(F.col("sheet") == F.lit(sheet)).select(
        "row_no", "send_name", "receive_name", *TICKET_COLUMNS
    )


def unpivot_tickets(corridors: DataFrame, keep: tuple[str, ...] = ("row_no", "send_name", "receive_name")) -> DataFrame:
    """Three rows per corridor row, one per ticket column, nulls kept.

    Adds ``ticket_type`` ('ticket size 1'..'3'), ``slot`` (1..3) and ``ticket_size``.
    """
    slots = F.array(
        *[
            F.struct(F.lit(t).alias("ticket_type"), F.lit(i + 1).alias("slot"), F.col(c).alias("ticket_size"))
            for i, (t, c) in enumerate(zip(settings.TICKET_TYPES, TICKET_COLUMNS))
        ]
    )
    return corridors.select(*keep, F.inline(slots))


def filter_tickets(slots: DataFrame) -> DataFrame:
    """Requestable slots: neither null, NaN nor zero."""
    t = F.col("ticket_size")
    return slots.where(t.isNotNull() & ~F.isnan(t) & (t != F.lit(0.0)))


def corridor_grid(corridor_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Ticket slots with both names resolved to currencies by name lookup."""
    resolved = currency_by_name(corridor_rows, countries)
    return unpivot_tickets(resolved, keep=("row_no", "send_currency", "receive_currency")).select(
        "row_no",
        "slot",
        "ticket_type",
        F.col("send_currency").alias("country_send"),
        F.col("receive_currency").alias("country_receive"),
        F.col("ticket_size"),
    )


def sort_grid(grid: DataFrame) -> DataFrame:
    """1-based rank by receiver, sender and ticket (nulls last), then slot and row."""
    order = Window.orderBy(
        F.col("country_receive").asc_nulls_last(),
        F.col("country_send").asc_nulls_last(),
        F.col("ticket_size").asc_nulls_last(),
        F.col("slot").asc(),
        F.col("row_no").asc(),
    )
    return grid.withColumn("rank", F.row_number().over(order))


def distinct_receivers(grid: DataFrame) -> DataFrame:
    """The report's sheets: distinct non-null receiving currencies with their 1-based order."""
    sheets = grid.where(F.col("country_receive").isNotNull()).select(
        F.col("country_receive").alias("receive_currency")
    ).distinct()
    return sheets.withColumn("sheet_no", F.row_number().over(Window.orderBy("receive_currency")))


def block_layout(grid: DataFrame) -> DataFrame:
    """Where each slot's block starts on its sheet.

    Senders start new bands of ``BAND_ROWS`` rows in ascending order (nulls last);
    a sender's slots move ``SLOT_COLUMNS`` columns right, ordered by ticket
    (nulls last), ticket column and row.
    """
    placed = grid.where(F.col("country_receive").isNotNull()).withColumn("sheet", F.col("country_receive"))
    band = Window.partitionBy("sheet").orderBy(F.col("country_send").asc_nulls_last())
    within = Window.partitionBy("sheet", "country_send").orderBy(
        F.col("ticket_size").asc_nulls_last(), F.col("ticket_type").asc(), F.col("row_no").asc()
    )
    return placed.withColumns(
        {
            "start_row": (F.dense_rank().over(band) - 1) * settings.BAND_ROWS,
            "start_col": (F.row_number().over(within) - 1) * settings.SLOT_COLUMNS,
        }
    ).withColumns({"start_row": F.col("start_row").cast("int"), "start_col": F.col("start_col").cast("int")})


def exclude_senders(resolved: DataFrame, excluded=settings.EXCLUDED_SENDERS) -> DataFrame:
    """Rows whose sending country resolved and is not excluded (case-insensitive)."""
    lowered = [e.lower() for e in excluded]
    return resolved.where(F.col("send_iso2").isNotNull() & ~F.lower("send_iso2").isin(lowered))


def request_urls(slots: DataFrame, template: str = settings.ROUTED_REQUEST_URL) -> DataFrame:
    """One request address per resolved corridor slot; any null part gives a null address."""
    parts = {
        "send": F.lower("send_iso2"),
        "receive": F.upper("receive_iso2"),
        "currency": F.col("receive_currency"),
        "ticket": plain_number_text("ticket_size", 18),
    }
    pieces, rest = [], template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        pieces += [F.lit(head), parts[name]]
    pieces.append(F.lit(rest))
    return slots.withColumn("url", F.concat(*pieces))


def routed_request_slots(corridor_rows: DataFrame, countries: DataFrame, iso_currency: DataFrame) -> DataFrame:
    """Corridor slots of the provider addressed by country, resolved and filtered."""
    resolved = currency_by_iso2(fuzzy_country(corridor_rows, countries), iso_currency)
    kept = exclude_senders(resolved)
    slots = unpivot_tickets(
        kept, keep=("row_no", "send_iso2", "receive_iso2", "send_currency", "receive_currency")
    )
    return filter_tickets(slots)


def corridor_config_issues(corridor_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows of the corridor workbook with at least one issue, issues sorted.

    Issues: unresolved_send, unresolved_receive, same_country, blank_ticket,
    zero_ticket, repeated_pair (a lower row has the same resolved pair).
    """
    resolved = fuzzy_country(currency_by_name(corridor_rows, countries), countries)
    tickets = [F.col(c) for c in TICKET_COLUMNS]
    pair = Window.partitionBy("send_currency", "receive_currency").orderBy("row_no")
    both = F.col("send_currency").isNotNull() & F.col("receive_currency").isNotNull()
    flags = [
        F.when(F.col("send_currency").isNull(), F.lit("unresolved_send")),
        F.when(F.col("receive_currency").isNull(), F.lit("unresolved_receive")),
        F.when(
            F.col("send_iso2").isNotNull() & (F.col("send_iso2") == F.col("receive_iso2")), F.lit("same_country")
        ),
        F.when(F.greatest(*[t.isNull() | F.isnan(t) for t in tickets]), F.lit("blank_ticket")),
        F.when(F.greatest(*[F.coalesce(t == F.lit(0.0), F.lit(False)) for t in tickets]), F.lit("zero_ticket")),
        F.when(both & (F.row_number().over(pair) > 1), F.lit("repeated_pair")),
    ]
    issues = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return resolved.select("row_no", issues.alias("issues")).where(F.size("issues") > 0)
