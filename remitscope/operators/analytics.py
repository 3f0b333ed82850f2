"""Monitoring and comparison views over priced quotes, captures and evidence.

Aggregates are grouped (map-side partial aggregation) rather than windowed
wherever a group could be large; windows are used only over groups that are
bounded per key (runs of one series, providers of one key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.functions.amounts import parse_amount, spread_bps
from remitscope.functions.text import strip_whitespace
from remitscope.functions.timestamps import run_date
from remitscope.operators.quotes import anchor_rates, parse_amounts
from remitscope.operators.sizing import broadcast_if_small
from remitscope.storage import stored

QUOTE_KEY = ["run_id", "country_send", "country_receive", "ticket_size"]
AUDIT_KEY = ["run_id", "company_name", "country_send", "country_receive", "ticket_size"]


def first_per_provider(priced: DataFrame, key=QUOTE_KEY) -> DataFrame:
    """The lowest-seq quote of each key and provider (a partial aggregate, skew-safe)."""
    cols = [c for c in priced.columns if c not in (*key, "company_name")]
    return priced.groupBy(*key, "company_name").agg(
        F.min_by(F.struct(*cols), "seq").alias("q")
    ).select(*key, "company_name", "q.*")


def best_provider_per_corridor(priced: DataFrame) -> DataFrame:
    """Per key, the provider delivering the most; ties to the alphabetically first.

    The list per key is bounded by the number of providers.
    """
    firsts = first_per_provider(priced.select(*QUOTE_KEY, "company_name", "seq", "amount_receive")).where(
        F.col("amount_receive").isNotNull()
    )
    ranked = firsts.groupBy(*QUOTE_KEY).agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("amount_receive")).alias("neg"), F.col("company_name").alias("c"),
                                    F.col("amount_receive").alias("a")))
        ).alias("r")
    )
    return ranked.select(
        *QUOTE_KEY,
        F.col("r")[0]["c"].alias("best_company"),
        F.col("r")[0]["a"].alias("best_amount"),
        F.size("r").cast("bigint").alias("n_providers"),
        F.when(F.size("r") > 1, F.col("r")[0]["a"] - F.get("r", 1)["a"]).alias("margin"),
    )


def spread_change_by_run(priced: DataFrame) -> DataFrame:
    """Each provider's spread per corridor and ticket, with the change from its previous run.

    The window runs over one series (provider, corridor, ticket): one row per run.
    """
    series = ["company_name", "country_send", "country_receive", "ticket_size"]
    ok = priced.where(F.col("bps_status") == "ok").select("run_id", *series, "seq", "bps")
    firsts = ok.groupBy("run_id", *series).agg(F.min_by("bps", "seq").alias("bps"))
    w = Window.partitionBy(*series).orderBy("run_id")
    return firsts.withColumns(
        {"prev_run_id": F.lag("run_id").over(w), "prev_bps": F.lag("bps").over(w)}
    ).withColumn("change", F.col("bps") - F.col("prev_bps")).select(
        "run_id", *series, "bps", "prev_run_id", "prev_bps", "change"
    )


def anchor_rate_drift(snapshots: DataFrame, anchor: str = settings.ANCHOR) -> DataFrame:
    """Per corridor and ticket, the anchor's rate in each run and its move since the previous run.

    The anchor quote of a run is the one pricing measures against: the anchor
    provider's lowest-seq quote of the (run, corridor, ticket) key.  A spread
    that changes while the anchor's rate holds is the provider's own move; one
    that changes with it is the market's.  ``change_bps`` is the move in basis
    points of the previous rate, half to even (null without a previous non-zero
    rate).

    The anchor side is a map-side partial aggregate (one row per key leaves each
    task, however hot the corridor), and the window runs over one series
    (corridor, ticket) with one row per run.
    """
    series = ["country_send", "country_receive", "ticket_size"]
    firsts = anchor_rates(parse_amounts(snapshots), anchor)
    w = Window.partitionBy(*series).orderBy("run_id")
    prev_rate = F.lag("anchor_rate").over(w)
    return firsts.select(
        "run_id", *series, "anchor_seq", "anchor_rate",
        F.lag("run_id").over(w).alias("prev_run_id"),
        prev_rate.alias("prev_rate"),
        (F.col("anchor_rate") - prev_rate).alias("rate_change"),
        spread_bps("anchor_rate", prev_rate).alias("change_bps"),
    )


def fee_change_by_run(priced: DataFrame) -> DataFrame:
    """Each provider's fee per corridor and ticket, with the change from its previous run.

    Per (run, provider, corridor, ticket) the lowest-seq quote with a readable
    fee counts.  Together with :func:`spread_change_by_run` this tells a
    provider's fee moves apart from its rate moves.  The grouped ``min_by``
    combines map-side, and the window runs over one series (provider,
    corridor, ticket) with one row per run.
    """
    series = ["company_name", "country_send", "country_receive", "ticket_size"]
    readable = priced.where(F.col("service_fee").isNotNull() & F.col("ticket_size").isNotNull())
    firsts = readable.groupBy("run_id", *series).agg(F.min_by("service_fee", "seq").alias("service_fee"))
    w = Window.partitionBy(*series).orderBy("run_id")
    prev_fee = F.lag("service_fee").over(w)
    return firsts.select(
        "run_id", *series, "service_fee",
        F.lag("run_id").over(w).alias("prev_run_id"),
        prev_fee.alias("prev_fee"),
        (F.col("service_fee") - prev_fee).alias("fee_change"),
    )


def quote_quality_flags(priced: DataFrame, grid: DataFrame) -> DataFrame:
    """Doubtful-quote flags: fee above ticket, unrequested ticket, unreadable values, off-week time.

    ``grid`` supplies the configured (pair, ticket) values: the fixed corridor
    table, broadcast when small.
    """
    configured = (
        grid.where(F.col("ticket_size").isNotNull())
        .select("country_send", "country_receive", "ticket_size")
        .distinct()
        .withColumn("_configured", F.lit(True))
    )
    joined = priced.join(broadcast_if_small(configured), ["country_send", "country_receive", "ticket_size"], "left")
    day = F.to_date(F.col("timestamp"))
    start = run_date("run_id")
    return joined.select(
        "seq",
        (F.col("service_fee") > F.col("ticket_size")).alias("fee_over_ticket"),
        (F.col("ticket_size").isNotNull() & F.col("_configured").isNull()).alias("unrequested_ticket"),
        (
            F.col("ticket_size").isNull() | F.col("fx_rate_3").isNull() | F.col("service_fee").isNull()
            | F.col("timestamp").isNull()
        ).alias("unreadable"),
        F.when(F.col("timestamp").isNotNull(), (day < start) | (day >= F.date_add(start, 7))).alias("out_of_week"),
    )


def provider_coverage(quotes: DataFrame) -> DataFrame:
    """Per run and provider: quotes, distinct corridor-ticket keys, and keys with a usable rate.

    Two grouped levels (key, then run and provider) count distinct keys exactly,
    null tickets as one value, without collecting any group.
    """
    parsed = quotes.select(
        "run_id", "company_name", "country_send", "country_receive",
        parse_amount("ticket_size").alias("ticket"), parse_amount("fx_rate_3").alias("rate"),
    )
    usable = F.coalesce((F.col("rate").isNotNull() & (F.col("rate") != 0)), F.lit(False))
    keys = parsed.groupBy("run_id", "company_name", "country_send", "country_receive", "ticket").agg(
        F.count(F.lit(1)).alias("_n"), F.max(usable.cast("int")).alias("_rated")
    )
    out = keys.groupBy("run_id", "company_name").agg(
        F.sum("_n").alias("n_quotes"), F.count(F.lit(1)).alias("n_keys"), F.sum("_rated").alias("n_rated")
    )
    return out.select(
        "run_id", "company_name", F.col("n_quotes").cast("bigint"), F.col("n_keys").cast("bigint"),
        F.col("n_rated").cast("bigint"), (F.col("n_rated") / F.col("n_keys")).alias("rated_share"),
    )


def failure_kind(html="html", error="error"):
    """'ok' for a captured page; else the error text before its first colon, or 'unknown'."""
    return (
        F.when(F.col(html).isNotNull(), F.lit("ok"))
        .when(F.col(error).isNull(), F.lit("unknown"))
        .otherwise(strip_whitespace(F.substring_index(F.col(error), ":", 1)))
    )


def capture_failure_summary(captures: DataFrame) -> DataFrame:
    """Captures per run, provider and outcome kind, with each kind's share of the run's captures."""
    kinds = captures.select("run_id", "company_name", failure_kind().alias("kind")).groupBy(
        "run_id", "company_name", "kind"
    ).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy("run_id", "company_name")
    return kinds.withColumn("share", F.col("n") / F.sum("n").over(total))


def weekly_spread_summary(priced: DataFrame) -> DataFrame:
    """Count, mean, lowest and highest spread per run date, provider and corridor."""
    ok = priced.where(F.col("bps_status") == "ok")
    return ok.groupBy(
        run_date("run_id").alias("run_date"), "company_name", "country_send", "country_receive"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("bps").cast("double")).alias("mean_bps"),
        F.min("bps").alias("min_bps"),
        F.max("bps").alias("max_bps"),
    )


def latest_quote_per_corridor(priced: DataFrame) -> DataFrame:
    """Each provider's latest readable quote per corridor and ticket (ties to the higher seq)."""
    key = ["company_name", "country_send", "country_receive", "ticket_size"]
    readable = priced.where(
        F.col("fx_rate_3").isNotNull() & F.col("ticket_size").isNotNull() & F.col("timestamp").isNotNull()
    )
    latest = readable.groupBy(*key).agg(
        F.max_by(
            F.struct("seq", "timestamp", "fx_rate_3", "service_fee", "amount_receive"), F.struct("timestamp", "seq")
        ).alias("q")
    )
    return latest.select(*key, "q.*")


def approx_spread_quantiles(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of 'ok' spreads per provider and corridor.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot corridor
    costs no more memory than a cold one; rank error is at most n / accuracy.
    """
    ok = priced.where(F.col("bps_status") == "ok")
    return ok.groupBy("company_name", "country_send", "country_receive").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bps", 0.5, accuracy).alias("p50_bps"),
        F.percentile_approx("bps", 0.9, accuracy).alias("p90_bps"),
    )


def approx_keys_per_run(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (provider, corridor, ticket text) keys per run (HyperLogLog++),
    with the exact row count."""
    key = F.struct("company_name", "country_send", "country_receive", "ticket_size")
    return quotes.groupBy("run_id").agg(
        F.approx_count_distinct(key, rsd).alias("approx_keys"), F.count(F.lit(1)).alias("n_rows")
    )


EVIDENCE_PATH = r"^runs/([^/]+)/screenshots/([^/]+)/([^/_]+)_([^/_]+)_(\d+)\.png$"


def evidence_parts(files: DataFrame) -> DataFrame:
    """Split each screenshot path into the request it shows; a path of another form gives nulls."""
    path = F.col("path")
    ok = path.rlike(EVIDENCE_PATH)

    def part(i):
        return F.when(ok, F.regexp_extract(path, EVIDENCE_PATH, i))

    return files.withColumns(
        {
            "run_id": part(1),
            "company_name": part(2),
            "send_code": part(3),
            "receive_code": part(4),
            "ticket": part(5).try_cast("bigint"),
            "bytes": F.octet_length("content").cast("bigint"),
        }
    ).withColumn("empty", F.col("bytes") == 0)


def evidence_coverage(capture_paths: DataFrame, files: DataFrame) -> DataFrame:
    """Per path on either side: successful captures naming it, whether the file exists, and if empty."""
    caps = capture_paths.where(F.col("path").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_captures")
    )
    have = files.select("path", (F.col("length") == 0).alias("empty_file"), F.lit(True).alias("has_file"))
    joined = caps.join(have, "path", "full_outer")
    return joined.select(
        "path",
        F.coalesce("n_captures", F.lit(0)).cast("bigint").alias("n_captures"),
        F.coalesce("has_file", F.lit(False)).alias("has_file"),
        F.col("empty_file"),
    )


def quote_outages(quotes: DataFrame) -> DataFrame:
    """Stretches of run dates on which a provider's corridor and ticket had no usable rate.

    ``quotes`` has run_id, the key columns with a parsed ticket, and the parsed rate.
    The calendar is every run date of the table.  An outage starts after a quoted date and
    lasts to the next one, or to the calendar's end (``resumed`` is then null).  The window
    runs over one row per key and quoted date, not over the quotes.
    """
    key = ["company_name", "country_send", "country_receive", "ticket_size"]
    dated = quotes.withColumn("date", F.substring("run_id", 1, 10))
    # One row per run date: a few dozen a year.
    calendar = stored(
        dated.select("date").where("date is not null").distinct().withColumn("_at", F.row_number().over(Window.orderBy("date"))),
        "quote_outages",
    )
    end = calendar.agg(F.max("_at")).first()[0] or 0
    usable = F.col("ticket_size").isNotNull() & (F.col("fx_rate_3") != 0)
    quoted = dated.where(usable).select(*key, "date").distinct().join(broadcast_if_small(calendar), "date")
    following = F.lead("_at").over(Window.partitionBy(*key).orderBy("_at"))
    gaps = quoted.select(
        *key, (F.col("_at") + 1).alias("_first"), following.alias("_next")
    ).withColumn("_last", F.coalesce(F.col("_next") - 1, F.lit(end))).where("_last >= _first")

    def named(df: DataFrame, at: str, name: str, how: str = "inner") -> DataFrame:
        return df.join(broadcast_if_small(calendar.select(F.col("_at").alias(at), F.col("date").alias(name))), at, how)

    gaps = named(named(named(gaps, "_first", "first_missed"), "_last", "last_missed"), "_next", "resumed", "left")
    return gaps.select(
        *key, "first_missed", "last_missed", (F.col("_last") - F.col("_first") + 1).cast("bigint").alias("n_missed"), "resumed"
    )


def outlying_rates(quotes: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Quotes whose rate is off the median of their market by more than ``tolerance`` either way.

    ``quotes`` has seq, run_id, company_name, the two currencies and the parsed rate.  A market
    is a run date and a pair of currencies, over all providers and tickets; null and zero rates
    belong to none.  The exact median is a grouped aggregate that combines map-side as counts
    of distinct rates, so a hot market is never sorted in one task.
    """
    market = ["run_date", "country_send", "country_receive"]
    rated = quotes.where(F.col("fx_rate_3") != 0).withColumn("run_date", F.substring("run_id", 1, 10))
    medians = rated.groupBy(*market).agg(F.median("fx_rate_3").alias("market_rate"), F.count(F.lit(1)).alias("n_rates"))
    off = rated.join(medians, market).withColumn("deviation", F.col("fx_rate_3") / F.col("market_rate") - 1)
    return off.where(F.abs("deviation") > tolerance).select(
        "seq", "run_date", "company_name", "country_send", "country_receive", "fx_rate_3", "market_rate", "n_rates", "deviation"
    )


def audit_quotes(published: DataFrame, read: DataFrame) -> DataFrame:
    """How the published quotes of each key stand against those read from its pages.

    Both sides have the key columns of :data:`AUDIT_KEY` and parsed ticket, rate and fee.  A
    published quote is confirmed when some page quote of its key has the same rate and fee.
    Both sides are counted together by key and values, so no quote is ever paired with another.
    """
    quotes = [
        side.where(F.col("ticket_size").isNotNull()).select(
            *AUDIT_KEY, "fx_rate_3", "service_fee", F.lit(out).alias("_out"), F.lit(1 - out).alias("_read")
        )
        for side, out in ((published, 1), (read, 0))
    ]
    values = quotes[0].unionByName(quotes[1]).groupBy(*AUDIT_KEY, "fx_rate_3", "service_fee").agg(
        F.sum("_out").alias("_out"), F.sum("_read").alias("_read")
    )
    counts = values.groupBy(*AUDIT_KEY).agg(
        F.sum("_out").alias("n_quotes"), F.sum("_read").alias("n_page_quotes"),
        F.sum(F.when(F.col("_read") > 0, F.col("_out")).otherwise(0)).alias("n_confirmed"),
    )
    verdict = (
        F.when(F.col("n_page_quotes") == 0, "no_page").when(F.col("n_quotes") == 0, "not_published")
        .when(F.col("n_confirmed") == F.col("n_quotes"), "confirmed").otherwise("contradicted")
    )
    return counts.withColumn("verdict", verdict)
