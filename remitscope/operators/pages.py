"""Stored provider pages to raw quotes.

Pages are parsed once (:func:`parse_captures`), right after the scan and before
any shuffle; the page text is dropped there so no fact join ever carries it.
Everything downstream is Spark expressions over the extracted parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope import settings
from remitscope.functions.amounts import parse_amount, integer_part
from remitscope.functions.html import page_parts
from remitscope.functions.text import strip_whitespace
from remitscope.functions.timestamps import format_local_timestamp
from remitscope.operators.sizing import broadcast_if_small
from remitscope.storage import stored

CAPTURE_COLUMNS = (
    "seq", "run_id", "row_no", "company_name", "country_send", "country_receive",
    "ticket_size", "final_url", "captured_at", "error",
)
RAW_QUOTE_OUTPUT = (
    "seq", "run_id", "row_no", "company_name", "country_send", "country_receive",
    "ticket_size", "timestamp", "fx_rate_3", "service_fee",
)
NBSP = " "


def scan_captures(captures: DataFrame) -> DataFrame:
    """Captures that have a page, with the page's size in characters and without its text."""
    return captures.where(F.col("html").isNotNull()).select(
        "seq", "run_id", "company_name", "country_send", "country_receive", "ticket_size",
        "final_url", "captured_at", F.length("html").cast("bigint").alias("html_chars"),
    )


def spread_pages(captures: DataFrame) -> DataFrame:
    """Spread pages over the cluster's cores before parsing, only when the scan is under-split.

    Parsing costs milliseconds of Python per page, far more than moving the
    page once, so a scan with fewer tasks than cores (a single large row group,
    one file) is dealt out round-robin.  A well-split scan is returned as is
    and pays no shuffle.
    """
    cores = captures.sparkSession.sparkContext.defaultParallelism
    if captures.rdd.getNumPartitions() < cores:
        return captures.repartition(cores)
    return captures


def parse_captures(captures: DataFrame) -> DataFrame:
    """Capture metadata plus the extracted quote parts; the page text itself is dropped."""
    parts = page_parts(F.col("html"))
    return captures.select(
        *CAPTURE_COLUMNS, F.col("html").isNotNull().alias("has_page"), parts.alias("p")
    ).select(*CAPTURE_COLUMNS, "has_page", "p.*")


def route_layout(final_url: str | Column = "final_url") -> Column:
    """'summary' if the address contains the summary marker, else 'form' for the form
    marker, else 'unknown' (a missing address included)."""
    url = F.col(final_url) if isinstance(final_url, str) else final_url
    return (
        F.when(url.contains(settings.SUMMARY_URL_MARKER), F.lit("summary"))
        .when(url.contains(settings.FORM_URL_MARKER), F.lit("form"))
        .otherwise(F.lit("unknown"))
    )


def page_container_text(parsed: DataFrame) -> DataFrame:
    """Container text: stripped lines for label/value pages, run-together text for summary pages."""
    text = F.when(F.col("company_name") == settings.LABELLED_PROVIDER, F.col("labelled_text")).when(
        F.col("company_name") == settings.ROUTED_PROVIDER, F.col("summary_text")
    )
    return parsed.where("has_page").select("seq", "company_name", text.alias("container_text"))


def page_tokens(labelled_text: str | Column = "labelled_text") -> Column:
    """Lines of a label/value container without the whole-line noise tokens; order and repeats kept."""
    text = F.col(labelled_text) if isinstance(labelled_text, str) else labelled_text
    noise = F.array(*[F.lit(t) for t in settings.NOISE_TOKENS])
    return F.filter(F.split(text, "\n"), lambda t: (t != F.lit("")) & ~F.array_contains(noise, t))


def summary_text(raw: str | Column = "summary_text") -> Column:
    """Summary text with no-break spaces turned into spaces, then trimmed."""
    text = F.col(raw) if isinstance(raw, str) else raw
    return strip_whitespace(F.translate(text, NBSP, " "))


def clean_page_text(containers: DataFrame) -> DataFrame:
    """Tokens for label/value pages, normalised text for summary pages."""
    lumen = F.col("company_name") == settings.LABELLED_PROVIDER
    orbit = F.col("company_name") == settings.ROUTED_PROVIDER
    return containers.select(
        "seq",
        F.when(lumen, page_tokens("container_text")).alias("tokens"),
        F.when(orbit, summary_text("container_text")).alias("text"),
    )


def pair_labels(tokens: str | Column = "tokens", labels=settings.PAGE_LABELS) -> tuple[Column, Column]:
    """(pairs, extras) of a token array.

    Every label occurrence pairs with the next token, or '' when that is a label
    or the end; tokens that are neither labels nor taken values are extras.
    The token array zipped with its copies shifted by one stands in for
    ``lead``/``lag`` within one page, so the tokens are built a fixed number of
    times per page rather than once per token.
    """
    toks = F.col(tokens) if isinstance(tokens, str) else tokens
    known = F.array(*[F.lit(x) for x in labels])
    n = F.size(toks)
    none = F.array(F.lit(None).cast("string"))
    following = F.slice(F.concat(toks, none), 2, n)
    preceding = F.slice(F.concat(none, toks), 1, n)
    marked = F.transform(
        F.arrays_zip(toks.alias("t"), following.alias("next"), preceding.alias("prev")),
        lambda z: F.struct(
            z["t"].alias("t"),
            F.array_contains(known, z["t"]).alias("label"),
            z["next"].alias("next"),
            F.coalesce(F.array_contains(known, z["prev"]), F.lit(False)).alias("after_label"),
        ),
    )
    pairs = F.transform(
        F.filter(marked, lambda m: m["label"]),
        lambda m: F.struct(
            m["t"].alias("k"),
            F.when(m["next"].isNotNull() & ~F.array_contains(known, m["next"]), m["next"]).otherwise(F.lit("")).alias("v"),
        ),
    )
    extras = F.transform(F.filter(marked, lambda m: ~m["label"] & ~m["after_label"]), lambda m: m["t"])
    return pairs, extras


def label_value(pairs: str | Column, label: str) -> Column:
    """The value of ``label``'s last occurrence, '' if it had none, null if absent."""
    p = F.col(pairs) if isinstance(pairs, str) else pairs
    return F.try_element_at(F.filter(p, lambda x: x["k"] == F.lit(label)), F.lit(-1))["v"]


def label_column_name(label: str) -> str:
    """Column name of a label: lower-case words joined by underscores."""
    import re

    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")


def pivot_labels(paired: DataFrame, labels=settings.PAGE_LABELS) -> DataFrame:
    """One wide row per page, one column per known label."""
    return paired.select("seq", *[label_value("pairs", lab).alias(label_column_name(lab)) for lab in labels])


def run_first_capture(captures: DataFrame, provider: str = settings.LABELLED_PROVIDER) -> DataFrame:
    """(run_id, run_timestamp): the run's earliest capture time of ``provider`` as text."""
    return (
        captures.where(F.col("company_name") == F.lit(provider))
        .groupBy("run_id")
        .agg(format_local_timestamp(F.min("captured_at")).alias("run_timestamp"))
    )


def format_timestamps(captures: DataFrame) -> DataFrame:
    """Quote time per capture: the run's earliest for label/value pages, its own otherwise.

    The per-run minimum is an aggregate joined back (one row per run), not a
    window, so a run with most of the captures is not funnelled into one task.
    """
    firsts = run_first_capture(captures)
    joined = captures.select("seq", "run_id", "company_name", "captured_at").join(firsts, "run_id", "left")
    lumen = F.col("company_name") == settings.LABELLED_PROVIDER
    return joined.select(
        "seq",
        F.when(lumen, F.col("run_timestamp")).otherwise(format_local_timestamp("captured_at")).alias("timestamp"),
    )


def conform_quotes(paired: DataFrame) -> DataFrame:
    """Pick the receiver label and name the label values as raw quote columns.

    ``country_receive`` is the 'Recipient gets' value when that label occurs
    (even empty), else the 'approximately' one.  ``missing`` lists needed labels
    that do not occur.
    """
    send = label_value("pairs", settings.LABEL_SEND)
    receive_exact = label_value("pairs", settings.LABEL_RECEIVE)
    receive_approx = label_value("pairs", settings.LABEL_RECEIVE_FALLBACK)
    rate = label_value("pairs", settings.LABEL_RATE)
    fee = label_value("pairs", settings.LABEL_FEE)
    receive = F.coalesce(receive_exact, receive_approx)
    missing = F.filter(
        F.array(
            F.when(send.isNull(), F.lit(settings.LABEL_SEND)),
            F.when(receive.isNull(), F.lit(settings.LABEL_RECEIVE)),
            F.when(rate.isNull(), F.lit(settings.LABEL_RATE)),
            F.when(fee.isNull(), F.lit(settings.LABEL_FEE)),
        ),
        lambda x: x.isNotNull(),
    )
    return paired.withColumns(
        {
            "country_send": send,
            "country_receive": receive,
            "fx_rate_3": rate,
            "service_fee": fee,
            "missing": missing,
        }
    )


def stamp_labelled(conformed: DataFrame, run_firsts: DataFrame) -> DataFrame:
    """Label/value quotes keep the requested ticket and take the run's first capture time."""
    return conformed.join(run_firsts, "run_id", "left").withColumns(
        {"company_name": F.lit(settings.LABELLED_PROVIDER), "timestamp": F.col("run_timestamp")}
    )


def read_labelled(parsed_lumen: DataFrame) -> DataFrame:
    """What each label/value capture gives by itself, without the text of its page.

    ``missing`` is null for captures without a page.
    """
    pairs, extras = pair_labels(page_tokens("labelled_text"))
    paired = parsed_lumen.select(
        "seq", "run_id", "ticket_size", "captured_at", "has_page", "error", pairs.alias("pairs"), extras.alias("extras")
    )
    read = conform_quotes(paired).withColumn("missing", F.when(F.col("has_page"), F.col("missing")))
    return read.drop("pairs")


def labelled_outcomes(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) from stamped rows of :func:`read_labelled`."""
    good = read.where(F.size("missing") == 0).select(
        "seq", "run_id", "company_name", "country_send", "country_receive", "ticket_size",
        "timestamp", "fx_rate_3", "service_fee", "extras",
    )
    missing_label = read.where(F.size("missing") > 0).select(
        "seq", "run_id", F.lit("missing_label").alias("reason"), F.array_join("missing", "; ").alias("detail")
    )
    no_page = read.where(~F.col("has_page")).select(
        "seq", "run_id", F.lit("no_page").alias("reason"), F.col("error").alias("detail")
    )
    rejects = missing_label.unionByName(no_page).withColumn("company_name", F.lit(settings.LABELLED_PROVIDER))
    return good, rejects


def labelled_quotes(parsed_lumen: DataFrame, run_firsts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) from parsed label/value captures.

    ``parsed_lumen`` holds :func:`parse_captures` rows of the label/value provider;
    ``run_firsts`` is :func:`run_first_capture` over all of its captures.
    Pages without a page or lacking a needed label go to the rejects.
    """
    # Stored, so that each page is read once: a filter on what it gave would work it all out again.
    return labelled_outcomes(stored(stamp_labelled(read_labelled(parsed_lumen), run_firsts), "labelled_quotes"))


def first_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; null when absent or empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def parse_summary_quotes(text: str | Column = "text") -> Column:
    """struct(ticket_size, fx_rate_3, service_fee) of summary-layout text.

    When the text mentions a discount in any case, the regular fee (printed
    before the fee caption) and the first rate group are taken instead.
    """
    t = F.col(text) if isinstance(text, str) else text
    discount = F.lower(t).contains("discount")
    ticket = first_group(t, settings.SUMMARY_TICKET)
    fee = F.when(discount, first_group(t, settings.SUMMARY_FEE_DISCOUNT)).otherwise(first_group(t, settings.SUMMARY_FEE))
    rate = F.when(discount, first_group(t, settings.SUMMARY_RATE, 1)).otherwise(first_group(t, settings.SUMMARY_RATE, 2))
    return F.struct(ticket.alias("ticket_size"), rate.alias("fx_rate_3"), fee.alias("service_fee"))


def parse_form_quotes(
    sender_value="sender_value", rate_text="rate_text", strike_fee="strike_fee", fee_text="fee_text", fee_value="fee_value"
) -> Column:
    """struct(ticket_size, fx_rate_3, service_fee) of form-layout fields.

    The fee falls back by which element exists, not by which pattern matches:
    the struck-through fee as is, else the amount in the fee text, else the
    plain fee value, else the 'Error' sentinel.  A missing rate element is 'Error'.
    """

    def clean(c):
        return strip_whitespace(F.translate(F.col(c), NBSP, " "))

    rate = F.when(F.col(rate_text).isNull(), F.lit(settings.ERROR_SENTINEL)).otherwise(
        first_group(clean(rate_text), settings.FORM_RATE_PATTERN)
    )
    fee = (
        F.when(F.col(strike_fee).isNotNull(), clean(strike_fee))
        .when(F.col(fee_text).isNotNull(), first_group(clean(fee_text), settings.FORM_FEE_PATTERN))
        .when(F.col(fee_value).isNotNull(), clean(fee_value))
        .otherwise(F.lit(settings.ERROR_SENTINEL))
    )
    return F.struct(clean(sender_value).alias("ticket_size"), rate.alias("fx_rate_3"), fee.alias("service_fee"))


def capture_failed(layout: Column) -> Column:
    """A routed capture fails when it has no page, an unknown layout, or a form without the sender field."""
    return (
        ~F.col("has_page")
        | (layout == F.lit("unknown"))
        | ((layout == F.lit("form")) & F.col("sender_value").isNull())
    )


def with_failure(parsed_orbit: DataFrame) -> DataFrame:
    """Adds ``layout`` and ``failed`` (see :func:`capture_failed`)."""
    return parsed_orbit.withColumn("layout", route_layout("final_url")).withColumn("failed", capture_failed(F.col("layout")))


def spread_failure(staged: DataFrame) -> DataFrame:
    """Adds ``corridor_failed``: any capture ``failed`` in the run's corridor.

    The per-corridor flag is a grouped ``max`` (combined map-side, so one row
    per corridor leaves each task) joined back on (run, corridor row), rather
    than a window: a corridor holding a large share of all captures is then
    never funnelled whole into one task, and adaptive execution can split its
    side of the join.
    """
    flags = staged.groupBy(
        F.col("run_id").alias("_run"), F.col("row_no").alias("_row")
    ).agg(F.max("failed").alias("corridor_failed"))
    # Null-safe keys: captures without a run or row share one group, as in a grouping.
    same = F.col("run_id").eqNullSafe(F.col("_run")) & F.col("row_no").eqNullSafe(F.col("_row"))
    return staged.join(flags, same, "left").drop("_run", "_row")


def with_corridor_failure(parsed_orbit: DataFrame) -> DataFrame:
    """Adds ``layout``, ``failed`` and ``corridor_failed`` to parsed routed captures."""
    return spread_failure(with_failure(parsed_orbit))


def drop_failed_corridors(staged: DataFrame) -> DataFrame:
    """Captures of corridors in which no capture failed."""
    return staged.where(~F.col("corridor_failed"))


def routed_values(layout: Column) -> Column:
    """struct(ticket_size, fx_rate_3, service_fee) of a routed page, read by its layout; null for an unknown one."""
    summary = F.when(layout == "summary", parse_summary_quotes(summary_text("summary_text")))
    return summary.when(layout == "form", parse_form_quotes())


def stamp_metadata(parsed: DataFrame) -> DataFrame:
    """Provider, ticket and time attached to the values of every parsed page of both providers.

    Pages of the label/value provider keep the requested ticket and take the first capture
    time of their run; routed pages have a ticket and a time of their own.  Pages that give
    no quote are stamped too, those of failed corridors included; values they lack are null.
    """
    columns = ["seq", "company_name", "ticket_size", "timestamp", "fx_rate_3", "service_fee"]
    labelled = parsed.where(F.col("company_name") == settings.LABELLED_PROVIDER)
    pairs, _ = pair_labels(page_tokens("labelled_text"))
    paired = labelled.where("has_page").select("seq", "run_id", "ticket_size", pairs.alias("pairs"))
    stamped = stamp_labelled(conform_quotes(paired), run_first_capture(labelled))
    routed = parsed.where("has_page").where(F.col("company_name") == settings.ROUTED_PROVIDER)
    routed = routed.select(
        "seq", "company_name", format_local_timestamp("captured_at").alias("timestamp"), routed_values(route_layout()).alias("q")
    )
    return stamped.select(columns).unionByName(routed.select("seq", "company_name", "timestamp", "q.*").select(columns))


def read_routed(parsed_orbit: DataFrame) -> DataFrame:
    """What each routed capture gives by itself, without the text of its page."""
    read = with_failure(parsed_orbit).withColumn("q", routed_values(F.col("layout")))
    complete = F.col("q.ticket_size").isNotNull() & F.col("q.fx_rate_3").isNotNull() & F.col("q.service_fee").isNotNull()
    return read.select(
        "seq", "run_id", "row_no", "country_send", "country_receive", F.col("q.ticket_size").alias("page_ticket"),
        format_local_timestamp("captured_at").alias("timestamp"), "q.fx_rate_3", "q.service_fee",
        "has_page", "layout", "failed", complete.alias("complete"), "error",
    )


def routed_outcomes(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) from the rows of :func:`read_routed`."""
    read = spread_failure(read)
    good = read.where(~F.col("corridor_failed") & F.col("complete")).select(
        "seq", "run_id", "row_no", F.lit(settings.ROUTED_PROVIDER).alias("company_name"),
        "country_send", "country_receive", F.col("page_ticket").alias("ticket_size"),
        "timestamp", "fx_rate_3", "service_fee",
    )
    reason = (
        F.when(~F.col("has_page"), F.lit("no_page"))
        .when(F.col("layout") == "unknown", F.lit("unknown_layout"))
        .when(F.col("failed"), F.lit("missing_sender_field"))
        .when(F.col("corridor_failed"), F.lit("failed_corridor"))
        .when(~F.col("complete"), F.lit("incomplete"))
    )
    rejects = read.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "seq", "run_id", F.lit(settings.ROUTED_PROVIDER).alias("company_name"), "reason",
        F.col("error").alias("detail"),
    )
    return good, rejects


def routed_quotes(parsed_orbit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) from parsed routed-provider captures.

    Summary and form pages are read by their layout; a corridor with any failed
    capture yields nothing, and rows missing a ticket, rate or fee are dropped
    ('Error' counts as present).
    """
    # Stored, so that each page is read once: a filter on what it gave would work it all out again.
    return routed_outcomes(stored(read_routed(parsed_orbit), "routed_quotes"))


def page_fields(parsed_orbit: DataFrame) -> DataFrame:
    """Raw form elements of form-layout pages (null when absent, '' when empty)."""
    url = F.col("final_url")
    form = url.contains(settings.FORM_URL_MARKER) & ~url.contains(settings.SUMMARY_URL_MARKER)
    return parsed_orbit.where(F.col("has_page") & form).select(
        "seq", "sender_value", "rate_text", "strike_fee", "fee_text", "fee_value"
    )


def extract_fields(captures: DataFrame, pattern: str, group: int = 1) -> DataFrame:
    """Group ``group`` of the first match of ``pattern`` in each page (case-sensitive)."""
    return captures.where(F.col("html").isNotNull()).select(
        "seq", first_group(F.col("html"), pattern, group).alias("value")
    )


def evidence_paths(captures: DataFrame, orbit_codes: DataFrame) -> DataFrame:
    """Screenshot path of each capture.

    ``runs/<run>/screenshots/<provider>/<send>_<receive>_<ticket>.png``; the
    label/value provider is addressed by currency codes, the routed one by the
    two-letter country codes of the capture's corridor row (``orbit_codes``:
    row_no, send_iso2, receive_iso2 — the corridor table, broadcast when small).
    Any null part gives a null path.
    """
    joined = captures.join(broadcast_if_small(orbit_codes.select("row_no", "send_iso2", "receive_iso2")), "row_no", "left")
    orbit = F.col("company_name") == settings.ROUTED_PROVIDER
    send = F.when(orbit, F.col("send_iso2")).otherwise(F.col("country_send"))
    receive = F.when(orbit, F.col("receive_iso2")).otherwise(F.col("country_receive"))
    ticket = integer_part(parse_amount("ticket_size")).cast("string")
    path = F.concat(
        F.lit("runs/"), F.col("run_id"), F.lit("/screenshots/"), F.col("company_name"), F.lit("/"),
        send, F.lit("_"), receive, F.lit("_"), ticket, F.lit(".png"),
    )
    return joined.select("seq", path.alias("path"))


def unanswered_requests(captures: DataFrame, answered: DataFrame) -> DataFrame:
    """Requests without a quote, with their tries and the error of the latest one.

    ``answered`` holds the ``seq`` of captures that gave a quote.  Retries of a request
    share its run, provider, corridor row, currencies and ticket text.
    """
    key = ["run_id", "company_name", "row_no", "country_send", "country_receive", "ticket_size"]
    hits = answered.select("seq").distinct().withColumn("_hit", F.lit(1))
    tries = captures.select("seq", *key, "captured_at", "error", F.col("html").isNull().alias("_failed"))
    grouped = tries.join(hits, "seq", "left").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.sum(F.col("_failed").cast("bigint")).alias("n_failed"),
        F.max_by("error", F.struct("captured_at", "seq")).alias("last_error"),
        F.max("_hit").alias("_hit"),
    )
    return grouped.where(F.col("_hit").isNull()).drop("_hit")
