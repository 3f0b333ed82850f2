"""Request lists and changes of the corridor workbooks that the desks keep for each run.

Workbooks lie at ``workbooks/<run_id>/<name>.xlsx``; files elsewhere belong to no run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope.operators.corridors import exclude_senders, filter_tickets, request_urls, unpivot_tickets
from remitscope.operators.countries import fuzzy_country
from remitscope.operators.workbook_corridors import workbook_corridors

_PATH = r"^workbooks/([^/]+)/([^/]+)\.xlsx$"
#: The workbook of a run that names each country's currency, and its headings.
CODE_WORKBOOK, CODE_HEADING, CURRENCY_HEADING = "country_code", "ISO2 Name", "CURRENCY CODE"
REQUEST_SHEET = "Corridor pair"


def _of_runs(rows: DataFrame) -> DataFrame:
    """The rows of run workbooks, with ``run_id`` and the file's name as ``workbook``."""
    run_id, workbook = (F.regexp_extract("path", _PATH, i) for i in (1, 2))
    return rows.where(F.col("path").rlike(_PATH)).withColumns({"run_id": run_id, "workbook": workbook})


def _cell(heading: str) -> Column:
    """The cell under the leftmost column with ``heading``; null without one or when blank."""
    at = F.coalesce(F.array_position("header", F.lit(heading)), F.lit(0)).cast("int")
    text = F.when(at > 0, F.get("cells", at - 1))
    return F.when(text.rlike(r"(?U)\S"), text)


def run_currencies(rows: DataFrame) -> DataFrame:
    """(run_id, iso2, currency) from the first sheet of each run's code workbook; a repeated code has none."""
    sheet = _of_runs(rows).where((F.col("workbook") == CODE_WORKBOOK) & (F.col("sheet_no") == 1) & F.col("problem").isNull())
    headers = sheet.where("row_no = 1").select("path", F.col("cells").alias("header"))
    codes = sheet.where("row_no > 1").join(headers, "path").select(
        "run_id", _cell(CODE_HEADING).alias("iso2"), _cell(CURRENCY_HEADING).alias("currency")
    )
    return codes.groupBy("run_id", "iso2").agg(F.when(F.count(F.lit(1)) == 1, F.first("currency")).alias("currency"))


def workbook_requests(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Each run's requests for the provider addressed by country, from parsed workbook rows.

    One row per corridor of the sheet ``REQUEST_SHEET`` and ticket that is neither blank nor
    zero, as :func:`remitscope.plans.requests.plan_country_requests` plans them, but with the
    currencies of the run's own code workbook.  Requests that lack a part keep their row, with
    a null address.
    """
    corridors = _of_runs(workbook_corridors(rows)[0].where(F.col("sheet") == REQUEST_SHEET))
    kept = exclude_senders(fuzzy_country(corridors, countries))
    slots = filter_tickets(unpivot_tickets(kept, ("run_id", "path", "sheet_no", "row_no", "send_iso2", "receive_iso2")))
    currencies = run_currencies(rows).select("run_id", F.col("iso2").alias("receive_iso2"), F.col("currency").alias("receive_currency"))
    return request_urls(slots.join(currencies, ["run_id", "receive_iso2"], "left")).select(
        "run_id", "path", "sheet_no", "row_no", "slot", "send_iso2", "receive_iso2", "receive_currency", "ticket_size", "url"
    )


def workbook_changes(corridors: DataFrame, countries: DataFrame) -> DataFrame:
    """Requests that each version of a workbook adds or drops against the version before.

    ``corridors`` are the loaded corridors of all workbooks.  Files of one name, and of runs
    that differ in their date alone, are versions of one workbook; a file without corridors is
    none.  A request is a pair of resolved countries and a ticket, however often and wherever
    in the workbook it stands.  Each is counted for its own version and against the next one,
    so no version is compared with another row by row.
    """
    series, request = ["workbook", "node"], ["send_iso2", "receive_iso2", "ticket_size"]
    own = _of_runs(corridors).withColumn("node", F.substring("run_id", 11, 1000))
    order = Window.partitionBy(*series).orderBy("run_id")
    versions = own.select(*series, "run_id").distinct().withColumns(
        {"prev_run_id": F.lag("run_id").over(order), "next_run_id": F.lead("run_id").over(order)}
    )
    slots = filter_tickets(unpivot_tickets(fuzzy_country(own, countries), (*series, "run_id", "send_iso2", "receive_iso2")))
    requests = slots.where("send_iso2 is not null and receive_iso2 is not null").select(*series, "run_id", *request).distinct()
    requests = requests.join(versions.drop("prev_run_id"), [*series, "run_id"])
    sides = F.array(
        F.struct(F.col("run_id").alias("run_id"), F.lit(1).alias("side")), F.struct(F.col("next_run_id").alias("run_id"), F.lit(-1).alias("side"))
    )
    changed = requests.select(*series, *request, F.inline(sides)).groupBy(*series, "run_id", *request).agg(F.sum("side").alias("side"))
    return changed.where("side <> 0").join(versions.where("prev_run_id is not null"), [*series, "run_id"]).select(
        "run_id", "workbook", *request, "prev_run_id", F.when(F.col("side") > 0, "added").otherwise("dropped").alias("change")
    )
