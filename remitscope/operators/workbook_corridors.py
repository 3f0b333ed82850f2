"""Corridors from hand-kept workbooks: columns found by heading, the unreadable set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column names and the headings they are kept under.
HEADINGS = {
    "send_name": "Sending country",
    "receive_name": "Receiving country",
    "ticket_1": "ticket size 1",
    "ticket_2": "ticket size 2",
    "ticket_3": "ticket size 3",
}
TICKETS = ("ticket_1", "ticket_2", "ticket_3")
_NUMBER = r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def plain_number(text: Column) -> Column:
    """The value of a plain decimal number, white space around it aside; null for any other text."""
    return F.when(text.rlike(_NUMBER), F.regexp_replace(text, r"(?U)\s", "").try_cast("double"))


def workbook_corridors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(corridors, rejects) from parsed workbook rows (see ``sources.workbooks``).

    A corridor sheet has all of ``HEADINGS`` in row one, in any order and among any
    others; of a repeated heading the leftmost counts.  Cells that are empty or only
    white space are blank, and rows blank under all five headings are left out.

    Rejects (path, sheet_no, sheet, row_no, heading, value, reason) are files that cannot
    be read, sheets that are empty or lack a heading, and ticket cells that are no numbers.
    """
    sheet_key = ["path", "sheet_no", "sheet"]
    readable = rows.where("problem is null")
    sheets = readable.groupBy(*sheet_key).agg(F.max(F.when(F.col("row_no") == 1, F.col("cells"))).alias("header"))
    places = {f"at_{c}": F.coalesce(F.array_position("header", F.lit(h)), F.lit(0)).cast("int") for c, h in HEADINGS.items()}
    sheets = sheets.withColumns(places).withColumn("complete", F.least(*places) > 0)

    body = readable.where("row_no > 1").join(sheets.where("complete").drop("header"), sheet_key)
    cell = {c: F.get("cells", F.col(f"at_{c}") - 1) for c in HEADINGS}
    body = body.select(*sheet_key, "row_no", *(F.when(v.rlike(r"(?U)\S"), v).alias(c) for c, v in cell.items()))
    body = body.where(F.coalesce(*HEADINGS).isNotNull())
    corridors = body.withColumns({c: plain_number(F.col(c)) for c in TICKETS})

    tickets = F.array(*(F.struct(F.lit(HEADINGS[c]).alias("heading"), F.col(c).alias("value")) for c in TICKETS))
    texts = body.select(*sheet_key, "row_no", F.inline(tickets))
    no_numbers = texts.where(F.col("value").isNotNull() & plain_number(F.col("value")).isNull())
    rejects = (
        rows.where("problem is not null").select(*sheet_key, F.col("problem").alias("reason"))
        .unionByName(sheets.where("not complete").select(*sheet_key, F.lit("missing headings").alias("reason")))
        .unionByName(no_numbers.withColumn("reason", F.lit("not a number")), allowMissingColumns=True)
    )
    return corridors, rejects.select(*sheet_key, "row_no", "heading", "value", "reason")
