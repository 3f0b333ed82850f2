"""Quote CSV files as scraping runs leave them, in two layouts.

Older files hold seven named columns; newer ones put the row index first, under an empty
heading.  A folder may mix both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope.functions.timestamps import parse_local_timestamp
from remitscope.operators.sizing import broadcast_if_small
from remitscope.storage import stored

FIELDS = ("country_send", "country_receive", "company_name", "ticket_size", "timestamp", "fx_rate_3", "service_fee")


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the quote files in ``path``: file, row_index, the seven fields.

    Values stay text as written, commas and line breaks in quotes included; empty fields
    are null.  ``timestamp`` is typed, null when it has neither known format.  Each file's
    heading tells its layout.  Columns that the folder names carry (``name=value``) are kept.
    The files are parsed once; headings and lines are told apart in the stored result.
    """
    wide = [f"_{i}" for i in range(len(FIELDS) + 1)]
    reader = spark.read.options(header="false", multiLine="true", escape='"', quote='"')
    named = [c for c in reader.csv(path).columns if not c.startswith("_c")]
    columns = ", ".join(f"{c} string" for c in (*wide, *named))
    lines = reader.schema(columns).csv(path).withColumn("file", F.col("_metadata.file_path"))
    lines = lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in wide})
    lines = stored(lines, "quote_files")
    starts = [F.coalesce((F.col(wide[i]) == FIELDS[0]) & (F.col(wide[i + 1]) == FIELDS[1]), F.lit(False)) for i in (0, 1)]
    newer = lines.where(starts[1]).select("file", F.lit(1).alias("_shift")).distinct()
    body = lines.where(~starts[0] & ~starts[1]).join(broadcast_if_small(newer), "file", "left")
    shifted = F.col("_shift").isNotNull()
    fields = {f: F.when(shifted, F.col(wide[i + 1])).otherwise(F.col(wide[i])) for i, f in enumerate(FIELDS)}
    fields["timestamp"] = parse_local_timestamp(fields["timestamp"])
    return body.select("file", *named, F.when(shifted, F.col(wide[0])).alias("row_index"), *(c.alias(f) for f, c in fields.items()))
