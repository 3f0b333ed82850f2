"""Declared schemas of the stored tables.  Nothing is read by inference."""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COUNTRIES_REF = _struct(
    ("ord", _I),
    ("name", _S),
    ("aliases", T.ArrayType(_S)),
    ("iso2", _S),
    ("numeric", _S),
    ("currencies", T.ArrayType(_S)),
)
CURRENCY_REF = _struct(("numeric", _S), ("code", _S))
ISO_CURRENCY = _struct(("iso2", _S), ("currency", _S))
NAME_OVERRIDES = _struct(("name", _S), ("currency", _S))
CORRIDOR_ROWS = _struct(
    ("row_no", _L),
    ("sheet", _S),
    ("send_name", _S),
    ("receive_name", _S),
    ("ticket_1", _D),
    ("ticket_2", _D),
    ("ticket_3", _D),
)
# Scraped quote snapshots: every value is still text.
QUOTE_SNAPSHOTS = _struct(
    ("seq", _L),
    ("run_id", _S),
    ("source_file", _S),
    ("row_index", _S),
    ("country_send", _S),
    ("country_receive", _S),
    ("company_name", _S),
    ("ticket_size", _S),
    ("timestamp", _S),
    ("fx_rate_3", _S),
    ("service_fee", _S),
)
PAGE_CAPTURES = _struct(
    ("seq", _L),
    ("run_id", _S),
    ("row_no", _L),
    ("company_name", _S),
    ("country_send", _S),
    ("country_receive", _S),
    ("ticket_size", _S),
    ("final_url", _S),
    ("captured_at", T.TimestampNTZType()),
    ("html", _S),
    ("error", _S),
)
PAY_METHODS = _struct(
    ("seq", _L),
    ("run_id", _S),
    ("layout", _S),
    ("direction", _S),
    ("pos", _I),
    ("label", _S),
    ("is_default", T.BooleanType()),
)
EVIDENCE_FILES = _struct(("path", _S), ("length", _L), ("content", T.BinaryType()))
WORKBOOKS = _struct(("path", _S), ("length", _L), ("content", T.BinaryType()))
SITE_OFFERS = _struct(
    ("run_id", _S),
    ("company_name", _S),
    ("side", _S),
    ("country_send", _S),
    ("pos", _I),
    ("text", _S),
)

TABLES = {
    "countries_ref": COUNTRIES_REF,
    "currency_ref": CURRENCY_REF,
    "iso_currency": ISO_CURRENCY,
    "name_overrides": NAME_OVERRIDES,
    "corridor_rows": CORRIDOR_ROWS,
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "page_captures": PAGE_CAPTURES,
    "pay_methods": PAY_METHODS,
    "evidence_files": EVIDENCE_FILES,
    "site_offers": SITE_OFFERS,
    "workbooks": WORKBOOKS,
}

# The seven raw quote columns every provider's scraper produces.
RAW_QUOTE_COLUMNS = (
    "country_send",
    "country_receive",
    "company_name",
    "ticket_size",
    "timestamp",
    "fx_rate_3",
    "service_fee",
)
