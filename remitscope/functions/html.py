"""Reading quote elements out of stored pages.

Spark has no HTML parser and ``xpath`` fails on the unclosed tags real pages
carry, so this one step runs Python on the executors: a single pass of the
standard library's ``html.parser`` per page, applied in Arrow batches through a
pandas UDF.  Everything after it is Spark expressions.

Tree rules follow what a lenient parser does with broken markup: void elements
never open a scope, an end tag closes the most recent open element of its name
(and everything opened inside it), and an end tag with no open element of its
name is ignored.  Script and style contents are not text.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitscope import settings

# Executors need not have this package installed: the parser travels with the
# UDF.  Its settings are therefore bound to plain module values here.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_LABELLED_TAG, _LABELLED_CLASS = settings.LABELLED_CONTAINER
_SUMMARY_TAG, _SUMMARY_CLASS = settings.SUMMARY_CONTAINER
_SUMMARY_MISSING = settings.SUMMARY_MISSING_TEXT
_SENDER, _RATE, _STRIKE, _FEE_TEXT, _FEE_VALUE = (
    settings.FORM_SENDER_FIELD,
    settings.FORM_RATE,
    settings.FORM_STRIKE_FEE,
    settings.FORM_FEE_TEXT,
    settings.FORM_FEE_VALUE,
)

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound frame keygen menuitem spacer command image".split()
)
_RAW_TEXT = frozenset(("script", "style", "template"))

FORM_IDS = (_SENDER, _RATE, _STRIKE, _FEE_TEXT, _FEE_VALUE)

PAGE_PARTS = T.StructType(
    [
        T.StructField("labelled_text", T.StringType()),
        T.StructField("summary_text", T.StringType()),
        T.StructField("sender_value", T.StringType()),
        T.StructField("rate_text", T.StringType()),
        T.StructField("strike_fee", T.StringType()),
        T.StructField("fee_text", T.StringType()),
        T.StructField("fee_value", T.StringType()),
    ]
)


class _QuoteElements(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.open: list[tuple[int, list[str]]] = []  # (depth, text buffer)
        self.labelled: list[str] | None = None
        self.summary: list[str] | None = None
        self.by_id: dict[str, list[str]] = {}
        self.values: dict[str, str] = {}

    def _capture(self, buf: list[str]):
        self.open.append((len(self.stack), buf))

    def _element(self, tag: str, attrs, is_void: bool):
        a = {}
        for k, v in attrs:
            a.setdefault(k, v)
        cls = a.get("class") or ""
        ident = a.get("id")
        if not is_void:
            self.stack.append(tag)
        if ident in FORM_IDS and ident not in self.by_id:
            buf: list[str] = []
            self.by_id[ident] = buf
            self.values[ident] = a.get("value") or ""
            if not is_void:
                self._capture(buf)
        if is_void:
            return
        if self.labelled is None and tag == _LABELLED_TAG and _LABELLED_CLASS in cls.split():
            self.labelled = []
            self._capture(self.labelled)
        if self.summary is None and tag == _SUMMARY_TAG and " ".join(cls.split()) == _SUMMARY_CLASS:
            self.summary = []
            self._capture(self.summary)

    def handle_starttag(self, tag, attrs):
        self._element(tag, attrs, tag in _VOID)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs, True)

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            if self.stack.pop() == tag:
                break
        depth = len(self.stack)
        self.open = [(d, b) for d, b in self.open if d <= depth]

    def handle_data(self, data):
        if self.stack and self.stack[-1] in _RAW_TEXT:
            return
        for _, buf in self.open:
            buf.append(data)


def quote_elements(html: str | None) -> dict | None:
    """The quote containers and form elements of one page (None for no page)."""
    if html is None:
        return None
    p = _QuoteElements()
    p.feed(html)
    p.close()
    if p.labelled is None:
        labelled = ""
    else:
        lines = (line.strip() for line in "".join(p.labelled).split("\n"))
        labelled = "\n".join(line for line in lines if line)
    summary = _SUMMARY_MISSING if p.summary is None else "".join(p.summary)

    def text_of(ident):
        buf = p.by_id.get(ident)
        return None if buf is None else "".join(buf)

    sender = p.values.get(_SENDER) if _SENDER in p.by_id else None
    return {
        "labelled_text": labelled,
        "summary_text": summary,
        "sender_value": sender,
        "rate_text": text_of(_RATE),
        "strike_fee": text_of(_STRIKE),
        "fee_text": text_of(_FEE_TEXT),
        "fee_value": text_of(_FEE_VALUE),
    }


_EMPTY = {f.name: None for f in PAGE_PARTS.fields}


@F.pandas_udf(PAGE_PARTS)
def page_parts(html: pd.Series) -> pd.DataFrame:
    """Arrow-batched form of :func:`quote_elements`: a struct per page, null parts for no page."""
    rows = [quote_elements(h) if isinstance(h, str) else _EMPTY for h in html]
    return pd.DataFrame(rows, columns=[f.name for f in PAGE_PARTS.fields])
