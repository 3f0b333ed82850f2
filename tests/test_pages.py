"""Page reading on made-up pages: containers, element ids, label pairing and layout parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitscope.functions.html import quote_elements
from remitscope.operators.pages import pair_labels, parse_form_quotes, parse_summary_quotes, summary_text

# Made-up label/value page with the clutter real pages carry: scripts, entities,
# an unclosed tag, a second container that must be ignored.
LABELLED_PAGE = """<html><head><script>var s = "<div class='preset--light'>fake</div>";</script></head>
<body><div class="card preset--light">
<div>You send exactly</div>
<div>1,000 USD</div>
<div>  Our fee </div>
<div>–</div>
<div>7.42&nbsp;USD</div>
<div>Total amount we&rsquo;ll convert</div>
<div>x</div>
<div>83.1234</div>

<p>unclosed
<div>Recipient gets</div>
<div>INR</div>
<div>Get started</div>
</div><div class="preset--light">second container</div></body></html>"""

# Made-up summary page; the amounts hold no-break spaces.
SUMMARY_PAGE = (
    '<section class="trxn-summary sum-wid-ff"><span>Exchange Rate2</span><span>1.00&nbsp;EUR = 331.4125 LKR</span>'
    "<span>Transfer amount</span><span>1,000.00 EUR</span><span>Transfer fee2</span><span>+ 4.50 EUR</span></section>"
)

# Made-up form page: the strike fee element is present but empty, an id repeats.
FORM_PAGE = (
    '<form><input id="input-estimate_details_sender_field" value="25,000.00">'
    '<span id="label_estimate_details_exchangeRate">1 MYR = 28.1327 NPR</span>'
    '<span id="label_estimate_details_exchangeRate">1 MYR = 99 NPR</span>'
    '<span id="label_estimate_details_strike_fees_value"></span>'
    '<span id="text_estimate_details_fees">100.50&nbsp;0.00 MYR</span></form>'
)


def test_labelled_container_lines():
    parts = quote_elements(LABELLED_PAGE)
    assert parts["labelled_text"].split("\n") == [
        "You send exactly", "1,000 USD", "Our fee", "–", "7.42\u00a0USD",
        "Total amount we’ll convert", "x", "83.1234", "unclosed", "Recipient gets", "INR", "Get started",
    ]
    assert parts["summary_text"] == "error"
    assert parts["sender_value"] is None and parts["rate_text"] is None


def test_summary_container_text():
    assert quote_elements(SUMMARY_PAGE)["summary_text"] == (
        "Exchange Rate21.00 EUR = 331.4125 LKRTransfer amount1,000.00 EURTransfer fee2+ 4.50 EUR"
    )
    assert quote_elements(SUMMARY_PAGE)["labelled_text"] == ""


def test_form_elements_absent_empty_and_repeated():
    parts = quote_elements(FORM_PAGE)
    assert parts["sender_value"] == "25,000.00"
    assert parts["rate_text"] == "1 MYR = 28.1327 NPR"
    assert parts["strike_fee"] == ""
    assert parts["fee_text"] == "100.50 0.00 MYR"
    assert parts["fee_value"] is None
    assert quote_elements(None) is None


def test_pair_labels_example(spark):
    # The documented example with labels A, B, C: z A 1 q B A 2 C.
    df = spark.createDataFrame([(["z", "A", "1", "q", "B", "A", "2", "C"],)], "tokens array<string>")
    pairs, extras = pair_labels("tokens", labels=("A", "B", "C"))
    row = df.select(pairs.alias("p"), extras.alias("e")).first()
    assert [(p["k"], p["v"]) for p in row["p"]] == [("A", "1"), ("B", ""), ("A", "2"), ("C", "")]
    assert row["e"] == ["z", "q"]


def test_summary_quotes(spark):
    text = quote_elements(SUMMARY_PAGE)["summary_text"]
    discounted = "Exchange Rate2330.00 EUR1.00 EUR = 331.4125 LKRTransfer amount500.00 EUR9.99 EURTransfer fee2+ 0.00 EUR Discount"
    df = spark.createDataFrame([(text,), (discounted,), ("error",)], "t string")
    got = [tuple(r) for r in df.select(parse_summary_quotes(summary_text("t")).alias("q")).select("q.*").collect()]
    assert got == [("1,000.00", "331.4125", "4.50"), ("500.00", "330.00", "9.99"), (None, None, None)]


def test_form_quotes_fee_fallback_by_presence(spark):
    schema = "sender_value string, rate_text string, strike_fee string, fee_text string, fee_value string"
    rows = [
        ("25,000.00", "1 MYR = 28.1327 NPR", None, "100.50 0.00 MYR", "3"),  # fee text wins over value
        (" 500 ", "1 USD=83.5 INR", "", "9 USD", "3"),                         # empty strike fee is present
        ("100", "no rate here", None, "no amount", "3"),                        # present but unmatched: null
        ("100", None, None, None, "2.5"),                                       # value when no text
        (None, None, None, None, None),                                          # nothing: sentinels
    ]
    df = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in df.select(parse_form_quotes().alias("q")).select("q.*").collect()]
    assert got == [
        ("25,000.00", "28.1327", "100.50"),
        ("500", "83.5", ""),
        ("100", None, None),
        ("100", "Error", "2.5"),
        (None, "Error", "Error"),
    ]


def test_page_parts_udf_matches_the_function(spark):
    from remitscope.functions.html import page_parts

    pages = [LABELLED_PAGE, SUMMARY_PAGE, FORM_PAGE, None]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r["p"] for r in df.select(page_parts(F.col("html")).alias("p")).collect()]
    for row, page in zip(got, pages):
        want = quote_elements(page)
        if want is None:
            assert all(v is None for v in row.asDict().values())
        else:
            assert row.asDict() == want
