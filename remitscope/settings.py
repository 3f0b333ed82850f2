"""Constants the providers' pages and the comparison rules depend on.

Values here must equal what the scraped sites print and what the comparison
method prescribes; they are kept together so a new provider is configuration.
"""

# Provider names used in the stored tables.
ANCHOR = "meridian"
LABELLED_PROVIDER = "lumen"
ROUTED_PROVIDER = "orbit"
# Report column order: the anchor first, then the scraped providers.
REPORT_PROVIDERS = ("meridian", "lumen", "orbit")

# First run of the amount pattern: digits and commas, optionally a fraction.
NUMBER_PATTERN = r"[\d,]+(\.\d+)?"

# Labels printed on label/value pages, matched exactly, in page order.
PAGE_LABELS = (
    "You send exactly",
    "Bank transfer fee",
    "Our fee",
    "Total fees",
    "Total amount we’ll convert",
    "Guaranteed rate",
    "Exchange rate",
    "Recipient gets",
    "Recipient gets approximately",
    "You could save up to",
    "Should arrive",
)

# Whole-line tokens on label/value pages that carry no value: arithmetic signs
# (the dash is U+2013) and button captions.
NOISE_TOKENS = ("+", "-", "*", "/", "=", "x", "–", "×", "÷", "Compare price", "Get started")

# Which label feeds which raw quote column on label/value pages.
LABEL_SEND = "You send exactly"
LABEL_RECEIVE = "Recipient gets"
LABEL_RECEIVE_FALLBACK = "Recipient gets approximately"
LABEL_RATE = "Total amount we’ll convert"
LABEL_FEE = "Our fee"

# Containers holding the quote on stored pages.
LABELLED_CONTAINER = ("div", "preset--light")          # class list contains
SUMMARY_CONTAINER = ("section", "trxn-summary sum-wid-ff")  # class attribute equals
SUMMARY_MISSING_TEXT = "error"

# Element ids of the form layout.
FORM_SENDER_FIELD = "input-estimate_details_sender_field"
FORM_RATE = "label_estimate_details_exchangeRate"
FORM_STRIKE_FEE = "label_estimate_details_strike_fees_value"
FORM_FEE_TEXT = "text_estimate_details_fees"
FORM_FEE_VALUE = "label_estimate_details_fees_value"

# Final-address markers of the two routed layouts, tested in this order.
SUMMARY_URL_MARKER = "start"
FORM_URL_MARKER = "estimate-details"

# Summary-layout patterns; N is an amount, C a currency code.  The literal 2
# after the captions is a footnote mark printed by the site.
_N = r"[\d.,]+"
_C = r"[A-Z]{3}"
SUMMARY_TICKET = rf"Transfer amount({_N})\s{_C}"
SUMMARY_FEE = rf"Transfer fee[\d+,]+\s({_N})\s{_C}"
SUMMARY_FEE_DISCOUNT = rf"({_N})\s{_C}Transfer fee[\d+,]+"
SUMMARY_RATE = rf"Exchange Rate2(?:({_N})\s{_C})?1\.00\s{_C}\s=\s({_N})\s{_C}"
# Form-layout patterns.
FORM_RATE_PATTERN = rf"1\s{_C}\s*=\s*({_N})"
FORM_FEE_PATTERN = rf"({_N})\s*(?:{_N})?\s*{_C}"
# Sentinel the routed provider's scraper writes for a missing element.
ERROR_SENTINEL = "Error"

# Sending countries the routed provider cannot serve (two-letter codes).
EXCLUDED_SENDERS = ("cn", "kr", "om", "kw", "ca")

# Request address of the routed provider; placeholders are filled per request.
ROUTED_REQUEST_URL = (
    "https://orbit-remit.test/{send}/en/web/send-money/start?ReceiveCountry={receive}"
    "&ISOCurrency={currency}&SendAmount={ticket}&FundsOut=BA&FundsIn=BA"
)

# Ticket requested when a currency pair has no configured corridor row.
DEFAULT_TICKET = 1000.0

# Report geometry: a block is a header row and eight attribute rows, blocks of
# one sender are ten rows apart and slots six columns apart.
REPORT_ATTRIBUTES = (
    "country_send",
    "country_receive",
    "ticket_size",
    "timestamp",
    "fx_rate_3",
    "service_fee",
    "amount_receive",
    "bps",
)
BAND_ROWS = 10
SLOT_COLUMNS = 6
# Text measured for an empty report cell when sizing columns.
EMPTY_CELL_TEXT = "None"
COLUMN_PADDING = 2

# Payment method preference tiers of the routed provider.
SUMMARY_BANK_MARKERS = ("Bank account", "Bank transfer")
SUMMARY_INSTANT_MARKER = "Instant bank transfer"
FORM_BANK_MARKER = "bank"

# Column names of the corridor workbook and its ticket columns.
TICKET_TYPES = ("ticket size 1", "ticket size 2", "ticket size 3")
