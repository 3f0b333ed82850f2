"""Offer gaps on a made-up run, checked against a plain-Python statement of the rule."""

from __future__ import annotations

from remitscope.operators.offers import corridor_offer_gaps
from remitscope.schemas import SITE_OFFERS

# Made-up dropdown reads: (run, provider, side, chosen sender, position, text).  Odd
# rows: a repeated option, a long text that is not a code, a receive list of a
# sender that is not offered, and a second run that offers nothing configured.
OFFERS = [
    ("r1", "lumen", "send", None, 0, "USD"),
    ("r1", "lumen", "send", None, 1, "EUR"),
    ("r1", "lumen", "send", None, 2, "United States"),
    ("r1", "lumen", "receive", "USD", 0, "INR"),
    ("r1", "lumen", "receive", "USD", 1, "INR"),
    ("r1", "lumen", "receive", "USD", 2, "MXN"),
    ("r1", "lumen", "receive", "EUR", 0, "PHP"),
    ("r1", "lumen", "receive", "GBP", 0, "INR"),
    ("r2", "lumen", "send", None, 0, "CAD"),
    ("r2", "lumen", "receive", "CAD", 0, "INR"),
]
# Configured pairs (send, receive); a pair with an unresolved end is ignored.
CONFIGURED = [("USD", "INR"), ("USD", "INR"), ("EUR", "NGN"), ("GBP", "INR"), (None, "INR")]


def brute_force():
    codes = [o for o in OFFERS if 1 <= len(o[5]) <= 3]
    senders = {(r, c, t) for r, c, side, _, _, t in codes if side == "send"}
    offered = {(r, c, s, t) for r, c, side, s, _, t in codes if side == "receive" and (r, c, s) in senders}
    pairs = {(s, t) for s, t in CONFIGURED if s is not None and t is not None}
    lists = {(r, c) for r, c, *_ in OFFERS}
    out = {(r, c, s, t, "not_configured") for r, c, s, t in offered if (s, t) not in pairs}
    out |= {(r, c, s, t, "not_offered") for r, c in lists for s, t in pairs if (r, c, s, t) not in offered}
    return out


def test_offer_gaps_match_brute_force(spark):
    offers = spark.createDataFrame(OFFERS, SITE_OFFERS)
    configured = spark.createDataFrame(CONFIGURED, "send_currency string, receive_currency string")
    got = {tuple(r) for r in corridor_offer_gaps(offers, configured).collect()}
    expected = brute_force()
    assert ("r1", "lumen", "USD", "MXN", "not_configured") in expected
    assert ("r1", "lumen", "GBP", "INR", "not_offered") in expected
    assert got == expected
    assert corridor_offer_gaps(offers, configured).count() == len(expected)
