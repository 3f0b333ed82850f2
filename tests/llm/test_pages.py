"""Page languages and address verdicts on small made-up pages."""

from __future__ import annotations

import re

import numpy as np
import pytest

from remitscope.llm.host_reputation import domain_of, labelled_outcomes, suffix_of, url_verdicts
from remitscope.llm.language_id import TRUST, page_languages, pair_likelihoods, visible_text

PAGES = "page_id long, url string, html string, host string, bad string"
TEXT = {"en": "the house and the water of the thing that was with them", "de": "das haus und der wald ist nicht so schön wie die stadt"}


def test_evidence_is_combined(spark):
    docs = [(i, f"{TEXT[x]} {i}", x) for i in range(40) for x in TEXT]
    page = "<html lang='{}'><script>the the the</script><p>{}</p></html>"
    rows = [(i, f"https://a.de/{i}", page.format("de", TEXT["de"]), None, None) for i in range(20)]
    rows += [(20 + i, f"https://b.com/{i}", page.format("en-GB", TEXT["en"]), None, None) for i in range(20)]
    rows += [(50, "https://a.de/x", page.format("de", ""), None, None), (51, "https://b.com/x", page.format("en", "1 2"), None, None),
             (52, "http://b.com", page.format("de", TEXT["en"]), None, None), (53, None, None, None, None), (53, None, None, None, None)]
    pages = spark.createDataFrame(rows, PAGES)
    got = page_languages(pages, spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()
    assert len(got) == len(rows)
    lang = {r.page_id: r.lang for r in got}
    assert all(lang[i] == ("de" if i < 20 else "en") for i in range(40))
    assert (lang[50], lang[51], lang[52]) == ("de", "en", "en")
    assert all(0 < r.probability <= 1 for r in got)
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert {r.lang for r in page_languages(pages, none).collect()} == {"und"}
    assert page_languages(spark.createDataFrame([], PAGES), none).count() == 0


def test_a_rare_language_is_kept(spark):
    """One document in ten thousand is enough for a language to be found, however large the corpus."""
    docs = spark.range(20_000).selectExpr("id AS doc_id", f"concat('{TEXT['en']} ', id) AS text", "'en' AS lang")
    docs = docs.unionByName(spark.createDataFrame([(-1, TEXT["de"], "de"), (-2, TEXT["de"], "de")], docs.schema))
    langs, likely = pair_likelihoods(docs, sample=200)
    assert langs == ["de", "en"] and likely.shape == (2, 1 << 16)
    pages = spark.createDataFrame([(i, f"http://h{i}.org/", f"<p>{TEXT[x] * (1 + 3000 * (i == 2))}</p>", None, None) for i, x in enumerate(("de", "en", "de"))], PAGES)
    assert {r.page_id: r.lang for r in page_languages(pages, docs).collect()} == {0: "de", 1: "en", 2: "de"}


def test_fusion_of_evidence_matches_plain_sums(spark):
    """Probabilities against the same formulas worked out page by page."""
    docs = spark.createDataFrame([(i, f"{TEXT[x]} {i}", x) for i in range(30) for x in TEXT], "doc_id long, text string, lang string")
    html = "<html lang={}><p>{}</p></html>"
    rows = [(i, f"http://{'ab'[i % 2]}.x.{('de', 'org')[i % 3 == 0]}/", html.format(("de", "en")[i % 4 == 0], TEXT["de" if i % 5 else "en"][: 3 + i]), None, None) for i in range(24)]
    langs, likely = pair_likelihoods(docs)
    keys, texts = [], []
    for _, url, page, *_ in rows:
        host = url[7:-1]
        keys.append((host, host.split(".", 1)[1], host.rsplit(".")[-1], page[11:13]))
        raw = np.frombuffer(re.sub(r"[\W\d_]+", " ", visible_text(page).lower()).encode(), np.uint8).astype(int)
        texts.append(likely[:, raw[:-1] * 256 + raw[1:]].sum(axis=1) * TRUST)
    texts = np.array(texts)
    p = np.exp(texts - texts.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    overall = (p.sum(axis=0) + 1) / (p.sum() + len(langs))
    expected = {}
    for i, own in enumerate(keys):
        host, domain, suffix, declared = (sum(p[j] for j, k in enumerate(keys) if j != i and k[n] == own[n]) for n in range(4))
        smooth = [(x + 5 * overall) / (np.sum(x) + 5) for x in (domain, suffix, declared)]
        log = texts[i] + np.log((host + 5 * smooth[0]) / (np.sum(host) + 5)) + sum(np.log(s / overall) for s in smooth[1:])
        share = np.exp(log - log.max())
        expected[i] = langs[int(log.argmax())], 1 / share.sum()
    got = {r.page_id: (r.lang, r.probability) for r in page_languages(spark.createDataFrame(rows, PAGES), docs).collect()}
    assert {i: x[0] for i, x in got.items()} == {i: x[0] for i, x in expected.items()}
    assert [got[i][1] for i in range(24)] == pytest.approx([expected[i][1] for i in range(24)], rel=1e-6)


def test_visible_text():
    assert visible_text("<p>a&amp;b</p><style>p{}</style><!-- <p>no</p> -->c").split() == ["a&b", "c"]


def test_pages_take_the_label_of_their_whole_text(spark):
    start = "The same first sixty characters open both of these two texts,"
    docs = [(1, f"{start} good & well."), (2, f"{start} bad <b>."), (3, "Short\nheading, then\n\nmore text"), (4, f"{start} no label."), (5, " ")]
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, None), (5, 0, 1)]
    page = "<html><h1>Site</h1><p>menu</p><article class='x'><h1>{}</h1><p><b>{}</article><footer>end</footer></html>"
    texts = {"a": (start, f"{start} good &amp; well."), "b": (start, f"{start} bad <i>&lt;b&gt;</i>."), "c": ("Short", "Short<br>heading, then</p><p>more text"),
             "d": (start, f"{start} no label."), "e": ("", "")}
    rows = [(i, u, page.format(*t), None, None) for i, (u, t) in enumerate(texts.items())]
    rows += [(9, "f", "<p>no article</p>", None, None), (9, None, "", None, None), (9, "g", None, None, None)]
    pages = spark.createDataFrame(rows, PAGES)
    got = labelled_outcomes(pages, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == [("a", 0), ("b", 1), ("c", 1)]


def test_an_average_host_is_not_blocked(spark):
    seen = [(f"http://h{h}.com/{i}", int(i % 100 < 26)) for h in range(3) for i in range(3000)]
    outcomes = spark.createDataFrame(seen, "url string, bad int")
    pages = spark.createDataFrame([(1, "http://h1.com/x", None, None, None)], PAGES)
    assert [r.verdict for r in url_verdicts(pages, outcomes, {}).collect()] == ["allow"]


def test_rules_and_reputation(spark):
    rules = {"org/": "allow", "a.org/es/": "block", "a.org/en/1": "block"}
    urls = ["http://x.a.ORG/es/1?q", "http://a.org/en/12#t", "http://a.org/en/2", "http://ba.org/es/", "http://bad.com/x", "http://good.com/x",
            "http://few.com/a", "http://new.com/", "http://org", "no address", None, "http://bad.com"]
    pages = spark.createDataFrame([(i, u, None, "h", "b") for i, u in enumerate(urls)], PAGES)
    seen = [("http://bad.com/1", 1)] * 40 + [(f"http://good{i % 9}.com/1", 0) for i in range(400)] + [("http://few.com/1", 1)]
    outcomes = spark.createDataFrame(seen, "url string, bad int")
    got = {r.page_id: r for r in url_verdicts(pages, outcomes, rules).collect()}
    assert len(got) == len(urls)
    assert [got[i].rule for i in range(12)] == ["a.org/es/", "a.org/en/1", "org/", "org/", *[None] * 8]
    assert [got[i].verdict for i in range(12)] == ["block", "block", "allow", "allow", "block", "allow", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (got[0].host, got[0].path, got[10].host, got[11].path) == ("x.a.org", "/es/1", "", "")
    none = outcomes.limit(0)
    assert {r.verdict for r in url_verdicts(pages, none, {}).collect()} == {"allow"}
    assert url_verdicts(pages.limit(0), outcomes, rules).count() == 0


def test_sites_under_one_suffix_are_apart(spark):
    hosts = spark.createDataFrame([(h,) for h in ("www.a.co.uk", "b.co.uk", "x.a.org", "a.org", "co.uk", "org", "")], "h string")
    got = [tuple(r) for r in hosts.select(suffix_of(hosts.h), domain_of(hosts.h)).collect()]
    assert got == [("co.uk", "a.co.uk"), ("co.uk", "b.co.uk"), ("org", "a.org"), ("org", "a.org"), ("co.uk", "co.uk"), ("org", "org"), ("", "")]
    outcomes = spark.createDataFrame([("http://www.bad.co.uk/1", 1)] * 60 + [(f"http://s{i}.co.uk/", 0) for i in range(200)], "url string, bad int")
    pages = spark.createDataFrame([(i, u, None, None, None) for i, u in enumerate(("http://new.bad.co.uk/", "http://new.good.co.uk/"))], PAGES)
    assert {r.page_id: r.verdict for r in url_verdicts(pages, outcomes, {}).collect()} == {0: "block", 1: "allow"}


def test_estimates_borrow_from_the_level_above(spark):
    """Shares of hosts, domains and suffixes against the same posterior worked out one by one."""
    rng = np.random.default_rng(3)
    hosts = {f"{h}.{d}.{s}": rng.random() for h in ("a", "b", "c") for d in ("x", "y") for s in ("org", "co.uk")}
    seen = [(f"http://{h}/{i}", int(rng.random() < p)) for h, p in hosts.items() for i in range(int(rng.integers(1, 60)))]
    counts = {h: np.array([sum(b for u, b in seen if f"//{h}/" in u), sum(f"//{h}/" in u for u, _ in seen)]) for h in hosts}
    bad, n = sum(counts.values())
    mean = (bad + 0.5) / (n + 1)
    chance, within = mean * (1 - mean), n - len(hosts)
    extra = max(sum(c[1] * (c[0] / c[1] - mean) ** 2 for c in counts.values()) - len(hosts) * chance, 0) / within
    strength = min(max(chance / extra - 1, 2), 1000)

    def share(end: str, prior: float) -> float:
        own = sum(c for h, c in counts.items() if h.endswith(end))
        return (own[0] + strength * prior) / (own[1] + strength)

    expected = {}
    for h in hosts:
        domain, suffix = h.split(".", 1)[1], h.split(".", 2)[2]
        expected[h] = share(h, share(f".{domain}", share(f".{suffix}", mean)))
    pages = spark.createDataFrame([(i, f"http://{h}/", None, None, None) for i, h in enumerate(hosts)], PAGES)
    got = {r.host: r.bad_share for r in url_verdicts(pages, spark.createDataFrame(seen, "url string, bad int"), {}).collect()}
    assert [got[h] for h in hosts] == pytest.approx([expected[h] for h in hosts])
