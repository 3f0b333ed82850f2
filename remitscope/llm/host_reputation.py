"""URL filtering by host reputation.

A host's share of bad pages is estimated from labelled pages.  Few labels say little, so
each level borrows from the one above: the suffix (``org``) from all pages, the registered
domain (``example.org``) from its suffix, the host from its domain.  Each is a
beta-binomial posterior whose prior has the parent's mean and a strength fitted to how
much hosts really differ.  A host is blocked only when even the lower bound of its bad
share is above what is tolerated, so hosts with little evidence are left alone.  Explicit
rules come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.llm.tables import stored

#: Common suffixes of two labels under which anyone can register a domain.
SUFFIXES = """
ac.jp ac.kr ac.nz ac.uk ac.za blogspot.com co.id co.il co.in co.jp co.ke co.kr co.nz co.th co.uk co.za com.ar com.au com.bd
com.br com.cn com.co com.eg com.hk com.mx com.my com.ng com.pe com.ph com.pk com.pl com.sa com.sg com.tr com.tw com.ua com.vn
edu.au edu.cn github.io gitlab.io go.jp gov.au gov.br gov.cn gov.in gov.uk ltd.uk me.uk ne.jp net.au net.br net.cn net.nz net.uk
netlify.app or.jp or.kr org.au org.br org.cn org.hk org.in org.nz org.tw org.uk org.za pages.dev plc.uk sch.uk vercel.app
""".split()
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits, and its verdict; null when none does.

    A rule holds for its host and all subdomains where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        of, slash, start = text.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _content(text: Column, *blank: Column) -> Column:
    """A hash of the whole text without white space; ``blank`` tells texts without anything else apart."""
    plain = F.regexp_replace(text, r"\s+", "")
    return F.xxhash64(plain, *(F.when(plain == "", b) for b in blank))


def article_text(html: Column) -> Column:
    """What a page's article says below its heading, without markup; empty without an article."""
    text = F.regexp_extract(html, r"(?is)<article\b[^>]*>(.*?)</article\s*>", 1)
    text = F.regexp_replace(text, r"(?is)<h1\b.*?</h1\s*>|<[^>]*>", "")
    for mark, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(mark), F.lit(sign))
    return text


def labelled_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """url and ``bad`` (0 or 1) of the pages whose article is the text of a labelled document.

    Whole texts are compared, white space aside.  A document is bad when it is toxic or of
    low quality; where documents with the same text disagree, the majority counts.
    """
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    known = labels.where("quality is not null or toxic is not null").select("doc_id", bad.alias("bad"))
    known = docs.where(F.col("text").rlike(r"\S")).select("doc_id", _content(F.col("text")).alias("content")).join(known, "doc_id")
    known = known.groupBy("content").agg((F.avg("bad") > 0.5).cast("int").alias("bad"))
    # pages without an article match nothing, and don't meet in one place for it
    own = _content(article_text(F.col("html")), F.concat(F.lit("blank "), F.coalesce("url", F.lit(""))))
    return pages.select("url", own.alias("content")).join(known, "content").select("url", "bad")


def _posterior(bad: Column, seen: Column, mean: Column, strength: float) -> Column:
    return (bad + strength * mean) / (seen + strength)


def host_reputations(outcomes: DataFrame, bound: float = 1.645) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Bad shares for hosts, domains and suffixes, each with ``share`` and ``low`` (its lower bound), and for all pages."""
    host = host_of(F.col("url"))
    hosts = outcomes.select(host.alias("host"), "bad").groupBy("host").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("seen"))
    hosts = stored(hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host"))), "host-outcomes")
    # spread between hosts beyond chance, by moments: the smaller it is, the stronger the priors
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen"), F.count(F.lit(1)).alias("hosts")).first()
    mean = ((total["bad"] or 0) + 0.5) / ((total["seen"] or 0) + 1)
    chance = mean * (1 - mean)
    part = F.col("bad") / F.col("seen") - mean
    spread = hosts.agg(F.sum(F.col("seen") * part * part).alias("s")).first()["s"] or 0.0
    within = max((total["seen"] or 0) - total["hosts"], 1)
    extra = max(spread - total["hosts"] * chance, 0.0) / within
    strength = min(max(chance / extra - 1 if extra else 1000.0, 2.0), 1000.0)

    def level(key: str, above: DataFrame | None, parent: str | None) -> DataFrame:
        sums = hosts.groupBy(key, *([parent] if parent else [])).agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen"))
        prior = F.lit(mean)
        if above is not None:
            sums, prior = sums.join(above.select(parent, F.col("share").alias("prior")), parent), F.col("prior")
        share, size = _posterior(F.col("bad"), F.col("seen"), prior, strength), F.col("seen") + strength
        sums = sums.withColumn("share", share)
        low = F.col("share") - bound * F.sqrt(F.col("share") * (1 - F.col("share")) / (size + 1))
        return stored(sums.select(key, "share", low.alias("low")), f"{key}-reputation")

    suffixes = level("suffix", None, None)
    domains = level("domain", suffixes, "suffix")
    return level("host", domains, "domain"), domains, suffixes, mean


def suffix_of(host: Column) -> Column:
    """What a host's registered domain is registered under, such as ``org`` or ``co.uk``."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain of a host: its suffix and one more label."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def url_verdicts(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], tolerated: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, bad_share.

    ``outcomes`` has url and bad (0 or 1) of labelled pages.  The longest fitting rule
    decides; otherwise a page is blocked when the lower bound of its host's bad share is
    above ``tolerated``: by default, when surely most of its pages are bad.  A value near the
    overall bad share would block ordinary hosts by chance.  Hosts without labels take their domain's estimate, then their
    suffix's.  A null url, or one without ``://``, has an empty host and path and is judged
    by the estimates alone.  Repeated rows get equal verdicts.  Without outcomes nothing is
    blocked except by rule.
    """
    hosts, domains, suffixes, mean = host_reputations(outcomes)
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    levels = [(hosts, "host", F.col("host")), (domains, "domain", domain_of(F.col("host"))), (suffixes, "suffix", suffix_of(F.col("host")))]
    for table, name, key in levels:
        table = table.toDF(f"_{name}", f"_{name}_share", f"_{name}_low")
        rows = rows.join(table, key == F.col(f"_{name}"), "left")
    share = F.coalesce("_host_share", "_domain_share", "_suffix_share", F.lit(mean))
    low = F.coalesce("_host_low", "_domain_low", "_suffix_low", F.lit(0.0))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(low > tolerated, F.lit("block")).otherwise(F.lit("allow"))
    return rows.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), share.alias("bad_share"))
