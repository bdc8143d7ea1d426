"""URL filter from host reputations learned with an empirical-Bayes hierarchy.

Pages whose quality is known vote on their host.  A host with few votes is
judged mostly by its registered domain, and a domain with few votes by its
suffix: at each level the votes update a beta prior whose mean is the parent's
posterior mean and whose weight is estimated from how much siblings differ.
A page is blocked only if even the lower bound of its host's posterior share
of bad pages is clearly above the share over all pages.  Explicit rules go before
the learned verdict.

Everything runs as DataFrame expressions.  Votes are summed per host before
any join, so a host with a third of all pages costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import checkpoint_root
from lakeloom.tables import read_table

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


# The last two labels of a host, or three where a country sorts its domains by purpose.
DOMAIN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)\z"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Lower-cased host with any port; empty for null or where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for null or where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _shrunk(groups: DataFrame, parent_mean: str, weakest: float, strongest: float) -> DataFrame:
    """Add the posterior ``a`` and ``b`` of each group of votes (``n``, ``bad``) under its parent's mean.

    The prior's weight is 1 / rho - 1, where rho is the moment estimate of the
    correlation of two votes within a group: one aggregated row.
    """
    m = F.col(parent_mean)
    spread = m * (1 - m)
    voted = groups.where("n > 0")
    excess, room = voted.agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - m, 2) - spread), F.sum((F.col("n") - 1) * spread)).first()
    rho = min(max((excess or 0.0) / room if room else 0.0, 1 / (strongest + 1)), 1 / (weakest + 1))
    weight = 1 / rho - 1
    return groups.withColumns({"a": weight * m + F.col("bad"), "b": weight * (1 - m) + F.col("n") - F.col("bad")})


def host_reputation(votes: DataFrame, weakest: float = 2.0, strongest: float = 200.0) -> DataFrame:
    """Posterior of the share of bad pages for each host.

    ``votes`` has a row per page with ``host`` and ``bad`` (boolean; null where
    nothing is known).  Returns ``host, n, bad, a, b, usual``: numbers of votes and of
    bad ones, and the parameters of the beta posterior.  Hosts without votes
    get what their domain and suffix say; an empty table gives an empty result.
    ``usual`` is the share of bad pages over all hosts.  A registered domain is what
    ``DOMAIN`` finds in a host, or the whole host; its suffix follows its first label.
    """
    domain = F.regexp_extract("host", DOMAIN, 0)
    counts = (votes.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.col("bad").cast("int")).alias("bad"))
              .select("host", "n", F.coalesce("bad", F.lit(0)).alias("bad"),
                      F.when(domain == "", F.col("host")).otherwise(domain).alias("domain")))
    checkpoint_root(votes.sparkSession)
    counts = counts.checkpoint()
    domains = (counts.groupBy("domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
               .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    usual = F.lit(((bad or 0) + 0.5) / ((n or 0) + 1))
    suffixes = _shrunk(suffixes.withColumn("mean", usual), "mean", weakest, strongest)
    by_suffix = suffixes.select("suffix", (F.col("a") / (F.col("a") + F.col("b"))).alias("suffix_mean"))
    domains = _shrunk(domains.join(by_suffix, "suffix"), "suffix_mean", weakest, strongest)
    by_domain = domains.select("domain", (F.col("a") / (F.col("a") + F.col("b"))).alias("domain_mean"))
    return _shrunk(counts.join(by_domain, "domain"), "domain_mean", weakest, strongest).select(
        "host", "n", "bad", "a", "b", usual.alias("usual"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, odds: float = 2.0,
                z: float = 1.645, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page by its URL.

    ``outcomes`` has ``id_col`` and ``bad`` (boolean) for pages that were
    judged, at most one row per id; it may miss pages and hold unknown ids.
    Returns a row per page: the id, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` and ``bad_share_bound``, the lower bound of the host's
    share of bad pages, ``z`` standard deviations below the posterior mean.  A host is
    blocked if the odds of a bad page at that bound are over ``odds`` times those among all pages.
    Null URLs and those without ``://`` have an empty host, which is judged like
    any other.  Repeated pages stay and each has its vote; other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("page"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    votes = urls.join(outcomes.select(F.col(id_col).alias("page"), "bad"), "page", "left")
    a, b = F.col("a"), F.col("b")
    bounds = host_reputation(votes).select(
        "host", (a / (a + b) - z * F.sqrt(a * b / (a + b + 1)) / (a + b)).alias("bad_share_bound"), "usual")
    match = matching_rule(F.col("host"), F.col("path"), rules)
    bound = F.col("bad_share_bound")
    learned = F.when(bound * (1 - F.col("usual")) > odds * F.col("usual") * (1 - bound), "block").otherwise("allow")
    return (urls.join(bounds, "host", "left").withColumn("match", match)
            .select(F.col("page").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", learned).alias("verdict"), "bad_share_bound"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Which pages are bad, from labels of the documents that their URLs number.

    The first number that is a whole path segment, bar an extension, names the
    document; it is bad if it is of low quality or toxic.  Labels that are null
    on both counts say nothing.
    """
    number = F.expr(r"try_cast(nullif(regexp_extract(path, '/([0-9]+)(?:[./]|$)', 1), '') as bigint)")
    named = pages.select("page_id", path_of(F.col("url")).alias("path")).select("page_id", number.alias("doc_id"))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad"))
    return named.join(judged, "doc_id").groupBy("page_id").agg(F.max("bad").alias("bad"))


def url_verdicts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page of ``pages`` under the default rules and the learned host reputations."""
    pages = read_table(spark, sf_dir, "pages")
    return filter_urls(pages, page_outcomes(pages, read_table(spark, sf_dir, "labels")))
