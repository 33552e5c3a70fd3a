"""URL filtering by rules and by the reputation of hosts.

A host's reputation is the share of good pages it serves. Few pages of most hosts are labelled, so
each host's share is shrunk towards that of its registered domain, this one towards that of the
suffix, and this towards that of all pages, each through a beta-binomial prior whose strength is
estimated from how much the members of the level differ."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import durable

# Standard deviations between the posterior mean and the bound that is judged.
BOUND = 1.645
LEAST_GOOD = 0.5
# A prior counts as much as this many pages at least and at most.
STRENGTH = (1.0, 1000.0)
# Suffixes of two labels below which domains are registered; all others have one label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp",
                 "ne.jp", "or.jp", "com.br", "co.in", "co.nz", "co.za", "com.cn", "com.mx", "com.tr")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty without ``://`` or url."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The verdict and name of the longest rule that fits, as a struct; null if none does."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"),
                                    F.lit(r.name).alias("rule"))).otherwise(out)
    return out


def domain_levels(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix of a host; a host of one label is both itself."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    long = F.when(F.size(labels) >= 2, two.isin(*LONG_SUFFIXES)).otherwise(False)
    tail = lambda n: F.when(F.size(labels) > n, F.array_join(F.slice(labels, -n, n), ".")).otherwise(
        F.array_join(labels, "."))
    return F.when(long, tail(3)).otherwise(tail(2)), F.when(long, tail(2)).otherwise(tail(1))


def _shrunk(children: DataFrame) -> DataFrame:
    """``children`` (``n`` labelled pages, ``good`` of them good, and the parent's mean as ``up``)
    with the posterior ``mean`` of the good share and its ``weight`` in pages.

    The prior's strength s comes from how far the children's shares lie from their parents': beside
    the variance p(1-p)/n of chance, a beta-binomial share varies by 1 + (n-1)/(s+1) times that."""
    p = F.least(F.greatest(F.col("up"), F.lit(1e-3)), F.lit(1 - 1e-3))
    excess = (F.col("good") - F.col("n") * p) ** 2 / (F.col("n") * p * (1 - p)) - 1
    spread = children.where("n > 1").agg(F.sum(excess) / F.sum(F.col("n") - 1)).first()[0]
    s = STRENGTH[1] if not spread or spread <= 0 else min(max(1 / spread - 1, STRENGTH[0]),
                                                          STRENGTH[1])
    weight = F.col("n") + s
    return children.withColumn("mean", (F.col("up") * s + F.col("good")) / weight).withColumn(
        "weight", weight).drop("up", "n", "good")


def reputations(pages: DataFrame, bound: float = BOUND) -> DataFrame:
    """One row per host of ``pages`` (``host``, and ``good``: 1, 0 or null for a page without a
    label) with the posterior ``mean`` of its share of good pages and ``upper``, the bound that lies
    ``bound`` standard deviations above. A host without labels has its domain's mean, and where
    nothing at all is labelled every host has mean 0.5."""
    domain, suffix = domain_levels(F.col("host"))
    hosts = durable(pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(
        F.sum("good"), F.lit(0)).alias("good")).withColumns({"domain": domain, "suffix": suffix}))
    both = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    n, good = hosts.agg(*both).first()
    overall = good / n if n else 0.5
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*both).withColumn("up", F.lit(overall)))
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*both).join(
        suffixes.select("suffix", F.col("mean").alias("up")), "suffix"))
    own = _shrunk(hosts.drop("suffix").join(
        domains.select("domain", F.col("mean").alias("up")), "domain"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return own.select("host", "mean", (F.col("mean") + bound * deviation).alias("upper"))


def judge_urls(pages: DataFrame, rules: list[Rule], bound: float = BOUND,
               least_good: float = LEAST_GOOD) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``, and ``good``: 1, 0 or null).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``),
    ``reputation`` and ``upper``. The longest rule that fits decides. Without one, the url is blocked
    when even the upper bound of its host's share of good pages is below ``least_good``, so a
    host is blocked on evidence and not for lack of it. Urls that are null or have no ``://`` have
    an empty host, which is judged like any other. Repeated rows are judged each."""
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"), "good")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return (placed.join(reputations(placed, bound), "host").withColumn("_r", found)
            .select("page_id", "host", "path", F.col("_r.rule").alias("rule"),
                    F.coalesce("_r.verdict", by_host).alias("verdict"),
                    F.col("mean").alias("reputation"), "upper"))
