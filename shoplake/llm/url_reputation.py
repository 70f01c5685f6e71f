"""URL filter: curated rules first, then the reputation of the page's host.

Rules allow or block a domain with its subdomains, below a path. The pages
that rules decide are the labelled outcomes. For all other pages the share of
blocked outcomes on their host decides, and as most hosts have few outcomes or
none, it is estimated by empirical Bayes: the outcomes of a host are
beta-binomial around the mean of its registered domain, those of a domain
around the mean of its suffix. How strongly each level holds its children
together is fitted by moments; a suffix without outcomes is even. A page is blocked
when the lower bound of its host's posterior is above ``threshold``, so a host
is only blocked on evidence.

A NULL url, or one without ``://``, has an empty host and path and no outcome.
Repeated pages count each time; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public suffixes of two labels under which anyone can register a name.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


class Rule(NamedTuple):
    verdict: str
    domain: str
    path: str

    @property
    def name(self) -> str:
        return self.domain + self.path


def host_of(url: str = "url") -> Column:
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its name and verdict."""
    host, path = F.col("host"), F.col("path")
    cases = [F.when(((host == r.domain) | host.endswith("." + r.domain)) & path.startswith(r.path),
                    F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: len(r.name), reverse=True)]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule:string, verdict:string>"))


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _cohesion(children: DataFrame) -> float:
    """Prior weight, in outcomes, that binds children (``n``, ``blocked``) to their parent's ``mean``."""
    spread = F.col("mean") * (1 - F.col("mean"))
    found = children.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("blocked") / F.col("n") - F.col("mean"), 2)).alias("seen"),
        F.sum(spread).alias("chance"), F.sum((F.col("n") - 1) * spread).alias("most")).head()
    if not found["most"]:
        return 1.0
    alike = min(max((found["seen"] - found["chance"]) / found["most"], 0.001), 0.9)
    return 1 / alike - 1


def host_reputation(hosts: DataFrame, z: float = 1.64) -> DataFrame:
    """``host`` and ``blocked_bound`` for one row per host with its outcomes ``n`` and ``blocked``.

    The bound is the posterior mean less ``z`` posterior deviations.
    """
    hosts = hosts.withColumns({"domain": _domain(F.col("host")), "suffix": _suffix(F.col("host"))})
    sums = [F.sum("n").alias("n"), F.sum("blocked").alias("blocked")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    means = domains.groupBy("suffix").agg(*sums).select(
        "suffix", ((F.col("blocked") + 0.5) / (F.col("n") + 1)).alias("mean"), (F.col("n") + 1).alias("known"))
    for children, parent, name in ((domains, "suffix", "domain"), (hosts, "domain", "host")):
        children = children.join(means, parent)
        # A parent's mean is worth no more outcomes than it was seen in.
        weight = F.least(F.lit(_cohesion(children)), F.col("known"))
        means = children.select(name, ((F.col("blocked") + weight * F.col("mean")) / (F.col("n") + weight)).alias("mean"),
                                (F.col("n") + weight).alias("known"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("known") + 1))
    return means.select("host", (F.col("mean") - z * deviation).alias("blocked_bound"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], work: str, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``blocked_bound`` for every page.

    ``work`` is a new folder on shared storage for the outcomes per host.
    """
    judged = (pages.select("page_id", host_of().alias("host"), path_of().alias("path"))
              .withColumn("_rule", matching_rule(rules)))
    blocked = F.when(F.col("_rule.verdict") == "block", 1).when(F.col("_rule.verdict") == "allow", 0)
    (judged.groupBy("host").agg(F.count(blocked).alias("n"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked"))
     .write.parquet(work))
    reputation = host_reputation(pages.sparkSession.read.parquet(work))
    by_method = F.when(F.col("blocked_bound") > threshold, F.lit("block")).otherwise(F.lit("allow"))
    return (judged.join(reputation, "host")
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce(F.col("_rule.verdict"), by_method).alias("verdict"), "blocked_bound"))
