"""URL filter from hand-written rules and the learned reputation of hosts.

A rule allows or blocks a host with all its subdomains below a path.  Pages that no rule
decides are judged by their host's reputation, learned from pages with a known outcome.  A host
with few such pages says little by itself, so its share of good pages is shrunk: every level
of the name (top-level suffix, registered domain, host) has a beta prior whose mean is its
parent's estimate and whose weight follows from how much its members differ.  A page is
blocked only if even the upper bound of its host's posterior is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.session import materialize
from stintlab.sources.tables import table_path


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)
#: Public suffixes of two labels, below which names are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "org.uk")
#: A host is blocked if its share of good pages is below this with near certainty.
LEAST_GOOD = 0.5
BOUND_DEVIATIONS = 1.645


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no ://."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule] = RULES) -> Column:
    """The longest rule that fits, as a struct rule, verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def levels(host: Column) -> tuple[Column, Column]:
    """The public suffix and the registered domain of a host."""
    two = F.substring_index(host, ".", -2)
    suffix = F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))
    domain = F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)
    return suffix, domain


def _prior_weight(groups: DataFrame) -> Column:
    """A one-row subquery: how many pages a prior over `groups` (good, n, mean) is worth.

    Method of moments for the beta-binomial: the less the groups' shares differ beyond what
    chance explains, the heavier the prior.  It stays between 1 and 1000 pages.
    """
    chance = F.sum(F.col("mean") * (1 - F.col("mean")))
    pairs = F.sum(F.col("n") * (F.col("n") - 1))
    # E[(good - n mean)^2] = n mean (1 - mean) (1 + (n - 1) rho), with rho = 1 / (1 + weight)
    excess = F.sum(F.pow(F.col("good") - F.col("n") * F.col("mean"), 2) - F.col("n") * F.col("mean") * (1 - F.col("mean")))
    spread = F.sum(F.col("n") * (F.col("n") - 1) * F.col("mean") * (1 - F.col("mean")))
    rho = F.when((pairs > 0) & (chance > 0), excess / spread).otherwise(1.0)
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), 1 / F.greatest(rho, F.lit(1e-3)) - 1))
    return groups.agg(weight.alias("weight")).scalar()


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's share of good pages from `outcomes` (host, good boolean).

    Returns host, domain, suffix, pages (with an outcome), estimate and upper, the upper bound.  A host
    whose outcomes are all null takes over its parent's estimate.  Rows without a host are left out.
    """
    suffix, domain = levels(F.col("host"))
    hosts = (
        outcomes.where("host is not null")
        .groupBy("host")
        .agg(F.coalesce(F.sum(F.col("good").cast("double")), F.lit(0.0)).alias("good"), F.count("good").alias("n"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "good", "n")
    )
    # Every level and its prior read these counts.
    hosts = materialize(outcomes.sparkSession, hosts, "host-outcomes")
    total = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("mean")).scalar()
    groups = hosts.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("mean", total)
    parents = _shrunk(groups).select("suffix", F.col("estimate").alias("mean"))
    groups = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    parents = _shrunk(groups.join(parents, "suffix")).select("domain", F.col("estimate").alias("mean"))
    found = _shrunk(hosts.join(parents, "domain"))
    deviation = F.sqrt(F.col("estimate") * (1 - F.col("estimate")) / (F.col("n") + F.col("weight") + 1))
    upper = F.least(F.lit(1.0), F.col("estimate") + BOUND_DEVIATIONS * deviation)
    return found.select("host", "domain", "suffix", F.col("n").alias("pages"), "estimate", upper.alias("upper"))


def _shrunk(groups: DataFrame) -> DataFrame:
    weighed = groups.withColumn("weight", _prior_weight(groups))
    estimate = (F.col("good") + F.col("weight") * F.col("mean")) / (F.col("n") + F.col("weight"))
    return weighed.withColumn("estimate", estimate)


def judge(pages: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """A verdict on the url of every row of `pages` (page_id, url).

    Returns page_id, host, path, rule (the rule that decides, else null), verdict (allow or block)
    and host_upper, the bound that decides without a rule.  The rules' own verdicts are the outcomes that
    reputation is learned from.  A null url has an empty host and path and fits no rule.  Every row
    gets a verdict of its own, repeated rows too; without rows there are none.
    """
    host, path = host_and_path("url")
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = found.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    outcomes = found.select("host", (F.col("match.verdict") == "allow").alias("good"))
    bounds = host_reputation(outcomes).select("host", F.col("upper").alias("host_upper"))
    learned = F.when(F.col("host_upper") < LEAST_GOOD, "block").otherwise("allow")
    return found.join(bounds, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", learned).alias("verdict"),
        "host_upper",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page."""
    return judge(spark.read.parquet(table_path(folder, "pages")))
