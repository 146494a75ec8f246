"""Judging page addresses by rules and, where none fits, by the reputation of their host.

A host's reputation is its share of good pages among those that were labelled.
Few labels say little, so each share is shrunk towards that of the registered
domain, the domain's towards that of its suffix, and the suffix's towards that
of all pages. The weight of each prior is itself estimated from the data
(empirical Bayes with beta-binomial counts). A page passes if its host's share
of good pages is above ``MIN_GOOD`` even at the low end of the posterior.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import staged
from touchline.sources.tables import read_table

MIN_GOOD = 0.5
# Standard deviations below the posterior mean.
CAUTION = 1.64
# Suffixes of two labels under which domains are registered; all others have one label.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                 "com.mx", "com.tr", "gov.uk", "net.au", "or.jp", "org.au", "org.uk")


@dataclass(frozen=True)
class Rule:
    """A verdict for addresses under host and its subdomains whose path starts with path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; "" without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to the next ? or #; "" without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(last_two)


def _weight(children: DataFrame) -> float:
    """How many observations the parent's share is worth to its children, by the method of moments.

    children has n labelled pages, good of them good, and the parent's share
    mean. The more the children's shares scatter beyond what n draws would, the
    less the parent counts.
    """
    expected = F.col("n") * F.col("mean") * (1 - F.col("mean"))
    row = children.where("n > 1").agg(
        F.sum(F.pow(F.col("good") - F.col("n") * F.col("mean"), 2) - expected).alias("excess"),
        F.sum(expected * (F.col("n") - 1)).alias("most")).first()
    if not row["most"]:
        return 1.0
    correlation = min(max(row["excess"] / row["most"], 1e-4), 0.5)
    return 1 / correlation - 1


def host_reputation(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(host, n, good, share, low) for every host of pages (host, good).

    good is 1 or 0, or NULL for pages without a label. share is the posterior
    mean of the share of good pages and low its bound. Hosts without labels
    have their domain's share.
    """
    counts = staged(spark, pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
                    .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}), "host_counts")
    total = counts.agg(F.sum("n"), F.sum("good")).first()
    parents = counts.select(F.lit("").alias("all")).distinct().withColumn(
        "mean", F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2)))
    above = "all"
    for level in ("suffix", "domain", "host"):
        up = F.lit("").alias("all") if above == "all" else F.col(above)
        below = counts.groupBy(level, up).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        below = staged(spark, below.join(parents.select(above, "mean"), above), f"{level}_counts")
        weight = _weight(below)
        parents = below.withColumn("seen", F.col("n") + weight).withColumn(
            "mean", (F.col("good") + weight * F.col("mean")) / F.col("seen"))
        above = level
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("seen") + 1))
    return parents.select("host", "n", "good", F.col("mean").alias("share"), (F.col("mean") - CAUTION * deviation).alias("low"))


def judge_urls(spark: SparkSession, pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, good_share, good_low) for every row of pages (page_id, url).

    outcomes has (page_id, good): 1 or 0 for labelled pages. Of the rules that
    fit, the longest decides. An address without :// has an empty host, which
    is judged like any other host. Repeated pages keep a row each.
    """
    known = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    reputation = staged(spark, host_reputation(spark, known.join(labelled, "page_id", "left")), "reputation")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("low") >= MIN_GOOD, "allow").otherwise("block")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return known.join(reputation, "host").select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), F.col("share").alias("good_share"),
        F.col("low").alias("good_low"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, good) from document labels: the last number in a page's path is the id of its document.

    A page is good if its document has quality 1 and isn't toxic.
    """
    number = F.regexp_extract(path_of(F.col("url")), r"(\d+)\D*$", 1)
    good = ((F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    return pages.select("page_id", number.try_cast("long").alias("doc_id")).join(
        labels.select("doc_id", good.alias("good")), "doc_id").select("page_id", "good")


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(spark, pages, page_outcomes(pages, read_table(spark, base, "labels")))
