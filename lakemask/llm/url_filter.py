"""URL filters that spread trust and distrust over the link graph of hosts.

Listed rules judge the pages they fit.  For all other pages the host decides: trust flows
from hosts with allowed pages along links, distrust flows backwards from hosts with blocked
pages to those that link there.  Each is a personalised PageRank that starts at the listed
hosts, divided by the PageRank that starts at all hosts, so both mean the same in a graph of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.llm.text import staged, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Verdict, host, start of the path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        best = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between hosts, for pages with columns host and html.

    Links with a host of their own count, and so does the tie between a host and its parent
    domain, in both directions: it joins hosts whose pages link only within the site.  Top-level
    domains join nothing, since the sites below them have different owners.
    """
    links = F.regexp_extract_all("html", F.lit(r"(?i)\b(?:href|src)\s*=\s*[\"']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"), F.lit(1))
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(links)).alias("target")) \
        .withColumn("target", F.translate("target", UPPER, LOWER)).distinct()
    # a.b.c has the parent b.c.
    labels = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ties = pages.select("host").distinct().select(chain.alias("c")).select(
        F.explode(F.arrays_zip(F.slice("c", 1, F.size("c") - 1).alias("a"), F.slice("c", 2, F.size("c")).alias("b"))).alias("t"))
    up = ties.select(F.col("t.a").alias("source"), F.col("t.b").alias("target"))
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return linked.unionByName(up).unionByName(down).where("source != '' and target != '' and source != target").distinct()


def spread(edges: DataFrame, seeds: DataFrame, rounds: int = 12, follow: float = 0.85, checkpoint_every: int = 4) -> DataFrame:
    """Share (host, share) of ``seeds`` (host, weight from 0 to 1) in the PageRank that reaches each host along ``edges``.

    Two ranks move together: ``part`` starts at the seeds, by their weights, and ``whole`` at every
    host.  A host starts with one unit for each of its links and divides what it has among them, so
    each link carries as much from a host with many links as from one with few.  The share of a host
    is ``part / whole`` of what its links bring, and counts by ``follow``; its own weight counts by
    the rest, or alone if no link leads there.  What ``rounds`` leave out of a rank is at most
    ``follow ** rounds`` of it.
    """
    degrees = edges.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("n"))
    start = staged(degrees.join(seeds, "host", "left").select(
        "host", "n", ((1 - follow) * F.col("n") * F.coalesce("weight", F.lit(0.0))).alias("part"),
        ((1 - follow) * F.col("n")).alias("whole")), "start")
    ranks = start
    for i in range(1, rounds + 1):
        sent = ranks.select(F.col("host").alias("source"), *[(follow * F.col(c) / F.col("n")).alias(c) for c in ("part", "whole")])
        arrived = edges.join(sent, "source").groupBy(F.col("target").alias("host")).agg(
            F.sum("part").alias("part"), F.sum("whole").alias("whole"))
        if i == rounds:
            break
        # Hosts without links of their own pass nothing on.
        ranks = start.join(arrived.select("host", F.col("part").alias("_part"), F.col("whole").alias("_whole")), "host", "left").select(
            "host", "n", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0.0))).alias(c) for c in ("part", "whole")])
        if i % checkpoint_every == 0:
            ranks = staged(ranks, "ranks")
    own = F.coalesce("weight", F.lit(0.0))
    linked = follow * F.col("part") / F.col("whole") + (1 - follow) * own
    return arrived.join(seeds, "host", "full").select("host", F.coalesce(linked, own).alias("share"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, threshold: float = 0.25) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to pages with columns url and html.

    A host starts with the shares of its pages that the rules allow and block, and both spread from
    there as shares from 0 to 1.  A page without a rule is blocked where its host has more distrust
    than trust by over ``threshold``.  Hosts that neither reached are allowed, like pages without a host.
    Columns of ``pages`` with the name of an added one are replaced, all others kept.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.withColumn("host", host).withColumn("path", path).withColumn(
        "_rule", matching_rule(F.col("host"), F.col("path"), rules)).drop("trust", "distrust")
    edges = staged(host_edges(judged), "links")
    listed = staged(judged.where("host != ''").groupBy("host").agg(
        *[(F.count_if(F.col("_rule.verdict") == v) / F.count("*")).alias(v) for v in ("allow", "block")]), "hosts")

    def seeds(verdict: str) -> DataFrame:
        return listed.where(F.col(verdict) > 0).select("host", F.col(verdict).alias("weight"))

    trust = spread(edges, seeds("allow")).withColumnRenamed("share", "trust")
    backwards = edges.select(F.col("target").alias("source"), F.col("source").alias("target"))
    distrust = spread(backwards, seeds("block")).withColumnRenamed("share", "distrust")
    known = staged(trust.join(distrust, "host", "full").withColumnRenamed("host", "_host"), "trust")
    found = judged.join(known, F.col("host") == F.col("_host"), "left").drop("_host").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return found.withColumn("rule", F.col("_rule.rule")).withColumn(
        "verdict", F.coalesce("_rule.verdict", by_host)).drop("_rule")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return judge_pages(pages).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
