"""URL filter: explicit rules first, then trust and distrust spread over the host graph.

Trust starts at hosts with pages that an allow rule fits and follows links; distrust starts
at hosts with pages that a block rule fits and follows links backwards, since a host answers
for what it links to.  Both are personalised PageRank, computed with DataFrame operations
alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.sources.storage import materialize, new_run_path

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Hosts of absolute and protocol-relative links; links within a host say nothing about others.
LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def _lowered(text: Column) -> Column:
    return F.translate(text, CAPITALS, SMALL)


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    on_host = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
    return on_host & F.startswith("path", F.lit(slash + path))


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges ``src, dst, weight`` between hosts of ``pages(host, html)``.

    A host links to the hosts its pages link to, and it and its parent domain vouch for each
    other once, so that the subdomains of a site share a reputation.  Parents of one label
    (such as ``com``) belong to nobody and are left out.
    """
    found = (
        pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1)).alias("to"))
        .select(F.col("host").alias("src"), _lowered(F.col("to")).alias("dst"))
    )
    labels = F.split("host", r"\.")
    families = (
        pages.select("host").distinct().where(F.size(labels) > 2)
        .select(F.explode(F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda k: F.struct(
            F.array_join(F.slice(labels, k, F.size(labels)), ".").alias("child"),
            F.array_join(F.slice(labels, k + 1, F.size(labels)), ".").alias("parent"),
        ))).alias("pair")).select("pair.child", "pair.parent").distinct()
    )
    both = families.union(families.select("parent", "child"))
    return (
        found.union(both).where("src <> '' and dst <> '' and src <> dst")
        .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    )


def spread_reputation(links: DataFrame, seeds: DataFrame, folder: str, damping: float, rounds: int) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` holds ``host, trust, distrust``, each summing to 1.  Rank that reaches a host
    without links onward ends there.  Returns ``host, trust, distrust``.
    """
    links = materialize(links, f"{folder}/links")
    sent = links.groupBy("src").agg(F.sum("weight").alias("total"))
    received = links.groupBy("dst").agg(F.sum("weight").alias("total"))
    flows = materialize(
        links.join(sent, "src").select(
            F.lit(True).alias("good"), F.col("src").alias("host"), F.col("dst").alias("to"), (F.col("weight") / F.col("total")).alias("share"))
        .union(links.join(received, "dst").select(F.lit(False), "dst", "src", F.col("weight") / F.col("total"))),
        f"{folder}/flows",
    )
    start = materialize(
        seeds.select("host", F.explode(F.array(
            F.struct(F.lit(True).alias("good"), F.col("trust").alias("rank")),
            F.struct(F.lit(False).alias("good"), F.col("distrust").alias("rank")),
        )).alias("s")).select("s.good", "host", "s.rank").where("rank > 0"),
        f"{folder}/seeds",
    )
    ranks = start
    for k in range(1, rounds + 1):
        moved = flows.join(ranks, ["good", "host"]).select("good", F.col("to").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
        ranks = moved.union(start.withColumn("rank", F.col("rank") * (1 - damping))).groupBy("good", "host").agg(F.sum("rank").alias("rank"))
        if k % 4 == 0 or k == rounds:  # a short plan, and little to repeat after a loss
            ranks = materialize(ranks, f"{folder}/ranks-{k}")
    side = lambda good: F.round(F.sum(F.when(F.col("good") == good, F.col("rank")).otherwise(0.0)), 12)
    return ranks.groupBy("host").agg(side(True).alias("trust"), side(False).alias("distrust"))


def judge_urls(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], damping: float = 0.85, rounds: int = 12, tolerance: float = 1.0
) -> DataFrame:
    """Allows or blocks every page of ``pages(page_id, url, html)`` by its address.

    A rule is ``host/path``; it fits the host and its subdomains where the url's path starts
    with the rule's, and the longest one wins.  Elsewhere a host is blocked when its distrust
    exceeds ``tolerance`` times its trust.  Returns one row per input row: ``page_id, host,
    path, rule, verdict, trust, distrust``.

    A url that is null or lacks ``://`` has an empty host and path and is allowed, as is a
    host without evidence or with a tie.  Null html has no links.  Without any rule that fits
    everything is allowed.  Repeated pages count as often as they occur.
    """
    folder = new_run_path(pages.sparkSession, "url-trust")
    part = lambda k: F.coalesce(F.regexp_extract("url", ADDRESS, k), F.lit(""))
    rows = pages.select("page_id", _lowered(part(1)).alias("host"), part(2).alias("path"), "html")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, answer in sorted([(r, "allow") for r in allow] + [(r, "block") for r in block], key=lambda x: len(x[0])):
        rule, verdict = F.when(_fits(text), text).otherwise(rule), F.when(_fits(text), answer).otherwise(verdict)
    ruled = rows.withColumn("rule", rule).withColumn("ruling", verdict)

    hosts = ruled.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("ruling", F.lit("")) == "allow").cast("double")).alias("good"),
        F.avg((F.coalesce("ruling", F.lit("")) == "block").cast("double")).alias("bad"),
    )
    hosts = materialize(hosts, f"{folder}/hosts")
    totals = hosts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    seeds = hosts.select("host", (F.col("good") / (totals.good or 1.0)).alias("trust"), (F.col("bad") / (totals.bad or 1.0)).alias("distrust"))
    known = spread_reputation(host_links(rows.select("host", "html")), seeds, folder, damping, rounds)
    own = F.when(F.col("distrust") > F.col("trust") * tolerance, "block").otherwise("allow")
    return ruled.drop("html").join(known, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", own).alias("verdict"), "trust", "distrust"
    )
