"""Keeping or blocking web pages by their URL, from written rules and from the links between hosts.

A rule names a host and a path and settles the pages below them.  The hosts of
the other pages are judged by the company they keep.  Hosts whose pages the
rules mostly allow are seeds of trust, which flows along links: good sites
seldom link to bad ones.  Hosts whose pages they mostly block are seeds of
distrust, which flows against the links: who points at bad sites is suspect.
Both flows are personalised PageRanks over the graph of hosts (Gyongyi et al.,
"Combating Web Spam with TrustRank", 2004; Krishnan and Raj, "Web Spam
Detection with Anti-Trust Rank", 2006).  A host with clearly more distrust
than trust is blocked.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import stored
from stationflow.sources.tables import load_table

DAMPING = 0.85
# What still travels after so many links is under a twentieth of the start.
LINKS_FOLLOWED = 20
# A seed keeps 0.15 of its own; a third of that in excess of trust blocks a host.
LIMIT = 0.05
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The host in the address of an anchor, which needs no scheme.
_LINKED_HOST = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (``allow`` or ``block``) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both are empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, _AFTER_SCHEME, 1)), F.regexp_extract(url, _AFTER_SCHEME, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Each pair of different hosts of which ``source`` links to ``target``, from ``host`` and ``html``."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1)), _lower))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    return links.where((F.col("source") != "") & (F.col("source") != F.col("target"))).distinct()


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of every host that either flow reaches.

    ``seeds`` has ``host`` and ``flow`` (``trust`` or ``distrust``), each seed
    starting with one.  Trust follows ``links`` from source to target,
    distrust the other way; a host shares what it passes on equally.
    """
    ways = links.select(F.lit("trust").alias("flow"), F.col("source").alias("host"), F.col("target").alias("to")).unionByName(
        links.select(F.lit("distrust").alias("flow"), F.col("target").alias("host"), F.col("source").alias("to")))
    shares = ways.groupBy("flow", "host").agg((DAMPING / F.count("*")).alias("share"))
    ways = stored(ways.join(shares, ["flow", "host"]), "host-links")
    travelling = stored(seeds.select("flow", "host", F.lit(1 - DAMPING).alias("mass")), "host-mass")
    arrived = travelling
    for _ in range(LINKS_FOLLOWED):
        moved = travelling.join(ways, ["flow", "host"]).groupBy("flow", F.col("to").alias("host"))
        travelling = stored(moved.agg(F.sum(F.col("mass") * F.col("share")).alias("mass")), "host-mass")
        if travelling.isEmpty():
            break
        arrived = arrived.unionByName(travelling)
    return arrived.groupBy("host").agg(*(
        F.sum(F.when(F.col("flow") == flow, F.col("mass")).otherwise(0.0)).alias(flow) for flow in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; its other columns are left
    out.  Where no rule fits, ``rule`` is null and the host's trust and
    distrust decide.  Pages without a host, and hosts that neither flow
    reaches, are allowed.  Repeated rows stay, each with its own result, and
    null or empty html has no links.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parted.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))

    mostly = ruled.where(F.col("host") != "").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    flow = F.when(F.col("allowed") > 0.5, "trust").when(F.col("blocked") > 0.5, "distrust")
    reached = propagate(mostly.select("host", flow.alias("flow")).where(F.col("flow").isNotNull()), host_links(parted))
    # Stored, so that the join can split a host with very many pages over several tasks.
    bad = stored(reached.where(F.col("distrust") - F.col("trust") >= LIMIT).select("host", F.lit("block").alias("by_links")), "bad-hosts")
    return ruled.drop("html").join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"))


def pages_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page allowed or blocked by the standing rules and by its host's links."""
    return judge_urls(load_table(spark, data_dir, "pages"))
