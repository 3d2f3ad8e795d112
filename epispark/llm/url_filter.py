"""URL verdicts from rules and, where none fits, from the link graph.

Pages that rules allow or block mark their hosts. Trust flows from allowed
hosts along links, distrust flows back from blocked hosts to those that link
to them, both as personalised PageRank over host edges. A host whose distrust
exceeds its trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.llm.storage import stored

DAMPING = 0.85
TOLERANCE = 1e-4  # ranks are final when a step moves less than this in all
STEPS_STORED = 6  # steps between two looks at the change
# Second-level names under which strangers register hosts, as in co.uk.
SHARED_NAMES = "ac co com edu go gob gov mil ne net nom or org"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains and the beginning of a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)


def _host(url: Column) -> Column:
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def _hosts_above(host: Column) -> Column:
    """All hosts above one that belong to the same owner, down to two labels,
    or three where the last two are like ``co.uk``. A numeric address has
    none."""
    labels = F.split(host, r"\.")
    above = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 2, F.size(labels)), "."))
    return F.when(~host.rlike(r"^[\d.]+(:\d*)?$"), F.filter(above, lambda h: h.rlike(r".\..") & ~h.rlike(rf"^({SHARED_NAMES.replace(' ', '|')})\.[a-z]{{2}}(:\d*)?$")))


def _edges(pages: DataFrame) -> DataFrame:
    """(source, target, links) between hosts: links in the pages, and one
    each way between a host and every host above it, as they share an owner.
    The hosts between need no page of their own."""
    linked = F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?i)\bhref\s*=\s*[\"']?(?:https?:)?(//[^\s\"'<>]+)"), F.lit(1)))
    links = pages.where("host != ''").select(F.col("host").alias("source"), linked.alias("url")).select("source", _host(F.concat(F.lit("x:"), "url")).alias("target"))
    above = pages.select("host").distinct().select(F.col("host").alias("source"), F.explode(_hosts_above(F.col("host"))).alias("target"))
    both = above.union(above.select("target", "source"))
    return links.union(both).where("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def host_ranks(pages: DataFrame) -> DataFrame:
    """(host, trust, distrust); each column sums to at most one. Steps go on
    until the ranks stand still, so links of any length count; each one moves
    a share of ``DAMPING`` less than the one before."""
    kinds = F.when(F.col("ruled") == "allow", "trust").when(F.col("ruled") == "block", "distrust")
    marks = pages.where("ruled IS NOT NULL AND host != ''").groupBy("host", kinds.alias("kind")).agg(F.count("*").alias("n"))
    totals = marks.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = stored(marks.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("rank")), "url-seeds")
    edges = stored(_edges(pages), "host-edges")
    ways = edges.select(F.lit("trust").alias("kind"), "source", "target", "links").union(edges.select(F.lit("distrust"), "target", "source", "links"))
    out = ways.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    ways = stored(ways.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("all")).alias("share")), "host-shares")
    ranks, change = seeds, 1.0
    while change > TOLERANCE:
        before = ranks
        for _ in range(STEPS_STORED):
            moved = ranks.join(ways, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
            ranks = moved.union(seeds.select("kind", "host", F.col("rank") * (1 - DAMPING))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "host-ranks")
        both = ranks.union(before.select("kind", "host", -F.col("rank"))).groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("change"))
        change = both.agg(F.sum("change")).first()[0] or 0.0
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row.

    ``pages`` needs page_id, url and html. The longest fitting rule decides;
    else the host's ranks do, and a host that no rank reaches is allowed. A
    url that is null or has no ``://`` has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", _host(F.col("url")).alias("host"), _part(F.col("url"), 2).alias("path"), "html")
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        rule, ruled = F.when(r.fits(host, path), r.name).otherwise(rule), F.when(r.fits(host, path), r.verdict).otherwise(ruled)
    parts = parts.select("*", rule.alias("rule"), ruled.alias("ruled"))
    ranks = stored(host_ranks(parts), "url-ranks")
    by_rank = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return parts.drop("html").join(ranks, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", by_rank).alias("verdict"), "trust", "distrust")
