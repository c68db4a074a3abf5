"""Which URLs to crawl: a few written rules, and for all others a tree of path templates per host.

Segments of a path that few URLs of the host share become wildcards, so that
``/en/4711`` and ``/en/4712`` follow one template, ``/en/*``. The URLs that a
rule decides are the labelled ones. In the tree of a host's templates, branches
whose blocked shares do not differ significantly are merged, and a template is
blocked when its labelled URLs, smoothed by those of the branch above, are
blocked almost without exception.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import attach, stored

# Host, beginning of the path, verdict. A rule also fits the subdomains of its host.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Levels of the tree; the last one holds all deeper segments of a path as one.
DEPTH = 8
# Share of a host's URLs beyond which a segment keeps its text. Not more than 1 / SHARE can at a level.
SHARE = 0.05
# Labelled URLs that the branch above counts for, and the blocked share from which a template is blocked.
PRIOR_WEIGHT, PURITY = 4.0, 0.8
WILDCARD = "*"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty for null or text without ``://``."""
    part = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), part[1]


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for domain, begin, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r), reverse=True):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(begin)
        found.insert(-1, F.when(fits, F.struct(F.lit(domain + begin).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


class _Branch:
    """URLs below one segment: how many a rule allows and blocks, and the branches that follow."""

    def __init__(self):
        self.allowed = self.blocked = 0
        self.below: dict[str, _Branch] = defaultdict(_Branch)
        self.template = None


def _alike(a: tuple[int, int], b: tuple[int, int]) -> bool:
    """True when the blocked shares of two (allowed, blocked) counts do not differ at the 5% level."""
    n, m = sum(a), sum(b)
    pooled = (a[1] + b[1] + 1) / (n + m + 2)
    return abs(a[1] / n - b[1] / m) <= 1.96 * sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))


def blocked_shares(templates: Sequence[tuple[str, int, int]], prior: float) -> dict[str, float]:
    """Smoothed blocked share of each (template, allowed, blocked) of one host."""
    root, out = _Branch(), {}
    for template, allowed, blocked in templates:
        at = root
        for segment in [None, *template.split("/")]:
            at = at if segment is None else at.below[segment]
            at.allowed += allowed
            at.blocked += blocked
        at.template = template

    def settle(merged: list[_Branch], above: float) -> None:
        allowed, blocked = sum(b.allowed for b in merged), sum(b.blocked for b in merged)
        share = (blocked + PRIOR_WEIGHT * above) / (allowed + blocked + PRIOR_WEIGHT)
        out.update((b.template, share) for b in merged if b.template is not None)
        children = defaultdict(list)
        for b in merged:
            for segment, child in b.below.items():
                children[segment].append(child)
        groups: list[tuple[list[_Branch], tuple[int, int]]] = []
        counted = [(c, (sum(b.allowed for b in c), sum(b.blocked for b in c))) for _, c in sorted(children.items())]
        labelled = sorted((x for x in counted if sum(x[1])), key=lambda x: x[1][1] / sum(x[1]))
        for child, n in labelled:
            if groups and _alike(groups[-1][1], n):
                last, m = groups.pop()
                groups.append((last + child, (n[0] + m[0], n[1] + m[1])))
            else:
                groups.append((child, n))
        for child, _ in groups + [x for x in counted if not sum(x[1])]:
            settle(child, share)

    settle([root], prior)
    return out


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, *, key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per row of ``pages``: key, host, path, the rule that decided (or null), verdict and template.

    Null, empty and malformed URLs have an empty host and follow its templates
    like any other. Repeated rows are judged, and counted, once each. Without
    any rule that fits, nothing is blocked. An empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url))
    urls = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    urls = stored(urls.withColumn("_segments", F.split(F.regexp_replace("path", "^/", ""), "/", DEPTH)), "urls")

    hosts = urls.groupBy("host").agg(F.count(F.lit(1)).alias("_n"))
    counts = (urls.select("host", F.posexplode("_segments").alias("level", "segment"))
              .groupBy("host", "level", "segment").agg(F.count(F.lit(1)).alias("times")).where("times > 1"))
    # The most frequent segments of a level include all that can exceed the share.
    place = F.expr("row_number() OVER (PARTITION BY host, level ORDER BY times DESC, segment)")
    top = (counts.withColumn("_place", place).where(F.col("_place") <= int(1 / SHARE))
           .groupBy("host").agg(F.collect_list(F.struct("level", "segment", "times")).alias("_top")))
    kept = F.transform(F.filter("_top", lambda s: s["times"] > 1 + SHARE * F.col("_n")), lambda s: F.struct(s["level"], s["segment"]))
    literals = hosts.join(top, "host", "left").select("host", "_n", F.coalesce(kept, F.array()).alias("_literals"))

    def segment(s: Column, level: Column) -> Column:
        same = F.exists("_literals", lambda x: (x["level"] == level) & (x["segment"] == s))
        return F.when(same, s).otherwise(WILDCARD)

    urls = attach(urls, stored(literals, "segments"), ["host"])
    urls = stored(urls.withColumn("template", F.array_join(F.transform("_segments", segment), "/")).drop("_segments", "_literals"),
                  "templates")

    verdict = F.col("_rule.verdict")
    templates = stored(urls.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(verdict == "allow").alias("allowed"), F.count_if(verdict == "block").alias("blocked")),
        "template-counts")
    allowed, blocked = templates.agg(F.sum("allowed"), F.sum("blocked")).first()
    prior = (blocked or 0) / max((allowed or 0) + (blocked or 0), 1)

    def judged(host: pa.Table) -> pa.Table:
        columns = [host.column(c).to_pylist() for c in ("template", "allowed", "blocked")]
        share = blocked_shares(list(zip(*columns)), prior)
        return host.select(["host", "template", "_n"]).append_column("_share", pa.array([share[t] for t in columns[0]], pa.float64()))

    shares = templates.groupBy("host").applyInArrow(judged, "host string, template string, _n long, _share double")
    found = attach(urls, stored(shares, "template-shares"), ["host", "template"])
    own = F.when(F.col("_share") >= PURITY, "block").otherwise("allow")
    return found.select(key, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce(verdict, own).alias("verdict"), "template")
