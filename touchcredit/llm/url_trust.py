"""URL filters: rules for hosts and paths, and trust that spreads over links.

Rules settle the pages they fit. Hosts with allowed pages are trusted, and trust
follows links: a personalised PageRank from them. Hosts with blocked pages are
distrusted, and distrust runs against links: who points to a bad host is suspect.
Hosts whose share of distrust is above a threshold are blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed
from touchcredit.sources.tables import read_table

#: Host and path of each rule, and what it says of the pages that it fits.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
DAMPING = 0.85
#: Scores have settled when this share of all trust, or distrust, has yet to move.
SETTLED = 1e-6
#: Parts into which the pages of each host are dealt, for hosts with very many.
HOST_PARTS = 32
MAX_DISTRUST = 0.5
HOST_NAME = r"(?:[a-z0-9-]+\.)+[a-z]{2,}"
#: The host of an address in HTML, with or without a scheme, as ``url_host`` gives it.
LINKED_HOST = r"""//([^/?#\s"'<>]+)"""


def _small_letters(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the path, query, fragment or end; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return _small_letters(host)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """How many of a host's pages link to or name each other host of ``pages`` (host, html)."""
    linked = F.regexp_extract_all(_small_letters(F.col("html")), F.lit(LINKED_HOST), F.lit(1))
    named = F.array_union(linked, F.regexp_extract_all(F.lower("html"), F.lit(HOST_NAME), F.lit(0)))
    named = pages.select(F.col("host").alias("source"), F.explode(named).alias("target")).filter("source != target and source != ''")
    hosts = pages.select(F.col("host").alias("target")).distinct()
    return named.groupBy("source", "target").agg(F.count("*").alias("pages")).join(hosts, "target", "left_semi")


def spread(seeds: DataFrame, links: DataFrame, settled: float = SETTLED) -> DataFrame:
    """(kind, host, score) after trust and distrust have walked over the links.

    ``seeds`` has kind (trust or distrust), host and seed. Trust walks from source to
    target, distrust from target to source, each in proportion to the pages that link.
    Each round moves on only what the last one brought, until next to nothing is left.
    """
    steps = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "pages").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "pages")
    )
    out = steps.groupBy("kind", "host").agg(F.sum("pages").alias("all_pages"))
    steps = checkpointed(steps.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("pages") / F.col("all_pages")).alias("share")))
    total = seeds.groupBy("kind").agg(F.sum("seed").alias("total"))
    start = F.col("seed") / F.col("total") * (1 - DAMPING)
    scores = checkpointed(seeds.join(total, "kind").select("kind", "host", start.alias("score"), start.alias("fresh")))
    left = 1.0
    while left > settled:
        for _ in range(3):
            moved = scores.filter("fresh > 0").join(steps, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("fresh") * F.col("share") * DAMPING).alias("fresh"))
            rows = scores.withColumn("fresh", F.lit(0.0)).unionByName(moved.withColumn("score", F.col("fresh")))
            scores = rows.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("fresh").alias("fresh"))
        scores = checkpointed(scores)
        fresh = scores.groupBy("kind").agg(F.sum("fresh").alias("fresh")).agg(F.max("fresh")).first()[0]
        left = (fresh or 0.0) * DAMPING / (1 - DAMPING)
    return scores.drop("fresh")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """Whether to allow or block every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule, verdict and distrust, the host's share of distrust
    (0 to 1, null if nothing reaches it). A rule's verdict stands; other pages are
    blocked if their host's distrust is above ``max_distrust``. A null url, and one
    without ``://``, has an empty host and path and is allowed. Null html has no links.
    Repeated rows get equal results. Other columns are ignored.
    """
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = placed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    by_host = ruled.filter("found is not null").groupBy("host").agg(F.avg((F.col("found.verdict") == "allow").cast("double")).alias("allowed"))
    seeds = by_host.select("host", F.explode(F.create_map(F.lit("trust"), F.col("allowed"), F.lit("distrust"), 1 - F.col("allowed"))).alias("kind", "seed"))
    scores = spread(seeds.filter("seed > 0"), host_links(placed))
    by_kind = {k: F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)) for k in ("trust", "distrust")}
    hosts = scores.groupBy("host").agg(F.round(by_kind["distrust"] / (by_kind["trust"] + by_kind["distrust"]), 9).alias("distrust"))
    by_method = F.when(F.col("distrust") > max_distrust, "block").otherwise("allow")
    # One host may hold a third of all pages, so its pages meet its score in several tasks.
    hosts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (
        ruled.drop("html")
        .withColumn("part", F.pmod(F.hash("page_id", "path"), F.lit(HOST_PARTS)))
        .join(hosts, ["host", "part"], "left")
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_method).alias("verdict"), "distrust")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages, allowed or blocked."""
    return judge_pages(read_table(spark, base_dir, "pages"))
