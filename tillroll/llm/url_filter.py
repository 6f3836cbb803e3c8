"""URL filtering by rules and by trust that spreads over links.

The longest matching rule decides. For pages without one, trust spreads from
hosts with allowed pages along links, and distrust from hosts with blocked
pages against them, since a site answers for what it links to. Both are
personalised PageRanks over host edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.scratch import ScratchTables

#: Host, start of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DAMPING = 0.85
SETTLED = 1e-4
#: A host is blocked when its distrust exceeds its trust so many times.
DISTRUST_RATIO = 1.0
LINKED_HOST = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'>\s]+)"""


def lower_ascii(text: F.Column) -> F.Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host and path; both empty for a null url or one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``row_id``, ``rule`` and ``ruling`` of the longest rule that fits each page.

    A rule fits its host and all subdomains if the page's path starts with the
    rule's. Each page looks up its host and every parent domain.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = pages.select("row_id", "path", F.explode(parents).alias("rule_host")).join(rules, "rule_host").where(
        F.startswith("path", "rule_path")
    )
    rule = F.concat("rule_host", "rule_path")
    longest = F.max(F.struct(F.length(rule), rule.alias("rule"), "ruling"))
    return fitting.groupBy("row_id").agg(longest.alias("top")).select("row_id", "top.rule", "top.ruling")


def spread(seeds: DataFrame, edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Personalised PageRank: ``host`` and ``rank`` from (``host``, ``seed``) over (``source``, ``target``, ``share``).

    ``share`` is the part of a source's rank that its edge carries. Passes end
    when the ranks settle and reach no further host; each changes them by at
    most ``DAMPING`` times as much as the one before. Rank that meets no edge is lost; only comparisons
    of ranks matter.
    """
    seeds = scratch.store(seeds.where("seed > 0"))
    total = seeds.agg(F.sum("seed")).first()[0] or 1
    start = scratch.store(seeds.select("host", (F.col("seed") / F.lit(total)).alias("rank")))
    ranks = start
    while True:
        moved = ranks.join(edges, ranks["host"] == edges["source"]).select(F.col("target").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        following = scratch.store(
            start.select("host", (F.col("rank") * (1 - DAMPING)).alias("rank")).union(moved).groupBy("host").agg(F.sum("rank").alias("rank"))
        )
        old = ranks.withColumnRenamed("rank", "old")
        change, reached = following.join(old, "host", "full").agg(
            F.sum(F.abs(F.coalesce("rank", F.lit(0)) - F.coalesce("old", F.lit(0)))), F.count_if(F.col("old").isNull())
        ).first()
        if ranks is not start:
            scratch.drop(ranks)
        ranks = following
        if (change or 0) < SETTLED and not reached:
            return ranks


def judge_pages(pages: DataFrame, rules: DataFrame, scratch: ScratchTables, distrust_ratio: float = DISTRUST_RATIO) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Without a fitting rule a
    page is blocked if its host has more distrust than trust; a host that
    neither reaches is allowed.
    """
    host, path = url_parts(F.col("url"))
    linked = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINKED_HOST), F.lit(1)), lower_ascii))
    parsed = scratch.store(pages.select(F.monotonically_increasing_id().alias("row_id"), "page_id", host.alias("host"), path.alias("path"), linked.alias("linked")))
    ruled = scratch.store(parsed.drop("linked").join(match_rules(parsed, rules), "row_id", "left"))
    edges = (
        parsed.select(F.col("host").alias("source"), F.explode("linked").alias("target")).where("source <> '' and source <> target")
        .groupBy("source", "target").agg(F.count("*").alias("links"))
    )
    edges = scratch.store(edges)
    shares = lambda table: table.join(table.groupBy("source").agg(F.sum("links").alias("all")), "source").select("source", "target", (F.col("links") / F.col("all")).alias("share"))
    seeds = lambda ruling: ruled.groupBy("host").agg(F.count_if(F.col("ruling") == ruling).alias("seed"))
    trust = spread(seeds("allow"), scratch.store(shares(edges)), scratch)
    against = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = spread(seeds("block"), scratch.store(shares(against)), scratch).withColumnRenamed("rank", "distrust")
    blocked = distrust.join(trust, "host", "left").where(F.col("distrust") > distrust_ratio * F.coalesce("rank", F.lit(0))).select("host", F.lit("block").alias("spread"))
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "spread", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, longest fitting rule and verdict."""
    rules = spark.createDataFrame(list(RULES), "rule_host string, rule_path string, ruling string")
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), rules, ScratchTables(spark))
