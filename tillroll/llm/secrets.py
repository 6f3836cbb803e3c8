"""Secrets in texts, and weak candidates that only count together.

Assignments, access identifiers and long hexadecimal strings are reported as
they are. A lone 40-character key or a web address means little; a key is
reported when an access identifier stands near it, and an address when both
an identifier and a secret do. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.scratch import ScratchTables

#: Characters around a part within which another part belongs to the same credential.
SCOPE = 300


@dataclass(frozen=True)
class Kind:
    """A pattern; ``group`` of a match must have ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8)
ACCESS = Kind("access", r"AKIA[A-Z0-9]+", 0, 16)
HEX = Kind("hex", r"[0-9a-f]{32,}")
KEY = Kind("key", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")
ENDPOINT = Kind("endpoint", r"""https?://[^\x20\x09-\x0D"'<>]+""")
KINDS = (ASSIGN, ACCESS, HEX, KEY, ENDPOINT)
STRONG = (ASSIGN, ACCESS, HEX)


def _matches(text: F.Column, rank: int, kind: Kind) -> F.Column:
    """Each match as the characters before it since the last one, its length and that of its group."""
    lengths = lambda values: F.transform(values, lambda x: F.length(x))
    found = F.arrays_zip(
        lengths(F.split(text, kind.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).alias("length"),
        lengths(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))).alias("value"),
    )
    return F.when(text.rlike(kind.pattern), F.struct(F.lit(rank).alias("rank"), found.alias("found")))


def matches(text: F.Column) -> F.Column:
    """The raw matches of every kind in a text; none for null."""
    return F.array_compact(F.array(*(_matches(text, rank, kind) for rank, kind in enumerate(KINDS))))


def credential_spans(matched: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``row_id``, ``rank`` of the kind in ``KINDS``, ``start`` and ``end`` for each reported span of (``row_id``, ``matches``).

    Positions count code points, the end exclusive. Matches of a kind are the
    leftmost ones that don't overlap.
    """
    least = F.element_at(F.array(*(F.lit(kind.least) for kind in KINDS)), F.col("rank") + 1)
    in_order = Window.partitionBy("row_id", "rank").orderBy("place")
    spans = (
        matched.select("row_id", F.explode("matches").alias("kind"))
        .select("row_id", "kind.rank", F.posexplode("kind.found").alias("place", "match"))
        .select("row_id", "rank", "place", "match.*")
        .repartition("row_id")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order))
        .where(F.col("value") >= least)
        .select("row_id", "rank", (F.col("end") - F.col("length")).alias("start"), "end")
    )
    around = Window.partitionBy("row_id").orderBy("start").rangeBetween(-scope, scope)
    near = lambda *kinds: F.max(F.col("rank").isin([KINDS.index(kind) for kind in kinds])).over(around)
    linked = spans.withColumn("identifier", near(ACCESS)).withColumn("secret", near(ASSIGN, KEY))
    strong = F.col("rank").isin([KINDS.index(kind) for kind in STRONG])
    return linked.where(strong | F.col("identifier") & F.col("secret")).drop("identifier", "secret")


def listed(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    write = lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), write), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of strong findings of each kind, their digest and all reported spans."""
    scratch = ScratchTables(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    matched = scratch.store(documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", matches(F.col("text")).alias("matches")))
    spans = credential_spans(matched)
    strong = len(STRONG)
    found = spans.groupBy("row_id").agg(
        *(F.count_if(F.col("rank") == rank).alias(f"n_{kind.name}") for rank, kind in enumerate(STRONG)),
        F.collect_list(F.struct("start", "rank", "end")).alias("all"),
    )
    base = F.filter("all", lambda s: s["rank"] < strong)
    nothing = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")
    return matched.drop("matches").join(found, "row_id", "left").withColumn("all", F.coalesce("all", nothing)).select(
        "doc_id", *(F.coalesce(f"n_{kind.name}", F.lit(0)).alias(f"n_{kind.name}") for kind in STRONG),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"),
    )
