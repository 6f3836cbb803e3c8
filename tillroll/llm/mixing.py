"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. Every document is taken as many
whole times as fits; what is missing is drawn by rank: documents are ordered
by the odds of a fixed random number over their inclusion odds, and taken in
that order until the missing words are reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.scratch import ScratchTables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SLICES = 4096


def word_count(text: F.Column) -> F.Column:
    """Number of runs other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn, by source name; the null source comes last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, most_copies: float) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``, ``weight``), one row for each source.

    The targets share ``share`` times all words by weight, up to
    ``most_copies`` times a source's own words; what a full source leaves goes
    to the others by weight. Taking the sources in the order in which they
    fill up gives that in one pass.
    """
    cap = F.col("source_size") * F.lit(float(most_copies))
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(cap > F.col("weight") * F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least(cap, F.coalesce(F.col("weight") * F.col("level"), cap)))
        .drop("level")
    )


def rank_value(key: F.Column, preference: F.Column, seed: int) -> F.Column:
    """Between 0 and 1, rising with the Pareto rank: random odds over inclusion odds.

    The sampling fraction is the same for all documents of a source, so it
    does not change their order, and only the preference enters the odds.
    """
    random = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return random / (random + (1 - random) * preference)


def taken_copies(measured: DataFrame, weights: tuple[float, ...], share: float, most_copies: int, scratch: ScratchTables) -> DataFrame:
    """One row for each source: ``source``, ``source_size``, ``target``, ``whole`` and ``cut``.

    ``measured`` holds ``source``, ``size`` and ``rank`` of every document. A
    document is taken ``whole`` times, and once more if its rank is at most
    ``cut``. Words are first summed over equal slices of the ranks; only the
    slice in which the missing words are reached is then ordered by row.
    """
    sizes = weigh_in_turn(measured.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    sources = scratch.store(
        source_targets(sizes, share, most_copies)
        .withColumn("whole", F.floor(rate))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    sliced = measured.withColumn("slice", F.floor(F.col("rank") * SLICES))
    ordered = Window.partitionBy("source").orderBy("slice")
    slices = (
        sliced.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(ordered) - F.col("words"))
    )
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    reached = (
        slices.join(sources, same(slices, sources))
        .where("before < missing and missing <= before + words")
        .select(sources["source"].alias("of"), F.col("slice").alias("last"), "before", "missing")
    )
    rows = sliced.join(reached, sliced["source"].eqNullSafe(reached["of"]) & (F.col("slice") == F.col("last")))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("rank"))
    cuts = (
        rows.withColumn("running", running)
        .groupBy("of")
        .agg(
            # The nearer of the two totals around the missing words.
            F.min_by("rank", F.struct(F.abs(F.col("running") - F.col("missing")), "rank")).alias("nearest"),
            F.min_by("running", F.struct(F.abs(F.col("running") - F.col("missing")), "rank")).alias("reaches"),
            F.first("before").alias("before"), F.first("missing").alias("missing"), F.first("last").alias("last"),
        )
        .select("of", F.when(
            F.abs(F.col("reaches") - F.col("missing")) <= F.col("missing") - F.col("before"), F.col("nearest")
        ).otherwise(F.col("last") / F.lit(float(SLICES)) - 1e-15).alias("cut"))
    )
    return sources.join(cuts, sources["source"].eqNullSafe(cuts["of"]), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1.0)).alias("cut")
    )


def measure(text: F.Column, key: F.Column, seed: int) -> tuple[F.Column, F.Column]:
    """A document's words, and its rank with longer documents moderately preferred."""
    size = word_count(text)
    return size, rank_value(key, F.log2(size + 2), seed)


def mix_documents(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """``documents`` as the mix takes them: a row for each copy, in the input's columns.

    A null source is a source of its own. Documents without words have no
    weight in the mix and come as often as their rank says. Rows with the same
    ``doc_id`` share a random number. Runs over the same rows agree.
    """
    scratch = ScratchTables(documents.sparkSession)
    size, rank = measure(F.col("row.text"), F.col("row.doc_id"), seed)
    rows = documents.select(F.struct("*").alias("row")).select("row", F.col("row.source").alias("source"), size.alias("size"), rank.alias("rank"))
    sources = scratch.store(taken_copies(scratch.store(rows.drop("row")), weights, share, most_copies, scratch))
    mixed = rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    copies = (F.col("whole") + (F.col("rank") <= F.col("cut")).cast("long")).cast("int")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words that the mix takes of it."""
    scratch = ScratchTables(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    size, rank = measure(F.col("text"), F.col("doc_id"), seed=0)
    measured = scratch.store(documents.select("doc_id", "source", size.alias("size"), rank.alias("rank")))
    sources = scratch.store(taken_copies(measured, WEIGHTS, SHARE, MOST_COPIES, scratch)).withColumnRenamed("source", "of")
    taken = F.col("size") * (F.col("whole") + (F.col("rank") <= F.col("cut")).cast("long"))
    return measured.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )
