"""Spelling variants: words of a corpus that differ in one letter, and the form that each should take.

Two words that differ by one edit share most of their letter pairs. Of each
word's pairs, the rarest ones in the vocabulary are its prefix, enough of them
that one edit leaves at least one. Two pairs of the prefix that don't overlap
are its pivots: one edit can touch only one of them. So of two near words, the
one whose prefix ends with the rarer pair has a pivot in the other's prefix, at
a place that is at most one off and with the same letters before or behind it.
Words that meet there are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import ScratchTables

#: Runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One edit spoils at most two letter pairs, so a prefix has three; words need as many.
PREFIX_GRAMS = 3
SHORTEST_WORD = PREFIX_GRAMS + 1
#: What one edit adds to the length of a word, and to the place of a letter pair behind it.
CHANGES = (-1, 0, 1)


def word_counts(texts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text``, with A-Z in lower case; null texts have no words."""
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    # Counted as written first: far fewer words are left to put in lower case.
    written = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    return (
        written.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )


def disjoint_grams(places: Sequence[int], costs: Sequence[int], count: int = 2) -> list[int]:
    """The cheapest ``count`` letter pairs of which none overlap; ``places`` ascend."""
    # For each number of pairs, the best choice among the pairs read so far.
    best = [[(0, ())] * (len(places) + 1)] + [[(float("inf"), ())] for _ in range(count)]
    for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
        before = i
        while before and places[before - 1] > place - 2:
            before -= 1
        for chosen in range(1, count + 1):
            total, others = best[chosen - 1][before]
            best[chosen].append(min(best[chosen][i], (total + cost, (*others, place))))
    return list(best[count][-1][1])


def _choose_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each word the places of its pivots."""
    for batch in batches:
        pivots = [disjoint_grams(places, rows) for places, rows in zip(batch["places"].to_pylist(), batch["costs"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["word"], batch["n"], batch["last"], batch["prefix"], pa.array(pivots, pa.list_(pa.int32()))],
            ["word", "n", "last", "prefix", "pivots"],
        )


def near_words(words: DataFrame, scratch: ScratchTables) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, once each.

    ``words`` has distinct ``word`` of four letters or more, and ``n``. Returns
    ``word``, ``n``, ``near`` and ``near_n``.
    """
    grams = words.select("word", "n", F.posexplode(F.regexp_extract_all("word", F.lit("(?=(..))"), F.lit(1))).alias("place", "gram"))
    shared = scratch.store(grams.groupBy("gram").agg(F.count("*").alias("words")))
    ranked = grams.join(shared, "gram").groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct("words", "gram", "place"))).alias("grams"))
    last = F.struct(F.col("grams")[PREFIX_GRAMS - 1]["words"].alias("words"), F.col("grams")[PREFIX_GRAMS - 1]["gram"].alias("gram"))
    # All places of the last pair belong to the prefix.
    prefix = F.filter("grams", lambda gram: F.struct(gram["words"], gram["gram"]) <= F.col("last"))
    by_place = F.array_sort(F.transform("prefix", lambda gram: F.struct(gram["place"].alias("place"), gram["words"].alias("words"))))
    indexed = scratch.store(
        ranked.select("word", "n", "grams", last.alias("last"))
        .select("word", "n", "last", prefix.alias("prefix"))
        .select("word", "n", "last", "prefix", by_place["place"].alias("places"), by_place["words"].alias("costs"))
        .mapInArrow(_choose_pivots, "word string, n long, last struct<words: long, gram: string>, "
                    "prefix array<struct<words: long, gram: string, place: int>>, pivots array<int>")
    )
    # One edit lies before or after a pivot, so what is on its other side is the same in both words.
    text, place, length = F.col("word"), F.col("gram.place"), F.length("word")
    head, tail = F.substring(text, F.lit(1), place + 2), F.substring(text, place + 1, length)
    meets = lambda change: (F.xxhash64(F.lit("head"), head, length + change), F.xxhash64(F.lit("tail"), tail, place + change))
    entries = indexed.select("word", "n", "last", "pivots", F.explode("prefix").alias("gram"))
    pivots = entries.where(F.array_contains("pivots", place)).select(
        "word", "n", "last", F.explode(F.array(*(meet for change in CHANGES for meet in meets(change)))).alias("meet")
    )
    others = entries.select(text.alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"), F.explode(F.array(*meets(0))).alias("meet"))
    # Spark takes the entries for as small as the words they come from and would broadcast them.
    met = pivots.join(others.hint("merge"), "meet").where(
        (F.struct("last", "word") < F.struct("near_last", "near")) & (F.levenshtein("word", "near", 1) == 1)
    )
    return met.select("word", "n", "near", "near_n").distinct()


def word_forms(words: DataFrame, scratch: ScratchTables, ratio: int = 2) -> DataFrame:
    """Every word with its most frequent near word, if that is ``ratio`` times as frequent.

    ``words`` as for :func:`near_words`. Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near`` (its near words) and ``form_n``. Of equally frequent near
    words the first by code points is the form. The root is reached by
    following forms from word to word; a word without a form is its own root.
    """
    pairs = near_words(words, scratch)
    both = scratch.store(pairs.union(pairs.select("near", "near_n", "word", "n")))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    nearest = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    accepted = -F.col("best.rank") >= ratio * F.col("n")
    formed = scratch.store(nearest.select(
        "word", "n_near", F.when(accepted, F.col("best.near")).alias("form"), F.when(accepted, -F.col("best.rank")).alias("form_n")
    ))
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")), scratch)
    return words.join(formed, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )


def _roots(forms: DataFrame, scratch: ScratchTables) -> DataFrame:
    """The last word of each chain. Every pass doubles the steps taken; frequencies grow along a chain, so it ends."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = scratch.store(
            forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of the column ``text`` with their near words and the form each should take.

    Words are runs of Latin letters with at least ``min_length`` letters and
    ``min_count`` occurrences. See :func:`word_forms` for the result. Null and
    empty texts and tables have no words; other columns are ignored.
    """
    if min_length < SHORTEST_WORD:
        raise ValueError(f"words need at least {SHORTEST_WORD} letters")
    scratch = ScratchTables(documents.sparkSession)
    return word_forms(scratch.store(word_counts(documents, min_length, min_count)), scratch, ratio)
