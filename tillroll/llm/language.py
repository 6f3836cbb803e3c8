"""Language identification by words, backing off to character n-grams.

A word known from labelled documents scores by its frequency in each language.
An unseen word scores by its longest character n-grams that are known, down to
single letters.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import numbered
from tillroll.scratch import BATCH_TEXTS, ScratchTables

UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")
LONGEST = 4
#: Labelled documents of each language that a model is fitted on, about.
TRAINING_DOCUMENTS = 4_000
#: Words that a model keeps, and as many n-grams; every language has the same share.
MOST_ENTRIES = 4_000_000
#: Words that a worker remembers, and their scores over all languages.
REMEMBERED_WORDS, REMEMBERED = 200_000, 16_000_000
#: Texts whose new words are scored together, and scores computed at a time.
TEXTS, SCORES = 128, 4_000_000
SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and n-grams, stored only for the languages that have them.

    ``unseen`` has the log frequency of a term that a language lacks, by the
    term's size (0 for words) and language. Each entry of the other arrays,
    sorted by ``keys``, is what a term gains over that in language ``numbers``.
    """

    languages: list[str]
    unseen: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray
    gains: np.ndarray


def term_key(size: int, term: str) -> int:
    """60 bits of a digest that Spark computes alike."""
    return int(hashlib.sha256(f"{size}{term}".encode()).hexdigest()[:15], 16)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and marked n-grams of (lang, text) batches, counted for each batch."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words[lang].update(WORDS.findall(text.lower()))
        for lang, counts in words.items():
            grams: Counter = Counter()
            for word, count in counts.items():
                for gram in _grams(word, range(1, LONGEST + 1)):
                    grams[gram] += count
            for size, terms in ((0, counts), (1, grams)):
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(terms), pa.string()), "size": pa.array([size and len(n) for n in terms], pa.int32()),
                     "term": pa.array(terms.keys(), pa.string()), "count": pa.array(terms.values(), pa.int64())}
                )


def _grams(word: str, sizes: range) -> list[str]:
    """N-grams with a space for the word's ends; single letters go without."""
    marked = f" {word} "
    return [marked[i : i + n] for n in sizes for i in range(n == 1, len(marked) - n + 1 - (n == 1))]


def fit_languages(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS, entries: int = MOST_ENTRIES) -> LanguageModel:
    """Fit on ``lang`` and ``text`` of a fixed random choice of documents, about so many of each language.

    Equal texts are drawn together.

    Rows without a language or text teach nothing. The frequencies of all
    terms enter the totals. Each language keeps its most frequent words and
    n-grams, up to its share of ``entries``; all single letters are kept.
    """
    usable = labelled.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("text"))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("rows"))
    # Drawn by a digest of the text, so that the choice is the same however rows are split.
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = usable.join(sizes, "lang").where(chance * F.col("rows") < documents_per_language).select("lang", "text")
    terms = (
        chosen.mapInArrow(_count_terms, "lang string, size int, term string, count long")
        .groupBy("size", "lang", "term").agg(F.sum("count").alias("count"))
        .persist()
    )
    totals = terms.groupBy("size", "lang").agg(F.sum("count").alias("n")).collect()
    languages = sorted({row["lang"] for row in totals})
    numbers = labelled.sparkSession.createDataFrame([(lang, i) for i, lang in enumerate(languages)], "lang string, number int")
    by_count = Window.partitionBy("lang", F.col("size") > 0).orderBy(F.desc("count"), "size", "term")
    best_place = F.min("place").over(Window.partitionBy("size", "term"))
    kept = (
        terms.withColumn("place", F.row_number().over(by_count)).withColumn("place", best_place)
        .where((F.col("place") <= entries // max(len(languages), 1)) | (F.col("size") == 1))
        .join(F.broadcast(numbers), "lang")
    )
    key = F.conv(F.substring(F.sha2(F.concat(F.col("size").cast("string"), "term").cast("binary"), 256), 1, 15), 16, 10).cast("long")
    table = kept.select(key.alias("key"), "number", F.col("count").cast("float"), (F.col("size") > 0).alias("gram")).toArrow()
    terms.unpersist()
    keys, number, count, gram = (column.to_numpy() for column in table.columns)
    unseen = np.zeros((LONGEST + 1, len(languages)))
    for row in totals:
        unseen[row["size"], languages.index(row["lang"])] = row["n"]
    vocabulary = [max(len(np.unique(keys[gram == kind])), 1) for kind in (False, True)]
    unseen = np.log(SMOOTHING / (unseen + SMOOTHING * np.array([vocabulary[0]] + [vocabulary[1]] * LONGEST)[:, None]))
    order = np.argsort(keys)
    return LanguageModel(languages, unseen, keys[order], number[order], np.log1p(count[order] / np.float32(SMOOTHING)))


class WordScores(dict):
    """Row of each word met so far in ``table``; words that the model lacks are scored by their n-grams."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.table = np.empty((1024, len(model.languages)))

    def _add(self, words: tuple[str, ...]) -> None:
        first, last = len(self), len(self) + len(words)
        if last > len(self.table):
            self.table = np.concatenate([self.table, np.empty((max(last - len(self.table), len(self.table)), self.table.shape[1]))])
        self.update(zip(words, range(first, last), strict=True))
        self.table[first:last] = 0
        left = np.arange(len(words))
        for size in (0, *range(LONGEST, 0, -1)):
            terms = [_grams(words[i], range(size, size + 1)) if size else [words[i]] for i in left.tolist()]
            scores, known = self._scored(size, terms)
            self.table[first + left[known]] = scores[known]
            left = left[~known]

    def _scored(self, size: int, terms: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Mean scores of the known terms of each list, and whether it has any."""
        model, languages = self.model, len(self.model.languages)
        keys = np.array([term_key(size, term) for group in terms for term in group], np.int64)
        owners = np.repeat(np.arange(len(terms)), [len(group) for group in terms])
        starts, stops = np.searchsorted(model.keys, keys), np.searchsorted(model.keys, keys, "right")
        entries = stops - starts
        places = np.arange(entries.sum()) + np.repeat(starts - np.cumsum(entries) + entries, entries)
        cells = np.repeat(owners, entries) * languages + model.numbers[places]
        gains = np.bincount(cells, model.gains[places], len(terms) * languages).reshape(len(terms), languages)
        known = np.bincount(owners[entries > 0], minlength=len(terms))
        return model.unseen[size] + gains / np.maximum(known, 1)[:, None], known > 0

    def judge(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its share of the likelihood; the first by name wins a tie."""
        languages = self.model.languages
        for part in batched(texts, TEXTS):
            split = [WORDS.findall((text or "").lower()) for text in part]
            if len(self) > REMEMBERED_WORDS or len(self) * len(languages) > REMEMBERED:
                self.clear()
            if languages:
                for words in batched(set().union(*split) - self.keys(), max(1, SCORES // len(languages))):
                    self._add(words)
            for words in split:
                if not languages or not any(map(str.isalpha, "".join(words))):
                    yield UNDETERMINED, 0.0
                    continue
                rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
                likelihood = self.table[rows].sum(axis=0)
                best = int(np.argmax(likelihood))
                yield languages[best], float(1 / np.exp(likelihood - likelihood[best]).sum())


def _predict(broadcast) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(broadcast.value)
        for batch in texts:
            yield pd.DataFrame(list(scores.judge(batch)), columns=["lang", "score"])

    return run


def predicted(spark: SparkSession, model: LanguageModel, text: F.Column) -> F.Column:
    """A struct of ``lang`` and ``score``; ``und`` and 0 for null texts and texts without a letter."""
    return F.pandas_udf(_predict(spark.sparkContext.broadcast(model)), "lang string, score double")(text)


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model fitted on three quarters of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_identified(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``documents`` whose language can be told; the others have no letters or fit several languages alike.

    Verdicts are stored by row number before the documents are written, so that
    no task holds whole rows while it judges their texts.
    """
    spark = documents.sparkSession
    scratch = ScratchTables(spark)
    rows = numbered(documents, scratch)
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    judged = rows.select("row_id", predicted(spark, model, F.col("row.text")).alias("found"))
    untold = (F.col("found.lang") == UNDETERMINED) | (F.col("found.score") < least_score)
    dropped = scratch.store(judged.where(untold).select("row_id"), BATCH_TEXTS)
    return rows.join(dropped, "row_id", "left_anti").select("row.*")
