"""Passages that repeat across texts, by chunks that their content defines.

A gear hash of the next few characters picks the cuts: in each ``CUT_PLACES``
places in a row, the lowest one is a cut. A chunk runs from a cut to the first
cut at least ``CHUNK_CHARS`` on, so an insertion changes only the chunks around
it. Texts that share ``PASSAGE_CHARS`` characters share a whole chunk there,
wherever it stands. Each chunk is matched by its digest with the first place
that has it, and matches are extended to both sides by comparing the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import numbered
from tillroll.llm.shingles import mixed, span_hashes, text_buffers
from tillroll.scratch import ScratchTables

#: Characters that a gear hash covers; each shifts the ones before it by four bits out of 64.
GEAR_CHARS = 16
#: Places in a row of which one is a cut.
CUT_PLACES = 38
#: Characters that a chunk has at least.
CHUNK_CHARS = 30
#: Characters from which repeated text is a passage; two texts that share so many share a chunk.
PASSAGE_CHARS = GEAR_CHARS + 2 * CUT_PLACES + CHUNK_CHARS - 2
#: A chunk's start and length travel as one number, ``start * MOST_CHARS + length``; lengths stay below this.
MOST_CHARS = 128
#: Characters by which spans of one passage overlap.
OVERLAP = PASSAGE_CHARS // 2


def gear_hashes(letters: np.ndarray) -> np.ndarray:
    """The gear hash of the ``GEAR_CHARS`` characters from each place on."""
    hashes, width = mixed(letters + np.uint64(1)), 1
    while width < GEAR_CHARS:
        hashes = (hashes[:-width] << np.uint64(4 * width)) + hashes[width:]
        width *= 2
    return hashes


def _extremes(values: np.ndarray, choose: np.ufunc) -> np.ndarray:
    """The lowest or highest of each ``CUT_PLACES`` values in a row."""
    width = 1
    while width < CUT_PLACES:
        step = min(width, CUT_PLACES - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def chunks(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, stops and digests of a text's chunks; none in texts of under ``PASSAGE_CHARS`` characters.

    Every cut starts a chunk, so chunks overlap. Where the same chunk comes
    again and again, as in a line of dashes, only enough of them are kept to
    cover the text.
    """
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if len(letters) < PASSAGE_CHARS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gear_hashes(letters)
    edge = np.zeros(CUT_PLACES - 1, np.uint64)
    cuts = np.flatnonzero(hashes == _extremes(np.concatenate([edge, _extremes(hashes, np.minimum), edge]), np.maximum))
    following = np.searchsorted(cuts, cuts + CHUNK_CHARS)
    starts = cuts[following < len(cuts)]
    stops = cuts[following[: len(starts)]]
    digests = span_hashes(letters, starts, stops)
    fresh = np.append(True, (digests[1:] != digests[:-1]) | (starts[1:] > stops[:-1]))[: len(starts)]
    first = starts[np.maximum.accumulate(np.where(fresh, np.arange(len(starts)), 0))]
    part = (starts - first) // CHUNK_CHARS
    kept = fresh | np.append(True, part[1:] != part[:-1])[: len(starts)] | np.append(fresh[1:], True)[: len(starts)]
    return starts[kept], stops[kept], digests[kept]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [chunks(_decoded(text)) for text in text_buffers(batch["text"])]
        row_ids = np.repeat(batch["row_id"].to_numpy(), [len(starts) for starts, _, _ in found])
        joined = [np.concatenate([np.empty(0, kind), *(one[i] for one in found)]) for i, kind in enumerate((np.int64, np.int64, np.uint64))]
        columns = row_ids, joined[0] * MOST_CHARS + joined[1] - joined[0], joined[2].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["row_id", "spot", "digest"])


def _decoded(text: bytes) -> str:
    return str(text, "utf-8", "replace")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text before and from each wanted place."""
    for batch in batches:
        found = []
        for row_id, data, places in zip(batch["row_id"].to_pylist(), text_buffers(batch["text"]), batch["places"].to_pylist(), strict=True):
            text = _decoded(data)
            found += [(row_id, place, text[max(0, place - CUT_PLACES) : place], text[place : place + PASSAGE_CHARS + 2]) for place in places]
        columns = zip(*found, strict=True) if found else [[]] * 4
        kinds = pa.int64(), pa.int32(), pa.string(), pa.string()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["row_id", "place", "before", "after"])


def _shared(one: str, other: str) -> int:
    """How many characters two texts have in common from their start."""
    return next((i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), min(len(one), len(other)))


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matched chunks with the text around them that matches too; other texts with the same digest are left out."""
    for batch in batches:
        starts, stops = [], []
        for place, *texts in zip(*(batch[name].to_pylist() for name in ("place", "before", "first_before", "after", "first_after")), strict=True):
            after = _shared(texts[2], texts[3])
            starts.append(place - _shared(texts[0][::-1], texts[1][::-1]))
            stops.append(place + after if after >= CHUNK_CHARS else None)
        table = pa.RecordBatch.from_arrays(
            [batch["row_id"], batch["first_row"], batch["shift"], batch["run"], pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
            ["row_id", "first_row", "shift", "run", "start", "stop"],
        )
        yield table.filter(table["stop"].is_valid())


def _joined(spans: DataFrame, keys: list[str], overlap: int, name: str) -> DataFrame:
    """Number, for each of ``keys``, the groups of spans that overlap by ``overlap`` characters or more, or lie in others."""
    in_order = Window.partitionBy(*keys).orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn(name, F.coalesce((F.col("start") > reached - overlap) & (F.col("stop") > reached), F.lit(True)).cast("int"))
    return apart.withColumn(name, F.sum(name).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))


def repeated_passages(rows: DataFrame, text_column: str, scratch: ScratchTables, passage_chars: int = PASSAGE_CHARS) -> DataFrame:
    """``row_id``, ``start``, ``stop`` and ``first_row`` of text that an earlier place has too.

    Positions count characters. The first place, by row and position, keeps
    its text and is not listed; ``first_row`` names it. Where repeated text
    comes from several rows, each of them has its own span, and spans may
    overlap. ``passage_chars`` applies to all repeated text in a row, whoever
    had it first. Null and empty texts have no passages.

    A chunk is compared with its first place only. So a passage of under
    ``2 * PASSAGE_CHARS`` characters can be missed if all its chunks stand in
    still earlier texts that go on differently.
    """
    texts = rows.select("row_id", F.col("row").getField(text_column).alias("text"))
    found = texts.mapInArrow(_chunks, "row_id long, spot long, digest long")
    # One pass over the sorted chunks finds each one's first place; the chunks are sent once and never stored.
    so_far = Window.partitionBy("digest").orderBy("row_id", "spot").rowsBetween(Window.unboundedPreceding, 0)
    matched = found.select("row_id", "spot", F.first("row_id").over(so_far).alias("first_row"), F.first("spot").over(so_far).alias("first_spot"))
    start, first_start = ((F.shiftright(name, MOST_CHARS.bit_length() - 1)).cast("int") for name in ("spot", "first_spot"))
    repeats = matched.where("row_id <> first_row or spot <> first_spot").select(
        "row_id", "first_row", (start - first_start).alias("shift"), start.alias("start"), (start + (F.col("spot") % MOST_CHARS).cast("int")).alias("stop")
    )
    match = ["row_id", "first_row", "shift"]
    runs = _joined(repeats, match, 0, "run").groupBy(*match, "run").agg(F.array_distinct(F.array(F.min("start"), F.max("start"))).alias("ends"))
    ends = scratch.store(runs.select(*match, "run", F.explode("ends").alias("place")))
    wanted = ends.select("row_id", "place").union(ends.select("first_row", F.col("place") - F.col("shift")))
    around = texts.join(wanted.groupBy("row_id").agg(F.collect_set("place").alias("places")), "row_id")
    around = scratch.store(around.mapInArrow(_surroundings, "row_id long, place int, before string, after string"))
    first = around.select(
        F.col("row_id").alias("first_row"), F.col("place").alias("first_place"), F.col("before").alias("first_before"), F.col("after").alias("first_after")
    )
    both = ends.withColumn("first_place", F.col("place") - F.col("shift")).join(first, ["first_row", "first_place"]).join(around, ["row_id", "place"])
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    extended = both.mapInArrow(_extended, "row_id long, first_row long, shift int, run long, start int, stop int")
    spans = extended.groupBy(*match, "run").agg(*bounds)
    spans = _joined(spans, ["row_id", "first_row"], OVERLAP, "group").groupBy("row_id", "first_row", "group").agg(*bounds)
    whole = Window.partitionBy("row_id", "stretch")
    return (
        _joined(spans, ["row_id"], 0, "stretch")
        .withColumn("chars", F.max("stop").over(whole) - F.min("start").over(whole))
        .where(F.col("chars") >= passage_chars)
        .select("row_id", F.col("start").cast("long"), F.col("stop").cast("long"), "first_row")
    )


def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without its spans, which may overlap."""

    def cut(text: str | None, own) -> str | None:
        if text is None or own is None:
            return text
        parts, end = [], 0
        for start, stop in sorted((span["start"], span["stop"]) for span in own):
            parts.append(text[end:start] if start > end else "")
            end = max(end, stop)
        return "".join(parts) + text[end:]

    return pd.Series([cut(text, own) for text, own in zip(texts, spans, strict=True)], dtype=object)


def remove_repeated_passages(documents: DataFrame, text_column: str = "text", passage_chars: int = PASSAGE_CHARS) -> DataFrame:
    """``documents`` in their own columns, each text without the passages that an earlier place has.

    The first place of a passage keeps it, so nothing is lost from the corpus.
    Texts that only repeat others become empty; null texts stay null.
    """
    scratch = ScratchTables(documents.sparkSession)
    rows = numbered(documents, scratch)
    spans = repeated_passages(rows, text_column, scratch, passage_chars)
    listed = scratch.store(spans.groupBy("row_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    without = F.pandas_udf(_without, "string")
    shorter = without(F.col("row").getField(text_column), F.col("spans")).alias(text_column)
    return rows.join(listed, "row_id", "left").select(
        *(shorter if name == text_column else F.col("row").getField(name).alias(name) for name in documents.columns)
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated passage of every document, with the document that has it first."""
    scratch = ScratchTables(spark)
    rows = numbered(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), scratch)
    ids = rows.select("row_id", "row.doc_id")
    passages = repeated_passages(rows, "text", scratch).join(ids, "row_id")
    first = ids.select(F.col("row_id").alias("first_row"), F.col("doc_id").alias("first_doc_id"))
    return passages.join(first, "first_row").select("doc_id", "start", "stop", "first_doc_id")
