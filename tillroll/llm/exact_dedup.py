"""Exact duplicates by composable polynomial fingerprints.

The fingerprint of a text is its UTF-8 length and the value of its bytes as a
polynomial at two fixed points, modulo two primes. The fingerprint of two
joined parts follows from theirs: shift the first by the length of the second
and add. So the chunks of a huge document are hashed in parallel and summed.
Texts with equal fingerprints are then compared chunk by chunk, so a collision
never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rows import numbered
from tillroll.scratch import BATCH_TEXTS, ScratchTables, broadcast_if_few

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_284_865_837, 911_382_323)
CHUNK_BYTES = 1 << 16
HUGE_CHARS = 1 << 22
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: F.Column) -> F.Column:
    """Each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def powers(count: int, primes: tuple[int, ...]) -> np.ndarray:
    """Falling powers of the bases, one column for each prime; the last row is 1."""
    table = np.ones((count, len(primes)), np.int64)
    for column, (base, prime) in enumerate(zip(BASES, primes, strict=False)):
        value = 1
        for row in range(count - 2, -1, -1):
            value = value * base % prime
            table[row, column] = value
    return table


def chunk_values(chunk: bytes, falling: np.ndarray, primes: tuple[int, ...]) -> list[int]:
    """The chunk's polynomial at each base."""
    sums = np.frombuffer(chunk, np.uint8).astype(np.int64) @ falling[len(falling) - len(chunk) :]
    return [int(value) % prime for value, prime in zip(sums, primes, strict=True)]


def shifted(value: int, places: int, base: int, prime: int) -> int:
    """A part's value once ``places`` more bytes follow it."""
    return value * pow(base, places, prime) % prime


def _hash_texts(primes: tuple[int, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of (row_id, after, text) to (row_id, bytes, first, second); ``after`` bytes follow the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        falling = powers(CHUNK_BYTES, primes)
        for batch in batches:
            sizes, first, second = [], [], []
            for after, text in zip(batch["after"].to_pylist(), batch["text"], strict=True):
                data = text.as_buffer()
                totals, left = [0, 0], data.size + after
                for start in range(0, data.size, CHUNK_BYTES):
                    chunk = data.slice(start, min(CHUNK_BYTES, data.size - start))
                    left -= chunk.size
                    for i, value in enumerate(chunk_values(chunk, falling, primes)):
                        totals[i] = (totals[i] + shifted(value, left, BASES[i], primes[i])) % primes[i]
                sizes.append(data.size)
                first.append(totals[0])
                second.append(totals[1])
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64())],
                ["row_id", "bytes", "first", "second"],
            )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (row_id, leader, text) to one row for each chunk, at most 16 MB of them at a time."""
    per_batch = 256
    for batch in batches:
        for row_id, leader, text in zip(batch["row_id"].to_pylist(), batch["leader"].to_pylist(), batch["text"], strict=True):
            data = text.as_buffer()
            starts = range(0, data.size, CHUNK_BYTES)
            for at in range(0, len(starts), per_batch):
                part = starts[at : at + per_batch]
                chunks = [data.slice(s, min(CHUNK_BYTES, data.size - s)).to_pybytes() for s in part]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row_id] * len(part), pa.int64()),
                        pa.array([leader] * len(part), pa.int64()),
                        pa.array([s // CHUNK_BYTES for s in part], pa.int64()),
                        pa.array([data.size - s - len(c) for s, c in zip(part, chunks, strict=True)], pa.int64()),
                        pa.array(chunks, pa.binary()),
                    ],
                    ["row_id", "leader", "chunk", "after", "text"],
                )


CHUNKS = "row_id long, leader long, chunk long, after long, text binary"
PRINTS = "row_id long, bytes long, first long, second long"
FINGERPRINT = ["bytes", "first", "second"]


def fingerprints(texts: DataFrame, primes: tuple[int, ...] = PRIMES, huge_chars: int = HUGE_CHARS) -> DataFrame:
    """``row_id``, ``bytes``, ``first`` and ``second`` for every (``row_id``, ``text``).

    Texts of over ``huge_chars`` characters are cut into chunk rows, dealt out
    over the cluster, hashed apart and summed.
    """
    whole = texts.where(F.length("text") <= huge_chars).select(
        "row_id", F.lit(0).cast("long").alias("after"), F.col("text").cast("binary").alias("text")
    )
    chunks = (
        texts.where(F.length("text") > huge_chars)
        .select("row_id", F.col("row_id").alias("leader"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(_cut, CHUNKS)
        .repartition("row_id", "chunk")
        .select("row_id", "after", "text")
    )
    parts = chunks.mapInArrow(_hash_texts(primes), PRINTS).groupBy("row_id").agg(
        F.sum("bytes").alias("bytes"),
        (F.sum("first") % primes[0]).alias("first"),
        (F.sum("second") % primes[1]).alias("second"),
    )
    return whole.mapInArrow(_hash_texts(primes), PRINTS).union(parts)


def find_copies(
    rows: DataFrame, id_column: str, text_column: str, scratch: ScratchTables, primes: tuple[int, ...] = PRIMES,
    huge_chars: int = HUGE_CHARS,
) -> DataFrame:
    """For each numbered row: ``row_id``, ``id``, ``leader``, ``keep_id`` and ``group_size``.

    ``leader`` is the row that stays of all rows with the same normalised
    text: the one with the smallest id, the first of them if the id repeats;
    null ids come last. Null texts equal empty ones.
    """
    text = normalised(F.col("row").getField(text_column))
    prints = fingerprints(rows.select("row_id", text.alias("text")), primes, huge_chars)
    ids = rows.select("row_id", F.col("row").getField(id_column).alias("id"))
    open_rows = scratch.store(prints.join(ids, "row_id"), BATCH_TEXTS)
    settled = []
    while True:
        repeated = _repeated(open_rows, scratch)
        members = scratch.store(
            open_rows.where("bytes > 0").join(broadcast_if_few(repeated), FINGERPRINT).select("row_id", "leader")
        )
        others = scratch.store(_differing(rows, text, members), BATCH_TEXTS)
        if others.isEmpty():
            settled.append(_with_leaders(open_rows, repeated))
            break
        same = scratch.store(open_rows.join(others, "row_id", "left_anti"))
        settled.append(_with_leaders(same, _repeated(same, scratch)))
        open_rows = scratch.store(open_rows.join(others, "row_id", "left_semi"))
    return reduce(DataFrame.union, settled)


def _repeated(prints: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Each fingerprint of several rows, with the row that leads them, its id and their number.

    The stored table lets Spark split a group of very many copies when it joins them.
    """
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row_id")
    groups = prints.groupBy(*FINGERPRINT).agg(F.min(order).alias("top"), F.count("*").alias("group_size"))
    return scratch.store(groups.where("group_size > 1").select(
        *FINGERPRINT, F.col("top.row_id").alias("leader"), F.col("top.id").alias("keep_id"), "group_size"
    ))


def _differing(rows: DataFrame, text: F.Column, members: DataFrame) -> DataFrame:
    """Members whose text is not their leader's: at least one chunk differs."""
    chunks = (
        rows.join(broadcast_if_few(members), "row_id")
        .select("row_id", "leader", text.cast("binary").alias("text"))
        .mapInArrow(_cut, CHUNKS)
    )
    leading = chunks.where("row_id = leader").select(F.col("leader"), "chunk", F.col("text").alias("leading"))
    return (
        chunks.where("row_id <> leader")
        .join(leading, ["leader", "chunk"])
        .where("text <> leading")
        .select("row_id")
        .distinct()
    )


def _with_leaders(prints: DataFrame, repeated: DataFrame) -> DataFrame:
    """Every row with its leader; a row with a fingerprint of its own leads itself."""
    alone = F.col("leader").isNull()
    return prints.join(broadcast_if_few(repeated), FINGERPRINT, "left").select(
        "row_id", "id", F.coalesce("leader", "row_id").alias("leader"),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts, in its own columns."""
    scratch = ScratchTables(documents.sparkSession)
    rows = numbered(documents, scratch)
    copies = find_copies(rows, id_column, text_column, scratch).where("row_id <> leader").select("row_id")
    dropped = scratch.store(copies)
    return rows.join(broadcast_if_few(dropped), "row_id", "left_anti").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays of its copies, their number and the text's SHA-256."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scratch = ScratchTables(spark)
    rows = numbered(documents, scratch)
    digests = rows.select("row_id", F.sha2(normalised(F.col("row.text")).cast("binary"), 256).alias("text_sha256"))
    return find_copies(rows, "doc_id", "text", scratch).join(digests, "row_id").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("row_id") == F.col("leader")).alias("kept"), "text_sha256"
    )
