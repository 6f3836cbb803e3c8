"""Best-fit packing of documents into training sequences.

Every piece of a document needs tokens, a place among the sequence's
documents and attention work (the square of its length). The longest pieces
go first, each into the sequence that it leaves fullest, among those with room
in all three respects.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import tokenizer_definition, word_encoder
from tillroll.scratch import BATCH_TEXTS, ScratchTables

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Documents that share a packing task; more of them leave fewer gaps and take more time.
GROUP_DOCUMENTS = 10_000
GROUP_CHARS = 1 << 28
WEIGHTS = (1.0, 0.001, 0.001)


def pack(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its place there.

    ``capacity`` bounds a bin's tokens, pieces and summed squared lengths.
    Residuals and needs are measured in parts of it. Rule ``norm`` takes the
    bin with the smallest weighted norm of what is left afterwards, ``dot``
    the one whose residual has the smallest weighted dot-product with the
    need. The lower bin wins a tie. A piece that fits no bin opens one.
    """
    needs = np.stack([lengths, np.ones_like(lengths), lengths.astype(np.int64) ** 2], axis=1).astype(np.int64)
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left = np.empty((len(lengths), 3), np.int64)
    number = np.empty(len(lengths), np.int64)
    scale = np.sqrt(weights) / capacity
    smallest, opened, used = int(lengths.min(initial=1)), 0, 0
    for step, piece in enumerate(np.argsort(-lengths, kind="stable")):
        need = needs[piece]
        fits = np.flatnonzero((left[:used] >= need).all(axis=1)) if used and need[0] < capacity[0] else ()
        if len(fits):
            rest = left[fits] * scale
            score = rest @ (need * scale) if rule == "dot" else (((left[fits] - need) * scale) ** 2).sum(axis=1)
            chosen = int(fits[np.argmin(score)])
        else:
            chosen, used = used, used + 1
            left[chosen], number[chosen] = capacity, opened
            opened += 1
        bins[piece], places[piece] = number[chosen], capacity[0] - left[chosen, 0]
        left[chosen] -= need
        if step % 256 == 255 or left[chosen, 0] == 0:
            kept = (left[:used, 0] >= smallest) & (left[:used, 1] > 0)
            count = int(kept.sum())
            left[:count], number[:count], used = left[:used][kept], number[:used][kept], count
    return bins, places


def _pieces(definition: str, groups: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            rows: list[tuple] = []
            texts = encoder.documents(batch["text"])
            for row, (doc_id, ids) in enumerate(zip(batch["doc_id"].to_pylist(), texts, strict=True)):
                data = np.append(ids, END_OF_TEXT).astype("<u4")
                for piece, start in enumerate(range(0, len(data), length)):
                    part = data[start : start + length]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), row))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            arrays = [pa.array(column, pa.int64()) for column in columns]
            order = pc.add(pc.take(batch["row_id"], arrays[5]), arrays[1]).to_numpy()
            arrays[5] = pa.array(order % groups)
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "group"])
        encoder.forget_words()

    return run


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS, most_documents: int | None = None,
    most_attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS, rule: str = "norm",
) -> DataFrame:
    """One row for each piece of each document, with its sequence and its offset there.

    A document's ids end with the end-of-text id; a null text is empty. Only
    documents longer than a sequence are cut, into full pieces and a rest.
    ``most_documents`` and ``most_attention`` bound a sequence's pieces and
    its summed squared lengths; by default only its tokens are bounded, and
    ``most_attention`` must admit a full sequence. Documents are dealt over
    groups that are packed apart, and each leaves a sequence or two unfilled.
    """
    count, chars = documents.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    groups = max(1, -(-count // GROUP_DOCUMENTS), -(-chars // GROUP_CHARS))
    capacity = np.array([sequence_tokens, most_documents or sequence_tokens, most_attention or sequence_tokens**2], np.int64)
    if capacity[2] < sequence_tokens**2:
        raise ValueError("most_attention must admit a full sequence")
    factors = np.array(weights)

    def fill(pieces: pd.DataFrame) -> pd.DataFrame:
        bins, places = pack(pieces["length"].to_numpy(), capacity, factors, rule)
        return pieces.assign(sequence_id=pieces["group"] + groups * bins, offset=places).drop(columns="group")

    texts = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row_id"))
    pieces = ScratchTables(documents.sparkSession).store(
        texts.mapInArrow(
            _pieces(tokenizer_definition(tokenizer), groups, sequence_tokens),
            "doc_id long, piece long, start long, length long, ids_crc32 long, group long",
        ),
        BATCH_TEXTS,
    )
    return pieces.groupBy("group").applyInPandas(fill, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long").withColumn("piece", F.col("piece").cast("int"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
