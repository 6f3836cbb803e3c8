"""Token ids packed into rows of equal length, ready for training.

Documents longer than a row are cut without loss. The pieces go longest first
into the fullest row that has room, found in a segment tree over the room left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import tokenizer_definition, word_encoder

ROW_TOKENS = 2048
END_OF_TEXT = 0
GROUP_DOCUMENTS = 8_192
GROUP_CHARS = 1 << 25


class RoomTree:
    """Rows by the room they have left: a segment tree of counts over 0 to ``most``."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """A row with the smallest room of at least ``least``, and that room."""
        node = least + self.leaves
        while not self.counts[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """The pieces of each row, longest first."""
    tree, rows = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, room = tree.take(lengths[piece]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.put(row, room - lengths[piece])
    return rows


def _cut(definition: str, groups: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            owners, pieces, data = [], [], []
            for row, ids in enumerate(encoder.documents(batch["text"])):
                whole = np.append(ids, END_OF_TEXT).astype("<u2" if encoder.narrow else "<u4")
                for piece, start in enumerate(range(0, len(whole), length)):
                    owners.append(row)
                    pieces.append(piece)
                    data.append(whole[start : start + length].tobytes())
            rows, places = pa.array(owners, pa.int64()), pa.array(pieces, pa.int64())
            group = pc.add(batch["row_id"].take(rows), places).to_numpy() % groups
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), places, pa.array(data, pa.binary()), pa.array(group, pa.int64())], ["doc_id", "piece", "ids", "group"]
            )

    return run


PACKED = "sequence_id long, doc_ids array<long>, pieces array<long>, cumulative_lengths array<int>, position_resets array<int>, token_ids binary"


def packed_rows(documents: DataFrame, tokenizer: str | None = None, length: int = ROW_TOKENS) -> DataFrame:
    """One row for each packed sequence.

    ``token_ids`` holds ``length`` little-endian unsigned ids of 16 bits, or 32
    for vocabularies of over 65,536, filled up with the end-of-text id. Segment
    i is piece ``pieces[i]`` of document ``doc_ids[i]``. Its positions count
    from 0 again at ``position_resets[i]``, and it ends at
    ``cumulative_lengths[i]``. Every document ends with the end-of-text id; a
    null text has only that.
    """
    count, chars = documents.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    groups = max(1, -(-count // GROUP_DOCUMENTS), -(-chars // GROUP_CHARS))
    definition = tokenizer_definition(tokenizer)

    def fill(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if word_encoder(definition).narrow else 4
        table = pa.Table.from_batches(batches)
        doc_ids, pieces, ids = (table[name].to_pylist() for name in ("doc_id", "piece", "ids"))
        rows = best_fit_decreasing([len(data) // width for data in ids], length)
        for at in range(0, len(rows), 1024):
            part = rows[at : at + 1024]
            ends = [np.cumsum([len(ids[i]) // width for i in row]).tolist() for row in part]
            columns = [
                [key[0].as_py() + groups * (at + n) for n in range(len(part))],
                [[doc_ids[i] for i in row] for row in part],
                [[pieces[i] for i in row] for row in part],
                ends,
                [[0, *stops[:-1]] for stops in ends],
                [b"".join(ids[i] for i in row).ljust(length * width, b"\0") for row in part],
            ]
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
            names = ["sequence_id", "doc_ids", "pieces", "cumulative_lengths", "position_resets", "token_ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    texts = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row_id"))
    cut = texts.mapInArrow(_cut(definition, groups, length), "doc_id long, piece long, ids binary, group long")
    return cut.groupBy("group").applyInArrow(fill, PACKED)


def document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return packed_rows(spark.read.parquet(f"{data_dir}/documents.parquet"))
