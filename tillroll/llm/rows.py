"""Row numbers and linked groups, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import ScratchTables, broadcast_if_few

#: Nodes that a task joins in memory at a time.
LOCAL_NODES = 1_000_000


def numbered(table: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Store ``table`` as ``row_id`` and a struct ``row`` of all its columns.

    Row numbers tell repeated rows apart, and the struct keeps the input's
    column names from clashing with an operator's own.
    """
    return scratch.store(table.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")))


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``edges`` (``a``, ``b``).

    Every pass hangs the larger neighbours of each node, then its smaller
    ones, under the smallest neighbour, and ends with stars built within each
    partition. Passes go on until only stars are left, which takes a number of
    them in the order of the logarithm of the longest chain. Minima combine
    before the shuffle and are stored, so Spark can split a node with very many
    links in the join.
    Nodes without links are not listed.
    """
    stars = lambda links: scratch.store(links.mapInArrow(_local_stars, "a long, b long"))
    current = stars(edges.select("a", "b").where("a <> b"))
    while True:
        ends = current.selectExpr("a as node", "1 as hangs", "0 as holds").union(current.selectExpr("b", "0", "1"))
        loose = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
        if loose.where("hangs > 1 or hangs = 1 and holds = 1").isEmpty():
            break
        both = current.union(current.select("b", "a"))
        roots = scratch.store(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
        larger = both.join(broadcast_if_few(roots), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        following = stars(lowest.union(hung).toDF("a", "b"))
        scratch.drop(current, roots)
        current = following
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the same nodes, each node straight to the smallest one it reaches here."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    def taken() -> pa.RecordBatch:
        pairs = [(node, root(node)) for node in parent if parent[node] != node]
        parent.clear()
        return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        if len(parent) > LOCAL_NODES:
            yield taken()
    yield taken()
