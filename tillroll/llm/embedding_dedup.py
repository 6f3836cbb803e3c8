"""Near-duplicate embeddings by range joins in subspaces.

Unit vectors of a cosine of at least c lie within a squared distance of
2 - 2c. Rotate all vectors alike and split them into blocks: in some block,
such a pair lies within the block's share of that distance. So the blocks are
joined by range, each on a grid of its first coordinates, and every pair found
is verified on the whole vectors. A pair counts in the first block that finds
it and in one grid cell only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rows import connected_components, numbered
from tillroll.scratch import ScratchTables

BLOCKS = 4
#: Width of a grid cell in ranges, and vectors that a comparing task holds of each of its two sides, about.
CELL_RANGES = 2.5
TILE_ROWS = 2_000
SLACK = 1e-9


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation; it spreads any direction over all blocks."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _unit(column: pa.ListArray, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _reach(block: slice, size: int, distance: float) -> float:
    """The range in a block: the root of its share of the squared distance."""
    return math.sqrt(distance * (block.stop - block.start) / size) + SLACK


def _cells(distance: float, axes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of (row_id, vector) to each cell that a vector is in or within range of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                turned = _unit(batch["vector"].take(pa.array(rows)), size) @ rotation(size)
                found: list[tuple[np.ndarray, ...]] = []
                for number, block in enumerate(_blocks(size)):
                    reach = _reach(block, size, distance)
                    places = turned[:, block][:, :axes] / (CELL_RANGES * reach)
                    home = np.floor(places).astype(np.int64)
                    for step in product((-1, 0, 1), repeat=places.shape[1]):
                        near = np.floor(places + np.array(step) / CELL_RANGES).astype(np.int64)
                        reached = ((near - home) == step).all(axis=1)
                        found.append((rows[reached], np.full(reached.sum(), number), near[reached], home[reached]))
                names = [[",".join(map(str, cell)) for part in found for cell in part[k].tolist()] for k in (2, 3)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row_id"].take(pa.array(np.concatenate([part[0] for part in found]))),
                        pa.array(np.concatenate([part[1] for part in found]), pa.int32()),
                        pa.array(names[0], pa.string()), pa.array(names[1], pa.string()),
                    ],
                    ["row_id", "block", "cell", "home"],
                )

    return run


def _compare(least: float) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare two tiles of one cell: how many rows each row links to, and links that join them."""
    distance = 2 - 2 * least

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, number, cell, low, high = (key[i].as_py() for i in (1, 2, 3, 4, 5))
        table = pa.Table.from_batches(batches).combine_chunks()
        vectors = _unit(table["vector"].combine_chunks(), size)
        turned, blocks = vectors @ rotation(size), _blocks(size)
        homes, tiles, copies, row_ids = (np.array(table[name].to_pylist()) for name in ("home", "tile", "copies", "row_id"))
        links, labels = np.zeros(len(row_ids), np.int64), row_ids.copy()
        one, two = np.flatnonzero((tiles == low) & (homes == cell)), np.flatnonzero(tiles == high)
        sides = [(one, two)] if low == high else [(one, two), (np.flatnonzero((tiles == high) & (homes == cell)), np.flatnonzero(tiles == low))]
        pairs = []
        for left, right in sides:
            alike = vectors[left] @ vectors[right].T >= least
            a, b = np.nonzero(alike)
            a, b = left[a], right[b]
            both_home = homes[b] == cell
            once = (both_home & (row_ids[a] < row_ids[b])) | (~both_home & (homes[b] > cell))
            a, b = a[once], b[once]
            for earlier, block in enumerate(blocks[: number + 1]):
                near = ((turned[a][:, block] - turned[b][:, block]) ** 2).sum(axis=1) <= _reach(block, size, distance) ** 2
                a, b = (a[near], b[near]) if earlier == number else (a[~near], b[~near])
            pairs.append((a, b))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while True:
            lower = labels.copy()
            np.minimum.at(lower, a, labels[b])
            np.minimum.at(lower, b, labels[a])
            if (lower == labels).all():
                break
            labels = lower
        linked = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(row_ids[linked]), pa.array(labels[linked]), pa.array(links[linked])], ["a", "b", "links"])

    return run


def similar_vectors(
    rows: DataFrame, vector_column: str, group_column: str, scratch: ScratchTables, least: float = 0.98, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """``row_id``, ``n_links`` and ``component`` of each numbered row.

    Rows link when their groups are equal and not null and their cosine is at
    least ``least``. Vectors of different lengths never link, nor do vectors
    that are null, empty or zero or hold a null, NaN or infinite number. Equal
    vectors are compared once and counted as often as they come. A crowded
    cell is dealt into tiles, and each pair of tiles has a task of its own.
    """
    vector = F.col("row").getField(vector_column)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall(vector, finite) & F.exists(vector, lambda x: x != 0) & F.col("row").getField(group_column).isNotNull()
    valid = rows.where(F.coalesce(usable, F.lit(False))).select("row_id", F.col("row").getField(group_column).alias("kind"), vector.alias("vector"))
    distinct = scratch.store(valid.groupBy("kind", "vector").agg(F.min("row_id").alias("leader"), F.count("*").alias("copies")))
    vectors = distinct.select(F.col("leader").alias("row_id"), "kind", "vector", "copies")
    axes = max(1, math.ceil(math.log(max(1, vectors.count() / tile_rows), 4)))
    placed = scratch.store(
        vectors.select("row_id", "vector").mapInArrow(_cells(2 - 2 * least, axes), "row_id long, block int, cell string, home string")
        .join(vectors, "row_id").withColumn("size", F.size("vector"))
    )
    cell = ["kind", "size", "block", "cell"]
    tiles = placed.groupBy(*cell).agg(F.ceil(F.count("*") / tile_rows).alias("tiles"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    dealt = placed.join(tiles, cell).withColumn("tile", F.pmod(F.xxhash64("row_id"), "tiles"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    found = scratch.store(
        paired.select("*", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
        .groupBy(*cell, "low", "high").applyInArrow(_compare(least), "a long, b long, links long")
    )
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    components = scratch.store(connected_components(found, scratch))
    led = valid.join(distinct, ["kind", "vector"]).select(F.col("row_id").alias("member"), "leader", "copies")
    joined = led.join(links, F.col("leader") == F.col("a"), "left").join(components, F.col("leader") == F.col("node"), "left")
    return rows.join(joined, F.col("row_id") == F.col("member"), "left").select(
        "row_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "leader", "row_id").alias("component"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its links of a cosine of 0.98 or more within its label, and the smallest id it reaches."""
    scratch = ScratchTables(spark)
    rows = numbered(spark.read.parquet(f"{data_dir}/embeddings.parquet"), scratch)
    found = scratch.store(similar_vectors(rows, "embedding", "label", scratch).join(rows.select("row_id", "row.vec_id"), "row_id"))
    smallest = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return found.join(smallest, "component").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
