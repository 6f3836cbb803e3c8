"""Documents linked by the Jaccard similarity of their word shingles.

Put all shingles in one order. Two sets of at least the given similarity then
share one of their first few elements, so each set is indexed by those. Any
order will do. Here shingles that many texts hold come last, so that texts
with a common passage rarely meet for that alone. If the sets must be very
similar, an entry can stand for several shingles at once, which unlike texts
hardly ever share, however many texts there are; see
:mod:`tillroll.llm.segments`. Sets that share an index entry are candidates.
Where entries are single shingles, a bit sketch of each set gives the least
number of elements in which two of them differ, which rules out most false
candidates. The others are verified on their whole sets, so no link is missed
and none is wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import connected_components, numbered
from tillroll.llm.segments import segment_entries
from tillroll.llm.shingles import mixed, shingles, text_buffers
from tillroll.scratch import BATCH_TEXTS, ScratchTables

#: Shingles that one verification task holds of each of its two sides, about.
BLOCK_SHINGLES = 3_000_000
#: Texts that common shingles are looked for in: this share of all, and no more than so many.
SAMPLED_SHARE, SAMPLED_TEXTS = 1 / 16, 20_000
#: Common shingles that are told apart from rare ones.
COMMON_SHINGLES = 500_000
#: Similarity in hundredths from which on sets are indexed by segments, which then hold six shingles or more on average.
SEGMENTED_PERCENT = 88
#: Sets of an index entry that are compared in pairs; those of a larger entry are verified together.
PAIRED_SETS = 100


@dataclass(frozen=True)
class CommonShingles:
    """Shingles found in several sampled texts, sorted, and how many texts had each."""

    shingles: np.ndarray
    texts: np.ndarray


NONE_COMMON = CommonShingles(np.empty(0, np.uint64), np.empty(0, np.int64))


def index_entries(elements: np.ndarray, percent: int, common: CommonShingles = NONE_COMMON) -> np.ndarray:
    """The first elements of a set, rare ones before common ones; one more than a similar set can lack."""
    count = len(elements)
    wanted = count + 1 - -(-percent * count // 100) if count else 0
    if not len(common.shingles):
        return elements[:wanted]
    places = np.minimum(np.searchsorted(common.shingles, elements), len(common.shingles) - 1)
    texts = np.where(common.shingles[places] == elements, common.texts[places], 0)
    return elements[np.argsort(texts, kind="stable")[:wanted]]


def sketch(elements: np.ndarray) -> bytes:
    """Whether an odd number of elements falls on each bit, with at least two bits for each element."""
    bits = max(64, 1 << (2 * len(elements) - 1).bit_length()) if len(elements) else 64
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(one: bytes, one_size: int, other: bytes, other_size: int, percent: int) -> bool:
    """False only if the sets differ in more elements than similar ones can.

    Every bit in which two sketches differ stands for at least one element that
    only one set has. The longer sketch is folded to the length of the shorter.
    """
    low, high = sorted((one, other), key=len)
    folded, length = int.from_bytes(high, "little"), len(high)
    while length > len(low):
        length //= 2
        folded = (folded >> 8 * length) ^ (folded & ((1 << 8 * length) - 1))
    differences = max((folded ^ int.from_bytes(low, "little")).bit_count(), abs(one_size - other_size))
    return (100 + percent) * differences <= (100 - percent) * (one_size + other_size)


IDENTITY = pa.schema({"row_id": pa.int64(), "size": pa.int64(), "first": pa.int64(), "second": pa.int64(), "sketch": pa.binary()})


def _identity(elements: np.ndarray) -> tuple[int, int, int, bytes]:
    """The size of a set, two sums that identify it, and its sketch."""
    first, second = (values.view(np.int64).sum() for values in (elements, mixed(elements)))
    return len(elements), int(first), int(second), sketch(elements)


def _identify(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of (row_id, text) to the size of each set, two sums that identify it, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row_id, *_identity(shingles(text, words))) for row_id, text in zip(batch["row_id"].to_pylist(), text_buffers(batch["text"]), strict=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(IDENTITY.names, row, strict=True)) for row in rows], IDENTITY)

    return run


def _index(words: int, entries_of: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of (row_id, text) to a row for each entry that ``entries_of`` takes from each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [entries_of(shingles(text, words)).view(np.int64) for text in text_buffers(batch["text"])]
            row_ids = np.repeat(batch["row_id"].to_numpy(), [len(own) for own in entries])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_ids, pa.int64()), pa.array(np.concatenate([np.empty(0, np.int64), *entries]), pa.int64())], ["row_id", "entry"]
            )

    return run


def common_shingles(texts: DataFrame, count: int, words: int) -> CommonShingles:
    """The shingles that most of a bounded choice of ``texts`` hold; they only decide the order of the index."""
    share = min(SAMPLED_SHARE, SAMPLED_TEXTS / max(count, 1))
    chosen = texts.where(F.pmod(F.xxhash64("row_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    held = chosen.mapInArrow(_index(words, lambda elements: elements), "row_id long, entry long").groupBy("entry").agg(F.count("*").alias("texts"))
    found = held.where("texts > 1").orderBy(F.desc("texts"), "entry").limit(COMMON_SHINGLES).toArrow()
    entries, counts = found["entry"].to_numpy().view(np.uint64), found["texts"].to_numpy()
    order = np.argsort(entries)
    return CommonShingles(entries[order], counts[order])


def index_of(texts: DataFrame, count: int, words: int, percent: int) -> DataFrame:
    """``row_id`` and ``entry``: similar sets have at least one entry in common, and others seldom do."""
    if percent >= SEGMENTED_PERCENT:
        entries_of = lambda elements: segment_entries(elements, percent)
    else:
        common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, count, words))
        entries_of = lambda elements: index_entries(elements, percent, common.value)
    return texts.mapInArrow(_index(words, entries_of), "row_id long, entry long")


def similar_groups(rows: DataFrame, text_column: str, words: int, percent: int, scratch: ScratchTables) -> DataFrame:
    """``row_id``, ``size`` and ``component`` of each numbered row; ``component`` is the smallest row id linked to it.

    Rows link when their sets of ``words``-word shingles share ``percent``
    hundredths of their union. Rows with equal sets are joined first and
    appear once from then on, so thousands of copies cost as much as one. A
    row without words links with nothing.
    """
    texts = rows.select("row_id", F.col("row").getField(text_column).alias("text"))
    sets = scratch.store(
        texts.mapInArrow(_identify(words), "row_id long, size long, first long, second long, sketch binary"), BATCH_TEXTS
    )
    leaders = sets.where("size > 0").groupBy("size", "first", "second").agg(F.min("row_id").alias("leader"))
    led = scratch.store(sets.select("row_id", "size", "first", "second").join(leaders, ["size", "first", "second"], "left").select(
        "row_id", "size", F.coalesce("leader", "row_id").alias("leader")
    ))
    followers = scratch.store(led.where("row_id <> leader").select("row_id"))
    leading = texts.join(followers, "row_id", "left_anti")
    entries = index_of(leading, sets.count(), words, percent)
    families = families_of_entries(entries, scratch) if percent >= SEGMENTED_PERCENT else candidate_families(entries, sets, percent, scratch)
    # Stored first: comparing and joining in one stage would take two Python workers a core.
    links = scratch.store(verified_links(texts, families, led, words, percent, scratch), BATCH_TEXTS)
    components = scratch.store(connected_components(links, scratch))
    return led.join(components, led["leader"] == components["node"], "left").select(
        "row_id", "size", F.coalesce("component", "leader").alias("component")
    )


def families_of_entries(entries: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``node`` and ``component`` of the rows that share index entries, directly or through others.

    Every row of an entry is linked to its first one, so many copies of a text
    cost no more than as many different texts. For entries that unlike sets
    seldom share.
    """
    in_entry = Window.partitionBy("entry").orderBy("row_id")
    links = entries.select(F.first("row_id").over(in_entry).alias("a"), F.col("row_id").alias("b")).where("a <> b")
    return scratch.store(connected_components(scratch.store(links, BATCH_TEXTS), scratch))


def candidate_families(entries: DataFrame, sets: DataFrame, percent: int, scratch: ScratchTables) -> DataFrame:
    """``node`` and ``component`` of the rows that may be similar, directly or through others.

    Rows that share an index entry are linked unless their sketches in ``sets``
    rule it out. In an entry with very many rows, all are linked to the first.
    """
    in_entry = Window.partitionBy("entry")
    shared = scratch.store(
        entries.select("row_id", "entry", F.count("*").over(in_entry).alias("rows"), F.min("row_id").over(in_entry).alias("low")).where("rows > 1"),
        BATCH_TEXTS,
    )
    paired = shared.where(F.col("rows") <= PAIRED_SETS)
    pairs = paired.select("entry", F.col("row_id").alias("a")).join(paired.select("entry", F.col("row_id").alias("b")), "entry")
    pairs = pairs.where("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("row_id").alias(side), F.struct("sketch", "size").alias(f"set_{side}")), side)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[batch[f"set_{side}"].field(name).to_pylist() for name in ("sketch", "size")] for side in ("a", "b")]
            kept = [may_be_similar(*both, percent) for both in zip(*sides[0], *sides[1], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    crowded = shared.where(F.col("rows") > PAIRED_SETS).where("low <> row_id").select(F.col("low").alias("a"), F.col("row_id").alias("b"))
    links = scratch.store(pairs.select("a", "b", "set_a", "set_b").mapInArrow(possible, "a long, b long").union(crowded))
    return scratch.store(connected_components(links, scratch))


def verified_links(
    texts: DataFrame, families: DataFrame, led: DataFrame, words: int, percent: int, scratch: ScratchTables,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Links ``a``, ``b`` that join exactly the similar rows of each family.

    A large family is dealt into blocks and each pair of blocks is compared in
    a task of its own. A task returns enough links to join what is similar,
    never all pairs.
    """
    sized = families.join(led.select("row_id", "size"), families["node"] == F.col("row_id")).drop("row_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("size") / block_shingles).alias("blocks"))
    placed = scratch.store(
        sized.join(blocks, "component").select(
            "node", F.col("component").alias("family"), "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")
        )
    )
    pairs = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    members = (
        texts.join(placed, texts["row_id"] == placed["node"])
        .select("row_id", "text", "family", "block", pairs)
        .select("row_id", "text", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_ids, sets = [], []
        for batch in batches:
            row_ids += batch["row_id"].to_pylist()
            sets += [shingles(text, words) for text in text_buffers(batch["text"])]
        links = similar_pairs(sets, percent)
        yield pa.RecordBatch.from_pydict(
            {"a": pa.array([row_ids[i] for i, _ in links], pa.int64()), "b": pa.array([row_ids[j] for _, j in links], pa.int64())}
        )

    return members.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that join the similar sets, at most one for each set less one.

    Each set is first compared with the one that was first to have most of its
    elements, which joins near copies at once. Only sets outside the largest
    group are then compared with all others, by counting their elements' owners.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    if not sizes.sum() or len(sets) < 2:
        return []
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable").astype(np.int32)
    elements = elements[order]
    new = np.concatenate([[True], elements[1:] != elements[:-1]])
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    # The number of each element, and where its owners start and end.
    numbers = np.empty_like(order)
    numbers[order] = np.cumsum(new, dtype=np.int32) - 1
    starts = np.append(np.flatnonzero(new), len(order)).astype(np.int32)
    del elements, order, new
    at = np.concatenate([[0], np.cumsum(sizes)])
    parent = list(range(len(sets)))
    links = []

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    def link(one: int, other: int) -> None:
        if (low := root(other)) != (high := root(one)):
            parent[max(low, high)] = min(low, high)
            links.append((other, one))

    for one in np.flatnonzero(sizes).tolist():
        first = owners[starts[numbers[at[one] : at[one + 1]]]]
        first = first[first < one]
        if len(first):
            other = int(np.bincount(first).argmax())
            places = np.searchsorted(sets[other], sets[one])
            shared = int((sets[other][np.minimum(places, sizes[other] - 1)] == sets[one]).sum())
            if 100 * shared >= percent * (sizes[one] + sizes[other] - shared):
                link(one, other)
    largest = int(np.bincount([root(one) for one in range(len(sets))]).argmax())
    for one in np.flatnonzero(sizes).tolist():
        if root(one) == root(largest):
            continue
        own = numbers[at[one] : at[one + 1]]
        counts = starts[own + 1] - starts[own]
        places = np.repeat(starts[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[places], minlength=len(sets))
        for other in np.flatnonzero(100 * shared >= percent * (sizes + sizes[one] - shared)).tolist():
            if shared[other]:
                link(one, other)
    return links


def keep_one_of_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of linked ones, in its own columns."""
    scratch = ScratchTables(documents.sparkSession)
    rows = numbered(documents, scratch)
    groups = similar_groups(rows, "text", words, percent, scratch)
    dropped = scratch.store(groups.where("row_id <> component").select("row_id"))
    return rows.join(dropped, "row_id", "left_anti").select("row.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of three-word shingles and the smallest id linked to it at 90%."""
    scratch = ScratchTables(spark)
    rows = numbered(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), scratch)
    groups = scratch.store(similar_groups(rows, "text", 3, 90, scratch).join(rows.select("row_id", "row.doc_id"), "row_id"))
    smallest = scratch.store(groups.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return groups.join(smallest, "component").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
