"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import jaccard_join
from tillroll.llm.rows import numbered
from tillroll.llm.segments import segment_entries
from tillroll.llm.shingles import shingles
from tillroll.scratch import ScratchTables


def plain_shingles(text, words):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()


def plain_components(texts, words, percent):
    sets = [plain_shingles(text, words) for text in texts]
    found = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((found[i], found[j]))
                found = [low if x == high else x for x in found]
    return [len(s) for s in sets], found


def edited_texts(seed, families=12, copies=9):
    """Made-up texts of many lengths, with copies that have a few words changed, dropped or added."""
    rng = random.Random(seed)
    texts = [None, "", " \n ", "One", "one", "one two", "ONE  two", "one two three", "é É", "x\x0by z", "x y\tz"]
    for _ in range(families):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 8, 12, 20, 45, 90, 300, 900]))]
        for _ in range(copies):
            other = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                at = rng.randrange(len(other))
                other[at : at + rng.randrange(2)] = [f"n{rng.randrange(9)}"] * rng.randrange(2)
            texts.append(" ".join(other))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_components_equal_those_of_all_pairs(spark, words, percent):
    texts = edited_texts(percent)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    scratch = ScratchTables(spark)
    table = numbered(rows, scratch)
    found = jaccard_join.similar_groups(table, "text", words, percent, scratch).join(table, "row_id").orderBy("row.doc_id").collect()
    sizes, components = plain_components(texts, words, percent)
    assert [row["size"] for row in found] == sizes
    smallest = {}
    for row in found:
        smallest.setdefault(row["component"], row["row"]["doc_id"])
    assert [smallest[row["component"]] for row in found] == components


def test_similar_sets_always_share_an_index_entry():
    rng = np.random.default_rng(5)
    for percent in (90, 80, 60):
        for size in [*range(1, 40), 100, 333, 1000]:
            for _ in range(10):
                pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
                union = rng.integers(size, 2 * size + 1)
                shared = -(-percent * union // 100)
                left = rng.integers(0, union - shared + 1)
                one, two = np.sort(pool[: shared + left]), np.sort(np.concatenate([pool[:shared], pool[shared + left : union]]))
                assert len(np.intersect1d(jaccard_join.index_entries(one, percent), jaccard_join.index_entries(two, percent)))


def test_similar_sets_always_share_a_segment():
    rng = np.random.default_rng(6)
    for percent in (95, 90, 88):
        for size in [*range(1, 40), 100, 333, 1000]:
            for _ in range(10):
                pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
                union = rng.integers(size, 2 * size + 1)
                shared = -(-percent * union // 100)
                left = rng.integers(0, union - shared + 1)
                one, two = np.sort(pool[: shared + left]), np.sort(np.concatenate([pool[:shared], pool[shared + left : union]]))
                assert len(np.intersect1d(segment_entries(one, percent), segment_entries(two, percent)))


def test_unlike_texts_of_few_phrases_seldom_meet_in_the_index(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(25)}" for _ in range(200)) for _ in range(400)]  # made up; most shingles are in several texts
    plain = spark.createDataFrame(list(enumerate(texts)), "row_id long, text string")
    entries = jaccard_join.index_of(plain, len(texts), 3, 90)
    assert entries.groupBy("entry").count().where("count > 1").count() < len(texts) / 10


def test_blocks_of_a_large_family_join_like_one(spark):
    texts = edited_texts(3, families=2, copies=40)
    rows = numbered(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ScratchTables(spark))
    plain = rows.select("row_id", "row.text")
    led = plain.selectExpr("row_id", "50L as size")
    families = plain.selectExpr("row_id as node", "0L as component")
    results = []
    for block in (100, 1_000_000):
        scratch = ScratchTables(spark)
        links = jaccard_join.verified_links(plain, families, scratch.store(led), 3, 90, scratch, block)
        results.append(sorted(map(tuple, jaccard_join.connected_components(links, scratch).collect())))
    assert results[0] == results[1]


def test_no_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", 7), (2, "a b c d e f", 8), (3, None, None)], "doc_id long, text string, row_id long")
    assert jaccard_join.keep_one_of_similar(rows.limit(0)).count() == 0
    kept = jaccard_join.keep_one_of_similar(rows)
    assert kept.columns == rows.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 3]


def test_a_text_without_words_has_no_shingles():
    assert len(shingles(None, 3)) == len(shingles(b" \t", 3)) == 0


@pytest.mark.parametrize("seed", range(20))
def test_links_of_a_block_join_what_all_pairs_join(seed):
    draw = np.random.default_rng(seed)
    sets = [np.unique(draw.integers(0, draw.integers(5, 40), draw.integers(0, 14)).astype(np.uint64)) for _ in range(30)]

    def joined(links):
        groups = [{i} for i in range(len(sets))]
        for i, j in links:
            if groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
        return groups

    similar = lambda a, b: len(np.intersect1d(a, b)) * 100 >= 60 * len(np.union1d(a, b)) > 0
    every = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])]
    found = jaccard_join.similar_pairs(sets, 60)
    assert set(found) <= {(j, i) for i, j in every} | set(every)
    assert joined(found) == joined(every)


def test_many_near_copies_are_joined_at_once():
    draw = np.random.default_rng(1)
    first = draw.integers(0, 1 << 62, 200, dtype=np.uint64)
    copies = [np.unique(np.where(draw.random(200) < 0.03, draw.integers(0, 1 << 62, 200, dtype=np.uint64), first)) for _ in range(10_000)]
    assert len(jaccard_join.similar_pairs(copies, 80)) == 9_999


def test_sketches_never_rule_out_similar_sets():
    draw = np.random.default_rng(2)
    for size in [*range(1, 40), 100, 333, 5000]:
        for percent in (90, 80, 60):
            pool = draw.integers(0, 2**63, 3 * size, dtype=np.uint64)
            shared = -(-percent * size // 100)
            one, two = pool[:size], np.concatenate([pool[:shared], pool[size : size + draw.integers(0, size - shared + 1)]])
            similar = 100 * shared >= percent * (len(one) + len(two) - shared)
            found = jaccard_join.may_be_similar(jaccard_join.sketch(one), len(one), jaccard_join.sketch(two), len(two), percent)
            assert found or not similar
            if size >= 100:
                other = jaccard_join.sketch(pool[size : 2 * size])
                assert not jaccard_join.may_be_similar(jaccard_join.sketch(one), size, other, size, percent)


def test_texts_with_a_common_passage_form_no_family(spark):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} {' '.join(f'w{rng.randrange(10**6)}' for _ in range(60))}" for _ in range(60)]
    texts.append(f"{texts[0]} more")
    scratch = ScratchTables(spark)
    plain = spark.createDataFrame(list(enumerate(texts)), "row_id long, text string")
    sets = scratch.store(plain.mapInArrow(jaccard_join._identify(5), "row_id long, size long, first long, second long, sketch binary"))
    entries = plain.mapInArrow(jaccard_join._index(5, lambda elements: jaccard_join.index_entries(elements, 80)), "row_id long, entry long")
    families = jaccard_join.candidate_families(entries, sets, 80, scratch)
    assert sorted(map(tuple, families.collect())) == [(0, 0), (60, 0)]


def test_crowded_entries_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAIRED_SETS", 3)
    test_components_equal_those_of_all_pairs(spark, 5, 80)
