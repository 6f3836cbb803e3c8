"""Near words and their forms against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tillroll.llm import spelling
from tillroll.scratch import ScratchTables


def near(one, other):
    """Whether one insertion, deletion or replacement turns one word into the other."""
    if len(one) > len(other):
        one, other = other, one
    if len(other) - len(one) > 1 or one == other:
        return False
    at = next((i for i, letter in enumerate(one) if letter != other[i]), len(one))
    return one[at + (len(one) == len(other)):] == other[at + 1:]


def expected(counts):
    neighbours = {word: [] for word in counts}
    for one, other in combinations(counts, 2):
        if near(one, other):
            neighbours[one].append(other)
            neighbours[other].append(one)
    forms = {}
    for word, others in neighbours.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (form, root, counts[word], len(neighbours[word]), counts.get(form))
    return rows


def test_forms_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 8))) for _ in range(500)} | {"aaaa", "aaaaa", "aaaaaa", "baaaa"}
    counts = {word: int(2 ** draw.uniform(0, 9)) for word in words}
    table = ScratchTables(spark).store(spark.createDataFrame(list(counts.items()), "word string, n long"))
    found = {row["word"]: tuple(row)[1:] for row in spelling.word_forms(table, ScratchTables(spark)).collect()}
    assert found == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Colour colour COLOUR colour, color-colors", None, "", "Étés étés 2 ÉTÉS " * 3, "colour " * 50_000 + "color color", "1 2"]
    table = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    found = {row["word"]: tuple(row)[1:] for row in spelling.spelling_variants(table, 4).collect()}
    # Only A-Z are put in lower case.
    assert found == expected({"colour": 50_004, "color": 3, "Étés": 3, "étés": 3, "ÉtÉs": 3})


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "text string"), min_length=3)


@pytest.mark.parametrize("count", [1, 2, 3])
def test_pivots_are_the_cheapest_that_do_not_overlap(count):
    draw = random.Random(count)
    for _ in range(200):
        places = sorted(draw.sample(range(12), draw.randint(2 * count, 9)))
        costs = [draw.randint(1, 9) for _ in places]
        apart = [c for c in combinations(range(len(places)), count) if all(places[b] - places[a] > 1 for a, b in zip(c, c[1:]))]
        chosen = spelling.disjoint_grams(places, costs, count)
        if apart:
            cost = dict(zip(places, costs, strict=True))
            assert len(chosen) == count and sum(cost[p] for p in chosen) == min(sum(costs[i] for i in c) for c in apart)
