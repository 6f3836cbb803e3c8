"""Corpus operators on small made-up tables, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import chunk_dedup, exact_dedup, language, mixing, packing, secrets, token_output
from tillroll.llm.rows import connected_components, numbered
from tillroll.scratch import ScratchTables

ODD_TEXTS = [None, "", " ", "a b", "a \t\nb", "a b ", "é è", "x" * 200_000, "x" * 199_999 + "y", "x" * 200_000, "Ends here.", "it's <|endoftext|> 12,5!"]


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    """A folder of documents with nulls, repeated ids, huge texts and columns that operators use themselves."""
    folder = str(tmp_path_factory.mktemp("odd"))
    rows = [(i if i != 5 else None, text, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", i, "taken") for i, text in enumerate(ODD_TEXTS)]
    rows.append(rows[3])
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_id int, kept string")
    table.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 2)])
def test_copies_are_exact_even_when_fingerprints_collide(spark, primes):
    scratch = ScratchTables(spark)
    rows = numbered(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string"), scratch)
    found = {r["id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.find_copies(rows, "doc_id", "text", scratch, primes, 150_000).collect()}
    texts = [re.sub(r"[ \t-\r]+", " ", text or "") for text in ODD_TEXTS]
    assert found == {i: (texts.index(text), texts.count(text)) for i, text in enumerate(texts)}


def test_a_fingerprint_is_the_sum_of_its_shifted_parts():
    data, prime, base = bytes(range(200)), exact_dedup.PRIMES[0], exact_dedup.BASES[0]
    value = lambda part: exact_dedup.chunk_values(part, exact_dedup.powers(256, exact_dedup.PRIMES), exact_dedup.PRIMES)[0]
    assert value(data) == (exact_dedup.shifted(value(data[:70]), 130, base, prime) + value(data[70:])) % prime


def test_operators_take_odd_rows_and_no_rows(spark, odd_documents):
    documents = spark.read.parquet(f"{odd_documents}/documents.parquet")
    digests = exact_dedup.document_copies(spark, odd_documents).collect()
    assert len(digests) == documents.count() and sum(r["kept"] for r in digests) == 9
    assert hashlib.sha256(b"").hexdigest() in {r["text_sha256"] for r in digests}
    for operator in (exact_dedup.drop_copies, mixing.mix_documents, language.keep_identified):
        assert operator(documents).columns == documents.columns
        assert operator(documents.limit(0)).count() == 0
    assert packing.pack_documents(documents.limit(0)).count() == token_output.packed_rows(documents.limit(0)).count() == 0
    assert chunk_dedup.document_passages(spark, odd_documents).count() >= 1


def test_packing_is_gapless_and_lossless(spark, odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece in range(-(-len(ids) // 2048)):
            part = ids[piece * 2048 : (piece + 1) * 2048]
            expected[None if doc_id == 5 else doc_id, piece] = (piece * 2048, len(part), zlib.crc32(part.tobytes()))
    places: dict[int, list[tuple[int, int]]] = {}
    for row in packing.packed_documents(spark, odd_documents).collect():
        assert expected[row["doc_id"], row["piece"]] == (row["start"], row["length"], row["ids_crc32"])
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in places.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for row in token_output.document_matrix(spark, odd_documents).collect():
        ids = np.frombuffer(row["token_ids"], "<u2")
        assert len(ids) == 2048
        for doc_id, piece, start, end in zip(row["doc_ids"], row["pieces"], row["position_resets"], row["cumulative_lengths"], strict=True):
            assert expected[doc_id, piece][2] == zlib.crc32(ids[start:end].astype("<u4").tobytes())


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_constraint(rule):
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, places = packing.pack(lengths, np.array([100, 3, 10_000]), np.array([1.0, 0.1, 0.1]), rule)
    for number in np.unique(bins):
        inside = bins == number
        assert lengths[inside].sum() <= 100 and inside.sum() <= 3
        assert sorted(places[inside]) == [0, *np.cumsum(lengths[inside][np.argsort(places[inside])])[:-1]]


def test_best_fit_tree_takes_the_fullest_row():
    assert token_output.best_fit_decreasing([6, 5, 4, 5, 10], 10) == [[4], [0, 2], [1, 3]]


def test_languages_of_held_out_documents(spark, sf01):
    known = {row["doc_id"]: row["lang"] for row in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    found = [row for row in language.document_languages(spark, sf01).collect() if row["held_out"]]
    assert np.mean([row["lang_pred"] == known[row["doc_id"]] for row in found]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in found)


def test_words_beyond_the_bound_are_forgotten_and_scored_again(spark, monkeypatch):
    rows = [("a", "abc abd acb"), ("b", "xyz xzy zyx")]
    model = language.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    texts = [f"{'abc' if i % 2 else 'xyz'} {'abcdefghij'[i // 2 % 10] * (2 + i // 20)}" for i in range(600)]
    expected = list(language.WordScores(model).judge(texts))
    monkeypatch.setattr(language, "REMEMBERED_WORDS", 10)
    scores = language.WordScores(model)
    assert list(scores.judge(texts)) == expected
    assert len(scores) <= 10 + language.TEXTS


def test_a_language_with_few_documents_keeps_its_letters_and_words(spark):
    rng = np.random.default_rng(5)
    text = lambda letters, length: " ".join("".join(rng.choice(list(letters), length)) for _ in range(50))
    rows = [("large", text("abcdefghijklm", 3)) for _ in range(300)] + [("small", "აბგდევზ თიკლმნო"), ("little", "abcdefgh " * 3)]
    scores = language.WordScores(language.fit_languages(spark.createDataFrame(rows, "lang string, text string"), entries=60))
    assert [lang for lang, _ in scores.judge(["აბგდევზ", "ო ნ", "abcdefgh", "mlk"])] == ["small", "small", "little", "large"]


def test_mix_reaches_targets(spark, sf01):
    rows = mixing.document_mix(spark, sf01).collect()
    total, taken = sum(row["size"] for row in rows), sum(row["taken"] for row in rows)
    assert abs(taken / total - 1.5) < 0.02
    assert all(row["taken"] <= 2 * row["size"] and row["target"] <= 2 * row["source_size"] for row in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.document_mix(spark, sf01).collect()))


def test_targets_share_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 100, 3), ("b", 10, 3), (None, 100, 1)], "source string, source_size long, weight int")
    targets = {row["source"]: row["target"] for row in mixing.source_targets(sources, 1.5, 2).collect()}
    assert targets == {"a": 200.0, "b": 20.0, None: 95.0}


def test_weak_credentials_count_only_together(spark):
    # Made-up credentials.
    key, identifier = "Ab1+" * 10, "AKIA" + "Z9" * 8
    texts = [f"é {identifier} and {key} at https://a.example/x", f"only {key} https://a.example", "PassWord = 'abcdefgh' token:short", "0" * 32, None]
    table = spark.createDataFrame(list(enumerate(texts)), "row_id long, text string")
    spans = secrets.credential_spans(table.select("row_id", secrets.matches(table["text"]).alias("matches"))).collect()
    found = {(r["row_id"], secrets.KINDS[r["rank"]].name, (texts[r["row_id"]])[r["start"] : r["end"]]) for r in spans}
    assert found == {
        (0, "access", identifier), (0, "key", key), (0, "endpoint", "https://a.example/x"),
        (2, "assign", "PassWord = 'abcdefgh"), (3, "hex", "0" * 32),
    }


def test_repeated_passages_survive_insertions(spark):
    rng = np.random.default_rng(2)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefghié"), 6)) for _ in range(n))
    passage = words(60)
    texts = [f"{words(40)} {passage} {words(30)}", f"{words(7)} {passage}", words(90), None]
    scratch = ScratchTables(spark)
    rows = numbered(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), scratch)
    (found,) = chunk_dedup.repeated_passages(rows, "text", scratch).collect()
    assert (found["row_id"], found["first_row"]) == (1, 0)
    assert texts[1][found["start"] : found["stop"]] in texts[0]


def passages(spark, texts):
    """The spans of each text by the text that has them first."""
    scratch = ScratchTables(spark)
    rows = numbered(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), scratch)
    return sorted((r["row_id"], r["start"], r["stop"], r["first_row"]) for r in chunk_dedup.repeated_passages(rows, "text", scratch).collect())


def test_every_shared_passage_of_the_least_length_is_found_whole(spark):
    rng = np.random.default_rng(3)
    letters = lambda n: "".join(rng.choice(list("abcdefgh é"), n))
    shared = [letters(120) for _ in range(200)]
    texts = [f"{letters(90)}<{part}>{letters(50)}" for part in shared] + [f"{letters(33)}[{part}]{letters(140)}" for part in shared]
    assert passages(spark, [*texts, letters(50) + shared[0][:119]]) == [(200 + i, 34, 154, i) for i in range(200)]


def test_every_text_that_had_a_part_first_is_named(spark):
    rng = np.random.default_rng(4)
    one, two, own = ("".join(rng.choice(list("abcdefgh "), 300)) for _ in range(3))
    found = passages(spark, [f"1{one}1", f"2{two}2", one + two, f"{own}1{one}1", f"3{own}1{one}1", "-" * 5_000, "-" * 4_000])
    parts = lambda row: {first: (start, stop) for number, start, stop, first in found if number == row}
    assert parts(2) == {0: (0, 300), 1: (300, 600)}
    assert parts(3) == {0: (300, 602)}
    assert set(parts(4)) == {0, 3} and parts(4)[0] == (301, 603) and parts(4)[3][0] == 1 and parts(4)[3][1] >= 301
    assert parts(6) == {5: (0, 4_000)}


def test_texts_keep_all_but_repeated_passages(spark):
    rng = np.random.default_rng(5)
    one, two = ("".join(rng.choice(list("abcdefgh "), 200)) for _ in range(2))
    texts = [f"1{one}1", f"2{two}2", f"x{one}yz{two}", one + two, None, "", "short"]
    table = spark.createDataFrame([(text, "taken", i) for i, text in enumerate(texts)], "text string, spans string, row_id long").coalesce(1)
    found = chunk_dedup.remove_repeated_passages(table)
    assert found.columns == table.columns
    assert {r["row_id"]: r["text"] for r in found.collect()} == dict(enumerate([*texts[:2], "xyz", "", None, "", "short"]))
    assert chunk_dedup.remove_repeated_passages(table.limit(0)).count() == 0


def test_an_insertion_changes_only_the_chunks_around_it():
    text = "".join(np.random.default_rng(6).choice(list("abcdefgh "), 5_000))
    digests = lambda one: set(chunk_dedup.chunks(one)[2].tolist())
    before, after = digests(text), digests(text[:2_500] + "new" + text[2_500:])
    assert len(before) > 150 and len(before - after) <= 12


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    table = spark.createDataFrame(edges, "a long, b long").repartition(8)
    found = dict(map(tuple, connected_components(table, ScratchTables(spark)).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}
