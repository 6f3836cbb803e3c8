"""URL verdicts and near-duplicate embeddings on small made-up tables."""

from __future__ import annotations

import numpy as np

from tillroll.llm import embedding_dedup, url_filter
from tillroll.llm.rows import numbered
from tillroll.scratch import ScratchTables


def test_longest_rule_wins_and_trust_spreads(spark):
    pages = [
        (1, "http://good.net/a", '<a href="http://ok.net/">'), (2, "http://GOOD.net", None), (3, "http://ok.net/", ""),
        (4, "http://farm.net/", "<a href=//bad.net/x>"), (5, "x://sub.bad.net/fine/1?q", ""), (6, "bad.net/", ""), (7, None, None),
        (8, "http://bad.net/", ""),
    ]
    rules = spark.createDataFrame([("good.net", "/", "allow"), ("bad.net", "/", "block"), ("bad.net", "/fine/", "allow")], "rule_host string, rule_path string, ruling string")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_pages(table, rules, ScratchTables(spark)).collect()}
    assert found == {
        1: ("good.net", "/a", "good.net/", "allow"), 2: ("good.net", "", None, "allow"), 3: ("ok.net", "/", None, "allow"),
        4: ("farm.net", "/", None, "block"), 5: ("sub.bad.net", "/fine/1", "bad.net/fine/", "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("bad.net", "/", "bad.net/", "block"),
    }


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(i, f"http://h{i}.example/", f'<a href="http://h{i + 1}.example/">') for i in range(25)]
    rules = spark.createDataFrame([("h24.example", "/", "block")], "rule_host string, rule_path string, ruling string")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.judge_pages(table, rules, ScratchTables(spark)).collect()}
    assert verdicts == dict.fromkeys(range(25), "block")



def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((40, 16)), 5, axis=0)
    vectors += rng.standard_normal(vectors.shape) * rng.choice([0, 0.02, 0.08, 0.2], (len(vectors), 1))
    vectors = vectors.astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], vectors[0].tolist()]
    rows += [(1000 + i, v, None if i == 6 else 0) for i, v in enumerate(odd)]
    scratch = ScratchTables(spark)
    table = numbered(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").coalesce(1), scratch)
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    alike = (exact @ exact.T >= 0.98) & (labels[:, None] == labels)
    for tile_rows in (2000, 3):
        found = embedding_dedup.similar_vectors(table, "embedding", "label", scratch, tile_rows=tile_rows)
        links = {r["vec_id"]: r["n_links"] for r in found.join(table, "row_id").select("row.vec_id", "n_links").collect()}
        assert [links[i] for i in range(len(vectors))] == (alike.sum(axis=1) - 1).tolist()
        assert all(links[1000 + i] == 0 for i in range(len(odd)))
