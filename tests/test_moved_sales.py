"""Sales cross the network once, and with short customer ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows_of
from tillroll.functions import packed, unpacked
from tillroll.operators import business, history, quality
from tillroll.plans.build import write_clustered_fact
from tillroll.plans.warehouse import Warehouse

# Made-up customer ids: hexadecimal ones, and text that only looks like it.
CUSTOMERS = ["ab" * 32, "0012", "AB", "abc", "", "ab\n", "\u00e9", "unknown", None]


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_automatic_broadcast(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def typed_tables(spark):
    day = dt.date(2020, 1, 2)
    sales = spark.createDataFrame(
        [(day, customer, article, Decimal("1.50"), 1) for customer in CUSTOMERS for article in ("a", "b", "x")],
        "t_dat date, customer_id string, article_id string, price decimal(11,2), sales_channel_id int",
    )
    articles = spark.createDataFrame([("a", "p"), ("b", "p"), ("b", "p")], "article_reference string, product_reference string")
    channels = spark.createDataFrame([(1, "shop")], "sales_channel_id int, sales_channel_name string")
    return sales, articles, channels


def test_packed_text_comes_back(spark):
    texts = spark.createDataFrame([(text,) for text in CUSTOMERS], "text string")
    rows = texts.select("text", packed("text").alias("short"), unpacked(packed("text")).alias("again")).collect()
    assert [row["again"] for row in rows] == CUSTOMERS
    assert len(rows[0]["short"]) == 33 and len({bytes(row["short"]) for row in rows if row["text"] is not None}) == len(CUSTOMERS) - 1


def test_stored_fact_keeps_every_customer_id_and_is_small(spark):
    fact = business.bss_sales(*typed_tables(spark))
    warehouse = Warehouse.for_run(spark, "moved")
    assert_same_rows(rows_of(write_clustered_fact(warehouse, fact)), rows_of(fact))
    files = [row[0] for row in warehouse.read("bss_sales").select(F.input_file_name()).distinct().collect()]
    assert files and all(".zstd." in file for file in files)


def test_sales_stay_in_place_unless_articles_are_many(spark, monkeypatch, no_automatic_broadcast):
    sales, articles, channels = typed_tables(spark)
    few = business.bss_sales(sales, articles, channels)
    assert "BroadcastHashJoin" in plan_of(few)
    monkeypatch.setattr(business, "BROADCAST_ROWS", 0)
    many = business.bss_sales(sales, articles, channels)
    assert "BroadcastHashJoin" not in plan_of(many) and "unhex" in plan_of(many)
    assert_same_rows(rows_of(many), rows_of(few))
    assert few.count() == 3 * len(CUSTOMERS)


def test_orphans_are_counted_before_they_move(spark, no_automatic_broadcast):
    repeats = 2 * quality.REPEATED_ROWS + 1
    child = spark.range(repeats).select(F.lit("ab").alias("id")).union(spark.createDataFrame([("cd",), ("AB",), (None,)], "id string"))
    parent = spark.createDataFrame([("cd",), (None,)], "id string")
    orphans = quality.check_relationships(child, "id", parent, "id")
    assert "partial_count" in plan_of(orphans)
    assert {tuple(row) for row in orphans.groupBy("from_field").count().collect()} == {("ab", repeats), ("AB", 1)}


def test_sales_meet_article_versions_with_short_customer_ids(spark):
    sales, _, channels = typed_tables(spark)
    versions = spark.createDataFrame(
        [("a", 1, None, "p", "Top", "Shop", "Women")],
        "article_id string, version int, valid_from timestamp_ntz, product_code string, prod_name string, department_name string, section_name string",
    )
    dated = history.with_article_version(sales, versions, channels)
    assert "unhex" in plan_of(dated)
    assert sorted(map(str, (row["customer_reference"] for row in dated.collect()))) == sorted(map(str, CUSTOMERS))
