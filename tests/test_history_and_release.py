"""Article versions over time, and builds that publish only tested tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators.history import article_history
from tillroll.plans import quality_jobs, tested_build
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.raw import RawTables

FIRST, SECOND, THIRD = (dt.datetime(2020, 9, day) for day in (1, 2, 3))


def test_only_changes_open_versions(spark):
    catalogue = spark.createDataFrame([("a", "red"), ("a", "red"), ("b", None)], "article_id string, colour string")
    deliveries = spark.createDataFrame(
        [("a", "blue", FIRST), ("a", "blue", SECOND), ("a", "red", THIRD), ("b", None, FIRST), ("c", "green", SECOND)],
        "article_id string, colour string, landed_at timestamp_ntz",
    )
    found = {tuple(row) for row in article_history(catalogue, deliveries).collect()}
    assert found == {
        ("a", 1, None, FIRST, "red"), ("a", 2, FIRST, THIRD, "blue"), ("a", 3, THIRD, None, "red"),
        ("b", 1, None, None, None), ("c", 1, SECOND, None, "green"),
    }


def clean_tables(spark, data_dir: str) -> RawTables:
    """The raw tables without repeated keys, nulls and sales that refer to nothing."""
    raw = RawTables.read(spark, data_dir)
    articles, customers = raw.articles.dropDuplicates(["article_id"]), raw.customers.dropDuplicates(["customer_id"])
    sales = (
        raw.sales.dropna().join(articles.select("article_id"), "article_id", "left_semi")
        .join(customers.select("customer_id"), "customer_id", "left_semi").select(*raw.sales.columns)
    )
    return RawTables(sales.where("sales_channel_id in ('1', '2')"), articles, customers, raw.sales_channels)


def test_failed_models_keep_their_published_version(spark, sf001):
    warehouse, clean = Warehouse.for_run(spark, "release_test"), clean_tables(spark, sf001)
    first = {row["model"]: (row["status"], row["failed_checks"]) for row in tested_build.tested_build(warehouse, clean).collect()}
    assert len(first) == 8 and set(first.values()) == {("PUBLISHED", 0)}
    names = list(first)
    before = {name: warehouse.location(name) for name in names}
    assert warehouse.read("bss_sales").count() == clean.sales.where("customer_id <> 'unknown'").count()

    repeated = RawTables(clean.sales, clean.articles.union(clean.articles.limit(1)), clean.customers, clean.sales_channels)
    second = {row["model"]: row["status"] for row in tested_build.tested_build(warehouse, repeated).collect()}
    assert second["bss_articles"] == "FAILED" and second["bss_customers"] == "PUBLISHED"
    assert {second[name] for name in ("bss_sales", "best_selling_by_channel", "age_segmentation")} == {"SKIPPED"}
    changed = {name for name in names if warehouse.location(name) != before[name]}
    assert changed == {name for name, status in second.items() if status == "PUBLISHED"}


def test_sources_with_failed_checks_are_not_released(spark, sf001):
    clean = clean_tables(spark, sf001)
    checks = quality_jobs.raw_source_checks(clean)
    assert len(checks) == 23
    counts = quality_jobs.quality.failure_counts(checks)
    assert {name for name, failures in counts.items() if failures} <= {"not_null_raw_customers_age"}
    found = quality_jobs.quality_summary_by_source_job(spark, sf001)
    by_source = found.groupBy("source_table").agg(
        F.min("released").alias("released"), F.count_if(F.col("status") == "FAIL").alias("failed")
    )
    assert all(row["released"] == (row["failed"] == 0) for row in by_source.collect())
