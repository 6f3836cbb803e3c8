"""What published tables, views and audits hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows_of
from tillroll.operators import quality, reports
from tillroll.plans import build, quality_jobs
from tillroll.plans.models import BusinessModels
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import SALES_FACT_COLUMNS
from tillroll.sources.raw import RawTables


def test_a_view_shows_changes_of_its_source(spark):
    warehouse = Warehouse.for_run(spark, "views")
    warehouse.write_table(spark.range(2), "numbers")
    view = warehouse.publish_view(warehouse.read("numbers").where("id > 0"), "large_numbers")
    assert view.count() == 1
    warehouse.append(spark.range(5, 7), "numbers")
    spark.catalog.refreshTable(f"{warehouse.database}.numbers")
    warehouse.publish_view(warehouse.read("numbers").where("id > 0"), "large_numbers")
    assert spark.table("large_numbers").count() == 3


def test_reports_of_a_stored_ranking_equal_those_without_one(spark, sf001):
    warehouse = Warehouse.for_run(spark, "ranking")
    models = BusinessModels.from_raw(RawTables.read(spark, sf001))
    build.shared_ranking_reports(warehouse, models)
    monthly = reports.monthly_sales_by_channel(models.sales, models.products)
    ranked = reports.ranked_products(monthly)
    expected = {
        "best_selling_by_channel": reports.best_selling_by_channel(ranked),
        "age_segmentation": reports.age_segmentation(ranked, models.sales, models.customers),
    }
    for name, rows in expected.items():
        assert_same_rows(rows_of(warehouse.read(name)), rows_of(rows))


def test_the_fact_is_filtered_before_it_is_shuffled(spark, sf001):
    models = BusinessModels.from_raw(RawTables.read(spark, sf001))
    fact = build.write_clustered_fact(Warehouse.for_run(spark, "filtered"), models.sales)
    report = reports.age_segmentation(models.ranked_products(), fact, models.customers)
    plan = report._jdf.queryExecution().executedPlan().toString()
    semi_join = next(line for line in plan.splitlines() if "LeftSemi" in line)
    assert "BroadcastHashJoin" in semi_join


def test_columns_that_a_contract_misses_are_named(spark, sf001):
    sales = BusinessModels.from_raw(RawTables.read(spark, sf001)).sales
    assert quality.check_columns_exist(sales, SALES_FACT_COLUMNS).isEmpty()
    assert quality.check_column_count(sales, len(SALES_FACT_COLUMNS)).isEmpty()
    lacking = sales.drop("sales_channel_name")
    assert [tuple(r) for r in quality.check_columns_exist(lacking, SALES_FACT_COLUMNS).collect()] == [("sales_channel_name",)]
    assert [tuple(r) for r in quality.check_column_count(lacking, len(SALES_FACT_COLUMNS)).collect()] == [(8, 9)]


def test_a_product_that_differs_from_its_last_sold_article_is_found(spark, sf001):
    models = BusinessModels.from_raw(RawTables.read(spark, sf001))
    check = lambda products: quality.check_product_last_sold(products, models.stage.articles, models.sales).select("product_reference")
    changed = models.sales.agg(F.min("product_reference")).first()[0]
    renamed = F.when(F.col("product_reference") == changed, "another name").otherwise(F.col("product_name"))
    before = {row[0] for row in check(models.products).collect()}
    assert {row[0] for row in check(models.products.withColumn("product_name", renamed)).collect()} == before | {changed}


def test_violations_are_kept_until_their_check_passes(spark):
    audit = Warehouse.for_run(spark, "audit")

    def keep(*ids):
        rows = spark.createDataFrame([(i,) for i in ids], "id int")
        checks = [quality.unique("numbers", rows, "id"), *quality.not_null_all("numbers", rows, ["id"])]
        summary = quality.run_checks(spark, checks, raise_on_failure=False)
        stored = {row["check_name"]: row["rows_stored"] for row in quality_jobs.store_failures(spark, audit, checks, summary).collect()}
        return [check.name for check in checks], stored

    (unique, not_null), stored = keep(1, None, None)
    assert stored == {not_null: 2} and audit.read(not_null).count() == 2 and not audit.exists(unique)
    assert keep(1, 1, 2)[1] == {unique: 1}
    assert [row[0] for row in audit.read(unique).collect()] == [1] and not audit.exists(not_null)
