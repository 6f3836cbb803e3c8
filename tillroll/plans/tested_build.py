"""A build that tests each model before anything reads it, and publishes only what passes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality, reports
from tillroll.operators.business import bss_sales
from tillroll.plans import quality_jobs
from tillroll.plans.build import write_clustered_fact
from tillroll.plans.models import BusinessModels, ReportSettings, StageModels
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.raw import RawTables

PUBLISHED, FAILED, SKIPPED = "PUBLISHED", "FAILED", "SKIPPED"

# What each published table says about itself.
DESCRIPTIONS = {
    "bss_articles": "articles with their product and colours",
    "bss_customers": "customers with membership, age and postal code",
    "bss_sales_channels": "sales channels by id",
    "bss_products": "products with the attributes of their last sold article",
    "bss_sales": "sales fact ordered by sales_date",
    "best_selling_by_channel": "top products of each month and channel",
    "age_segmentation": "customer age bands of each month's top products",
    "low_sales_articles": "articles with a low share of their product's revenue",
}
TAGS = ("visibility:public",)


class Release:
    """Candidate tables of one build, and the warehouse that takes those that pass their checks."""

    def __init__(self, published: Warehouse):
        self.published = published
        self.candidates = Warehouse(published.spark, published.root, f"{published.database}_candidates")
        self.outcome: dict[str, tuple[str, int]] = {}

    def ready(self, model: str, reads: Sequence[str]) -> bool:
        """Whether everything that ``model`` reads is published; if not, it is skipped."""
        if all(self.outcome[name][0] == PUBLISHED for name in reads):
            return True
        self.outcome[model] = (SKIPPED, 0)
        return False

    def settle(self, model: str, checks: Sequence[quality.Check]) -> None:
        """Test a candidate and publish it unless a check fails; an earlier published version then stays."""
        failed = 0
        if checks:
            summary = quality.run_checks(self.published.spark, checks, raise_on_failure=False)
            failed = summary.where("status = 'FAIL'").count()
        if not failed:
            self.published.adopt(self.candidates, model, description=DESCRIPTIONS[model], tags=TAGS)
        self.outcome[model] = (FAILED if failed else PUBLISHED, failed)


def tested_build(published: Warehouse, raw: RawTables, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Build, test and publish the eight business tables and reports in dependency order.

    One row per model: PUBLISHED, FAILED with its number of failed checks, or
    SKIPPED because something it reads is not published. Warnings stop nothing.
    """
    release = Release(published)
    write = release.candidates.write_table
    stg = StageModels.from_raw(raw)
    lazy = BusinessModels.from_stage(stg)
    tables = quality_jobs.BuiltTables(
        stg_articles=stg.articles,
        articles=write(lazy.articles, "bss_articles"),
        products=write(lazy.products, "bss_products"),
        customers=write(lazy.customers, "bss_customers"),
        sales_channels=write(lazy.sales_channels, "bss_sales_channels"),
    )
    checks = quality_jobs.dimension_checks(tables)
    for model in ("bss_articles", "bss_customers", "bss_sales_channels", "bss_products"):
        release.settle(model, [check for check in checks if check.table_name == model])

    if release.ready("bss_sales", ["bss_articles", "bss_sales_channels"]):
        fact = write_clustered_fact(release.candidates, bss_sales(stg.sales, tables.articles, tables.sales_channels))
        tables = replace(tables, sales=fact)
        release.settle("bss_sales", [*quality_jobs.sales_fact_checks(tables), quality_jobs.last_sold_check(tables)])

    def ranked() -> DataFrame:
        return reports.ranked_products(
            reports.monthly_sales_by_channel(tables.sales, tables.products), settings.ranking_method
        )

    report_models: dict[str, tuple[list[str], Callable[[], DataFrame]]] = {
        "best_selling_by_channel": (
            ["bss_sales", "bss_products"],
            lambda: reports.best_selling_by_channel(ranked(), settings.top_sales_ranking),
        ),
        "age_segmentation": (
            ["bss_sales", "bss_products", "bss_customers"],
            lambda: reports.age_segmentation(
                ranked(), tables.sales, tables.customers, settings.age_segmentation_ranking, settings.age_interval_size
            ),
        ),
        "low_sales_articles": (
            ["bss_sales", "bss_products"],
            lambda: reports.low_sales_articles(
                tables.sales, tables.articles, tables.products,
                reference_date=settings.low_sales_reference_date,
                months_period=settings.low_sales_months_period,
                min_sales_percentage=settings.low_sales_min_percentage,
                section=settings.low_sales_section,
            ),
        ),
    }
    for model, (reads, build) in report_models.items():
        if release.ready(model, reads):
            report = write(build(), model)
            best = model == "best_selling_by_channel"
            release.settle(model, [quality_jobs.top_ranking_check(replace(tables, best_selling=report), settings)] if best else [])
    rows = [(model, *release.outcome[model]) for model in DESCRIPTIONS]
    return published.spark.createDataFrame(rows, "model string, status string, failed_checks bigint")


def tested_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tested_build(Warehouse.for_run(spark, "tested_build"), RawTables.read(spark, data_dir))
