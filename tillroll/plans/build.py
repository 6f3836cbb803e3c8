"""Builds that publish models: the full run, the shared ranking and the date-ordered fact."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.operators.business import bss_sales
from tillroll.plans.models import BusinessModels, ReportSettings, StageModels
from tillroll.plans.warehouse import Warehouse, in_stored_order, job_label
from tillroll.schemas import SALES_FACT_COLUMNS
from tillroll.session import stored_once
from tillroll.sources.raw import RawTables

# Columns that spread rows of one hot sale day over several range partitions
# while keeping the stored fact in sales_date order.
FACT_LAYOUT_ORDER = ["sales_date", "article_reference", "customer_reference"]


def write_clustered_fact(warehouse: Warehouse, fact: DataFrame, name: str = "bss_sales") -> DataFrame:
    """Store the sales fact in sales_date order, in one folder per year and month.

    Range partitioning on the date, with two more columns that split a hot day
    across tasks, followed by a sort by folder and date within each partition,
    stores the rows of each file in date order. Reads of a date range then skip whole month folders and, inside
    a folder, the Parquet row groups whose date statistics lie outside it.
    """
    ordered = in_stored_order(fact, FACT_LAYOUT_ORDER, ["sales_year", "sales_month", *FACT_LAYOUT_ORDER])
    stored = warehouse.write_table(
        ordered, name, description="sales fact ordered by sales_date",
        tags=["visibility:public"], partition_by=["sales_year", "sales_month"],
    )
    return stored.select(*SALES_FACT_COLUMNS)


def sales_in_date_range(
    fact: DataFrame, start_date: str | dt.date, end_date: str | dt.date
) -> DataFrame:
    """Fact rows dated from ``start_date`` to ``end_date``, both included.

    The year and month bounds are stated next to the date bounds, so that a
    fact stored in month folders is pruned by folder as well as by row group.
    """
    start = dt.date.fromisoformat(str(start_date))
    end = dt.date.fromisoformat(str(end_date))
    month_index = F.col("sales_year") * 12 + F.col("sales_month")
    return fact.where(
        month_index.between(start.year * 12 + start.month, end.year * 12 + end.month)
        & F.col("sales_date").between(F.lit(start), F.lit(end))
    )


def sales_of_months_since(fact: DataFrame, day: str | dt.date) -> DataFrame:
    """Fact rows of the month that holds ``day`` and of all later months; earlier month folders are skipped."""
    first = dt.date.fromisoformat(str(day))
    return fact.where(F.col("sales_year") * 12 + F.col("sales_month") >= first.year * 12 + first.month)


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of every DataFrame, computed by one Spark job over a union of counts.

    The counts run as stages of one job, side by side, instead of one job
    after another.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
        for name, df in frames.items()
    ]
    return {row["name"]: row["rows"] for row in reduce(DataFrame.unionByName, counts).collect()}


def publish_stage(warehouse: Warehouse, stg: StageModels) -> StageModels:
    """Publish the four stage models as views and return them read by name."""
    return StageModels(
        articles=warehouse.publish_view(stg.articles, "stg_articles"),
        customers=warehouse.publish_view(stg.customers, "stg_customers"),
        sales_channels=warehouse.publish_view(stg.sales_channels, "stg_sales_channels"),
        sales=warehouse.publish_view(stg.sales, "stg_sales"),
    )


def publish_reports(
    warehouse: Warehouse, fact: DataFrame, articles: DataFrame, customers: DataFrame, products: DataFrame,
    settings: ReportSettings = ReportSettings(),
) -> tuple[DataFrame, ...]:
    """Write the three report tables of a sales fact.

    Returns the monthly sales and the ranking that they are computed from, then
    the best sellers, the age segmentation and the low-share articles.
    """
    with job_label(warehouse.spark, "monthly_sales_by_channel"):
        monthly = stored_once(reports.monthly_sales_by_channel(fact, products))
    ranked = reports.ranked_products(monthly, settings.ranking_method)
    best = warehouse.write_table(
        reports.best_selling_by_channel(ranked, settings.top_sales_ranking), "best_selling_by_channel"
    )
    ages = warehouse.write_table(
        reports.age_segmentation(
            ranked, fact, customers, settings.age_segmentation_ranking, settings.age_interval_size
        ),
        "age_segmentation",
    )
    low = warehouse.write_table(
        reports.low_sales_articles(
            fact, articles, products,
            reference_date=settings.low_sales_reference_date,
            months_period=settings.low_sales_months_period,
            min_sales_percentage=settings.low_sales_min_percentage,
            section=settings.low_sales_section,
        ),
        "low_sales_articles",
    )
    return monthly, ranked, best, ages, low


def full_build(
    warehouse: Warehouse, raw: RawTables, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Build every model from the raw tables in dependency order.

    Stage models become views, business models and reports become tables, and
    the monthly sales and the ranking stay ephemeral: the monthly sales are
    computed once for all their readers, but not published. A rerun replaces every
    table. Returns one row per model with its materialization and row count.
    """
    spark = warehouse.spark
    stg = publish_stage(warehouse, StageModels.from_raw(raw))
    lazy = BusinessModels.from_stage(stg)
    articles = warehouse.write_table(lazy.articles, "bss_articles", tags=["visibility:public"])
    customers = warehouse.write_table(lazy.customers, "bss_customers")
    channels = warehouse.write_table(lazy.sales_channels, "bss_sales_channels")
    products = warehouse.write_table(lazy.products, "bss_products")
    fact = write_clustered_fact(warehouse, bss_sales(stg.sales, articles, channels))
    monthly, ranked, best, ages, low = publish_reports(warehouse, fact, articles, customers, products, settings)
    published = [
        ("stg_articles", "view", stg.articles),
        ("stg_customers", "view", stg.customers),
        ("stg_sales_channels", "view", stg.sales_channels),
        ("stg_sales", "view", stg.sales),
        ("bss_articles", "table", articles),
        ("bss_customers", "table", customers),
        ("bss_sales_channels", "table", channels),
        ("bss_products", "table", products),
        ("bss_sales", "table", fact),
        ("monthly_sales_by_channel", "ephemeral", monthly),
        ("ranked_products", "ephemeral", ranked),
        ("best_selling_by_channel", "table", best),
        ("age_segmentation", "table", ages),
        ("low_sales_articles", "table", low),
    ]
    with job_label(spark, "row counts"):
        counts = row_counts({model: df for model, _, df in published})
    summary = [(model, kind, counts[model]) for model, kind, _ in published]
    return spark.createDataFrame(summary, "model string, materialization string, rows bigint")


def shared_ranking_reports(
    warehouse: Warehouse, models: BusinessModels, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Store the ranking once, then build both reports that read it from the stored copy.

    The best sellers and age segmentation tables are written from the stored
    ranking; the fact is read once for the ranking and once for the top sales.
    Returns the stored ranking.
    """
    customers = warehouse.write_table(models.customers, "bss_customers")
    ranked = warehouse.write_table(
        models.ranked_products(settings.ranking_method), "ranked_products"
    )
    warehouse.write_table(
        reports.best_selling_by_channel(ranked, settings.top_sales_ranking), "best_selling_by_channel"
    )
    warehouse.write_table(
        reports.age_segmentation(
            ranked, models.sales, customers,
            settings.age_segmentation_ranking, settings.age_interval_size,
        ),
        "age_segmentation",
    )
    return ranked


def best_sellers_from_raw(data_dir: str, spark: SparkSession | None = None, top_n: int = 5) -> DataFrame:
    """The monthly top products per channel, from a folder of raw tables, in one call."""
    session = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    models = BusinessModels.from_raw(RawTables.read(session, data_dir))
    return reports.best_selling_by_channel(models.ranked_products("dense_rank"), top_n)
