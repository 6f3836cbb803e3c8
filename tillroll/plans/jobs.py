"""Runnable jobs: each takes a Spark session and a folder of raw tables.

A job reads the raw tables of ``data_dir``, builds what it needs through the
model functions and returns the result as a DataFrame. Jobs whose result is a
published table write it into a new warehouse folder under the session's
shared folder (``spark.checkpoint.dir``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import business, buyers, reports, stage
from tillroll.plans import build
from tillroll.plans.folder_table import FolderTable
from tillroll.plans.models import BusinessModels, ReportSettings, StageModels
from tillroll.plans.warehouse import Warehouse
from tillroll.scratch import ScratchTables
from tillroll.sources.raw import RawTables

DEFAULTS = ReportSettings()

# Dates of the published date-range read of the fact.
DATE_RANGE_START = "2019-12-01"
DATE_RANGE_END = "2020-03-01"

# A day in the first month that the refreshed monthly report covers.
OPEN_MONTHS_FROM = "2020-07-15"

# Catalogue section of the published section-filtered low sales report.
LOW_SALES_SECTION = "Womens Casual"


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables.read(spark, data_dir)


def _models(spark: SparkSession, data_dir: str, drop_unknown: bool = True) -> BusinessModels:
    return BusinessModels.from_raw(_raw(spark, data_dir), drop_unknown=drop_unknown)


# Stage layer.

def stg_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage.stg_articles(_raw(spark, data_dir).articles)


def stg_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage.stg_customers(_raw(spark, data_dir).customers)


def stg_sales_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage.stg_sales_channels(_raw(spark, data_dir).sales_channels)


def stg_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage.stg_sales(_raw(spark, data_dir).sales)


def stg_sales_keep_unknown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage.stg_sales(_raw(spark, data_dir).sales, drop_unknown=False)


# Business layer.

def bss_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).articles


def bss_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).customers


def bss_sales_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).sales_channels


def bss_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact and write it as a table."""
    warehouse = Warehouse.for_run(spark, "bss_sales")
    return warehouse.write_table(_models(spark, data_dir).sales, "bss_sales")


def last_sold_article_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = StageModels.from_raw(_raw(spark, data_dir))
    return business.last_sold_article(stg.articles, stg.sales)


def products_without_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = StageModels.from_raw(_raw(spark, data_dir))
    return business.products_without_sales(
        stg.articles, business.last_sold_article(stg.articles, stg.sales)
    )


def bss_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension and write it as a table."""
    warehouse = Warehouse.for_run(spark, "bss_products")
    return warehouse.write_table(_models(spark, data_dir).products, "bss_products")


def clustered_sales_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact in sales_date order and return the stored rows."""
    warehouse = Warehouse.for_run(spark, "clustered_sales_fact")
    return build.write_clustered_fact(warehouse, _models(spark, data_dir).sales)


def sales_in_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one inclusive date range from the date-ordered fact table."""
    fact = clustered_sales_fact_job(spark, data_dir)
    return build.sales_in_date_range(fact, DATE_RANGE_START, DATE_RANGE_END)


def sales_fact_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale missing from the fact, with the reason.

    The known ids are stored first, so that Spark can split a hot article in
    the join when it doesn't broadcast them.
    """
    raw, scratch = _raw(spark, data_dir), ScratchTables(spark)
    channels = stage.stg_sales_channels(raw.sales_channels)
    return business.sales_fact_rejects(
        raw.sales,
        scratch.store(raw.articles.select(F.col("article_id").alias("known_article")).distinct()),
        scratch.store(channels.select(F.col("sales_channel_id").alias("known_channel")).distinct()),
    )


# Reports.

def monthly_sales_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).monthly_sales()


def monthly_sales_by_channel_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sales from one month on, read from the date-ordered fact.

    Products take their names from the whole sales history.
    """
    models = _models(spark, data_dir)
    fact = build.write_clustered_fact(Warehouse.for_run(spark, "monthly_sales_since"), models.sales)
    return reports.monthly_sales_by_channel(build.sales_of_months_since(fact, OPEN_MONTHS_FROM), models.products)


def ranked_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).ranked_products("dense_rank")


def ranked_products_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).ranked_products("rank")


def ranked_products_row_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).ranked_products("row_number")


def best_selling_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the best sellers report and write it as a table."""
    warehouse = Warehouse.for_run(spark, "best_selling_by_channel")
    report = reports.best_selling_by_channel(
        _models(spark, data_dir).ranked_products("dense_rank"), DEFAULTS.top_sales_ranking
    )
    return warehouse.write_table(report, "best_selling_by_channel")


def best_selling_by_channel_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_selling_by_channel(
        _models(spark, data_dir).ranked_products("rank"), DEFAULTS.top_sales_ranking
    )


def best_sellers_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.best_sellers_from_raw(data_dir, spark)


def age_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the age segmentation report and write it as a table."""
    warehouse = Warehouse.for_run(spark, "age_segmentation")
    models = _models(spark, data_dir)
    report = reports.age_segmentation(
        models.ranked_products("dense_rank"), models.sales, models.customers,
        DEFAULTS.age_segmentation_ranking, DEFAULTS.age_interval_size,
    )
    return warehouse.write_table(report, "age_segmentation")


def _low_sales(spark: SparkSession, data_dir: str, reference_date, section) -> DataFrame:
    models = _models(spark, data_dir)
    return reports.low_sales_articles(
        models.sales, models.articles, models.products,
        reference_date=reference_date,
        months_period=DEFAULTS.low_sales_months_period,
        min_sales_percentage=DEFAULTS.low_sales_min_percentage,
        section=section,
    )


def low_sales_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the low-share articles report and write it as a table."""
    warehouse = Warehouse.for_run(spark, "low_sales_articles")
    report = _low_sales(spark, data_dir, DEFAULTS.low_sales_reference_date, None)
    return warehouse.write_table(report, "low_sales_articles")


def low_sales_articles_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _low_sales(spark, data_dir, DEFAULTS.low_sales_reference_date, LOW_SALES_SECTION)


def low_sales_articles_today_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _low_sales(spark, data_dir, None, None)


def sales_trend_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_trend_by_channel(_models(spark, data_dir).monthly_sales())


def buyers_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of the buyers of every month, channel and product, and count all longer and wider groups from it."""
    monthly = monthly_buyers_table(Warehouse.for_run(spark, "buyers_by_period"))
    monthly.replace(buyers.monthly_buyers(_models(spark, data_dir).sales))
    return buyers.buyers_by_period(monthly.rows())


def monthly_buyers_table(warehouse: Warehouse) -> FolderTable:
    """The stored sketches in month folders; a new or changed month replaces its own folder only."""
    return FolderTable(warehouse, "monthly_buyers", ["sales_year", "sales_month"], ["product_reference"])


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.products_bought_together(_models(spark, data_dir).sales, ScratchTables(spark))


# Builds.

def full_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.for_run(spark, "full_build")
    return build.full_build(warehouse, _raw(spark, data_dir), DEFAULTS)


def shared_ranking_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.for_run(spark, "shared_ranking_reports")
    return build.shared_ranking_reports(warehouse, _models(spark, data_dir), DEFAULTS)


def preview_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 catalogue rows with the smallest article ids, all raw columns."""
    return _raw(spark, data_dir).articles.orderBy(F.col("article_id").asc()).limit(50)
