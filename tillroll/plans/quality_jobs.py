"""The data-test suites of the built tables, and the jobs that run single checks.

The default suite covers keys of every dimension, the sales fact's contract,
not-null and relationship checks, and two business rules. Checks run on the
stored tables, as they would after a build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import quality, reports
from tillroll.plans.build import publish_stage, write_clustered_fact
from tillroll.plans.models import BusinessModels, ReportSettings, StageModels
from tillroll.plans.warehouse import Warehouse
from tillroll.operators.business import bss_sales
from tillroll.operators.stage import UNKNOWN_CUSTOMER
from tillroll.schemas import RAW_SALES_COLUMNS, SALES_FACT_COLUMNS
from tillroll.sources.raw import RawTables

DEFAULTS = ReportSettings()

# Customer id pattern of the sales history: 64 lowercase hexadecimal characters.
CUSTOMER_ID_PATTERN = "^[0-9a-f]{64}$"

# Inclusive bounds of the published range checks.
AGE_RANGE = (18, 80)
PRICE_TOTAL_RANGE = (0, 1000)

ACCEPTED_CHANNELS = (1, 2)


@dataclass(frozen=True)
class BuiltTables:
    """The stored business tables and best sellers report that the checks read; a build adds the last two later."""

    stg_articles: DataFrame
    articles: DataFrame
    products: DataFrame
    customers: DataFrame
    sales_channels: DataFrame
    sales: DataFrame | None = None
    best_selling: DataFrame | None = None


def build_tables(warehouse: Warehouse, raw: RawTables, settings: ReportSettings = DEFAULTS) -> BuiltTables:
    """Write the business tables and the best sellers report, as a build does before its tests."""
    stg = publish_stage(warehouse, StageModels.from_raw(raw))
    lazy = BusinessModels.from_stage(stg)
    articles = warehouse.write_table(lazy.articles, "bss_articles")
    channels = warehouse.write_table(lazy.sales_channels, "bss_sales_channels")
    products = warehouse.write_table(lazy.products, "bss_products")
    customers = warehouse.write_table(lazy.customers, "bss_customers")
    fact = write_clustered_fact(warehouse, bss_sales(stg.sales, articles, channels))
    ranked = reports.ranked_products(reports.monthly_sales_by_channel(fact, products))
    best = warehouse.write_table(
        reports.best_selling_by_channel(ranked, settings.top_sales_ranking), "best_selling_by_channel"
    )
    return BuiltTables(stg.articles, articles, products, customers, channels, fact, best)


def sales_fact_checks(t: BuiltTables) -> list[quality.Check]:
    """The 21 checks of the sales fact: its contract, not-null columns and relationships."""
    name = "bss_sales"
    checks = [quality.column_exists(name, t.sales, c) for c in SALES_FACT_COLUMNS]
    checks += quality.not_null_all(name, t.sales, [c for c in SALES_FACT_COLUMNS if c != "sales_channel_name"])
    checks += [
        quality.relationships(name, t.sales, "sales_channel_id", t.sales_channels, "sales_channel_id"),
        quality.relationships(name, t.sales, "customer_reference", t.customers, "customer_reference"),
        quality.relationships(name, t.sales, "article_reference", t.articles, "article_reference"),
        quality.relationships(name, t.sales, "product_reference", t.products, "product_reference"),
    ]
    return checks


def dimension_checks(t: BuiltTables) -> list[quality.Check]:
    """Keys, accepted values and relationships of the four dimensions."""
    return [
        *quality.not_null_all("bss_articles", t.articles, ["article_reference"]),
        quality.unique("bss_articles", t.articles, "article_reference"),
        *quality.not_null_all("bss_articles", t.articles, ["product_reference"]),
        quality.relationships("bss_articles", t.articles, "product_reference", t.products, "product_reference"),
        quality.unique("bss_products", t.products, "product_reference"),
        *quality.not_null_all("bss_products", t.products, ["product_reference"]),
        *quality.not_null_all("bss_customers", t.customers, ["customer_reference", "age"], warn=["age"]),
        quality.unique("bss_customers", t.customers, "customer_reference"),
        quality.accepted_values("bss_customers", t.customers, "active", [True, False]),
        quality.unique("bss_sales_channels", t.sales_channels, "sales_channel_id"),
        *quality.not_null_all("bss_sales_channels", t.sales_channels,
                              ["sales_channel_id", "sales_channel_name"]),
        quality.accepted_values("bss_sales_channels", t.sales_channels, "sales_channel_id",
                                list(ACCEPTED_CHANNELS)),
    ]


def last_sold_check(t: BuiltTables) -> quality.Check:
    return quality.row_check("check_product_last_sold", "bss_products",
                             quality.check_product_last_sold(t.products, t.stg_articles, t.sales))


def top_ranking_check(t: BuiltTables, settings: ReportSettings = DEFAULTS) -> quality.Check:
    return quality.row_check("check_top_ranking", "best_selling_by_channel",
                             quality.check_top_ranking(t.best_selling, settings.top_sales_ranking))


def default_checks(t: BuiltTables, settings: ReportSettings = DEFAULTS) -> list[quality.Check]:
    """The default suite: 37 checks over the dimensions, the fact and two business rules."""
    return [*dimension_checks(t), *sales_fact_checks(t), last_sold_check(t), top_ranking_check(t, settings)]


def raw_source_checks(raw: RawTables) -> list[quality.Check]:
    """Checks of the four raw tables as they landed, all values as text."""
    buyers = raw.sales.where(F.col("customer_id") != UNKNOWN_CUSTOMER)
    return [
        *quality.not_null_all("raw_articles", raw.articles, ["article_id", "product_code"]),
        quality.unique("raw_articles", raw.articles, "article_id"),
        *quality.not_null_all("raw_customers", raw.customers, ["customer_id", "age"], warn=["age"]),
        quality.unique("raw_customers", raw.customers, "customer_id"),
        *quality.not_null_all("raw_sales_channels", raw.sales_channels, ["sales_channel_id", "description"]),
        quality.unique("raw_sales_channels", raw.sales_channels, "sales_channel_id"),
        quality.accepted_values("raw_sales_channels", raw.sales_channels, "sales_channel_id",
                                [str(channel) for channel in ACCEPTED_CHANNELS]),
        *(quality.column_exists("raw_sales", raw.sales, column) for column in RAW_SALES_COLUMNS),
        *quality.not_null_all("raw_sales", raw.sales, RAW_SALES_COLUMNS),
        quality.relationships("raw_sales", buyers, "customer_id", raw.customers, "customer_id"),
        quality.relationships("raw_sales", raw.sales, "article_id", raw.articles, "article_id"),
        quality.relationships("raw_sales", raw.sales, "sales_channel_id", raw.sales_channels, "sales_channel_id"),
    ]


def quality_summary_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw table before any model is built.

    A source is ``released`` to the models when none of its checks fails.
    """
    found = quality.run_checks(spark, raw_source_checks(RawTables.read(spark, data_dir)), raise_on_failure=False)
    released = F.count_if(F.col("status") == "FAIL").over(Window.partitionBy("table_name")) == 0
    return found.select(
        F.col("table_name").alias("source_table"), "check_name", "failures", "severity", "status", released.alias("released")
    )


def store_failures(
    spark: SparkSession, audit: Warehouse, checks: list[quality.Check], summary: DataFrame
) -> DataFrame:
    """Write the violations of every check with failures to an audit table named after it.

    An earlier audit table of the same check is replaced, or dropped if the
    check has no failures any more. Returns one row per
    stored check: check_name and rows_stored.
    """
    failing = {row["check_name"] for row in summary.where("failures > 0").collect()}
    stored = []
    for check in checks:
        if check.name in failing:
            rows = audit.write_table(check.violations, check.name).count()
            stored.append((check.name, rows))
        elif audit.exists(check.name):
            audit.drop(check.name)
    return spark.createDataFrame(stored, "check_name string, rows_stored bigint")


def _built(spark: SparkSession, data_dir: str, name: str) -> BuiltTables:
    return build_tables(Warehouse.for_run(spark, name), RawTables.read(spark, data_dir))


def quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default suite on freshly built tables; see :func:`stored_summary`."""
    warehouse = Warehouse.for_run(spark, "quality")
    checks = default_checks(build_tables(warehouse, RawTables.read(spark, data_dir)))
    return stored_summary(warehouse, checks)


def stored_summary(warehouse: Warehouse, checks: list[quality.Check]) -> DataFrame:
    """Run all checks and store their summary; then raise if any has status FAIL.

    The stored table stays readable after :class:`quality.ChecksFailed`, whose
    ``summary`` holds it, so a pipeline stops and its report survives.
    """
    found = quality.run_checks(warehouse.spark, checks, raise_on_failure=False)
    summary = warehouse.write_table(found, "quality_summary")
    failed = [row["check_name"] for row in summary.where("status = 'FAIL'").orderBy("check_name").collect()]
    if failed:
        raise quality.ChecksFailed(f"{len(failed)} checks failed: {', '.join(failed)}", summary)
    return summary


def sales_fact_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_checks(spark, sales_fact_checks(_built(spark, data_dir, "fact_checks")),
                              raise_on_failure=False)


def store_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.for_run(spark, "store_failures")
    checks = default_checks(build_tables(warehouse, RawTables.read(spark, data_dir)))
    summary = quality.run_checks(spark, checks, raise_on_failure=False)
    audit = Warehouse(spark, warehouse.root, f"{warehouse.database}_audit")
    return store_failures(spark, audit, checks, summary)


def _models(spark: SparkSession, data_dir: str) -> BusinessModels:
    return BusinessModels.from_raw(RawTables.read(spark, data_dir))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose age is missing."""
    return quality.check_not_null(_models(spark, data_dir).customers, "age")


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article references found more than once in the article dimension."""
    return quality.check_unique(_models(spark, data_dir).articles, "article_reference")


def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales channel ids of the typed sales outside the accepted channels."""
    stg = StageModels.from_raw(RawTables.read(spark, data_dir))
    return quality.check_accepted_values(stg.sales, "sales_channel_id", list(ACCEPTED_CHANNELS))


def check_relationships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose customer is missing from the customer dimension."""
    models = _models(spark, data_dir)
    return quality.check_relationships(
        models.sales, "customer_reference", models.customers, "customer_reference"
    )


def check_matches_regex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales whose customer id is not 64 lowercase hexadecimal characters."""
    return quality.check_matches_regex(
        RawTables.read(spark, data_dir).sales, "customer_id", CUSTOMER_ID_PATTERN
    )


def check_values_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose age lies outside the accepted range."""
    return quality.check_values_between(_models(spark, data_dir).customers, "age", *AGE_RANGE)


def check_sum_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total of all typed sale prices when it lies outside the expected range."""
    stg = StageModels.from_raw(RawTables.read(spark, data_dir))
    return quality.check_sum_between(stg.sales, "price", *PRICE_TOTAL_RANGE)


def check_top_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of a top-7 best sellers report ranked beyond the limit of 5."""
    report = reports.best_selling_by_channel(_models(spark, data_dir).ranked_products(), 7)
    return quality.check_top_ranking(report, DEFAULTS.top_sales_ranking)


def check_product_last_sold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    return quality.check_product_last_sold(models.products, models.stage.articles, models.sales)


def table_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the dense-rank best sellers report absent from the gap-rank one, and back."""
    models = _models(spark, data_dir)
    dense = reports.best_selling_by_channel(models.ranked_products("dense_rank"))
    gaps = reports.best_selling_by_channel(models.ranked_products("rank"))
    return quality.table_diff(dense, gaps)
