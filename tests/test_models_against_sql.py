"""Every model against its direct relational statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duckdb_rows, rows_of
from tillroll.operators import relational_sql as sql
from tillroll.plans import jobs

CASES = {
    "stg_articles": (jobs.stg_articles_job, sql.STG_ARTICLES_SQL),
    "stg_customers": (jobs.stg_customers_job, sql.STG_CUSTOMERS_SQL),
    "stg_sales_channels": (jobs.stg_sales_channels_job, sql.STG_SALES_CHANNELS_SQL),
    "stg_sales": (jobs.stg_sales_job, sql.STG_SALES_SQL),
    "stg_sales_keep_unknown": (jobs.stg_sales_keep_unknown_job, sql.STG_SALES_KEEP_UNKNOWN_SQL),
    "bss_articles": (jobs.bss_articles_job, sql.BSS_ARTICLES_SQL),
    "bss_customers": (jobs.bss_customers_job, sql.BSS_CUSTOMERS_SQL),
    "bss_sales_channels": (jobs.bss_sales_channels_job, sql.BSS_SALES_CHANNELS_SQL),
    "bss_sales": (jobs.bss_sales_job, sql.BSS_SALES_SQL),
    "last_sold_article": (jobs.last_sold_article_job, sql.LAST_SOLD_ARTICLE_SQL),
    "products_without_sales": (jobs.products_without_sales_job, sql.PRODUCTS_WITHOUT_SALES_SQL),
    "bss_products": (jobs.bss_products_job, sql.BSS_PRODUCTS_SQL),
    "monthly_sales_by_channel": (jobs.monthly_sales_by_channel_job, sql.MONTHLY_SALES_BY_CHANNEL_SQL),
    "ranked_products": (jobs.ranked_products_job, sql.RANKED_PRODUCTS_SQL),
    "ranked_products_rank": (jobs.ranked_products_rank_job, sql.RANKED_PRODUCTS_RANK_SQL),
    "best_selling_by_channel": (jobs.best_selling_by_channel_job, sql.BEST_SELLING_BY_CHANNEL_SQL),
    "best_selling_by_channel_rank": (
        jobs.best_selling_by_channel_rank_job, sql.BEST_SELLING_BY_CHANNEL_RANK_SQL
    ),
    "best_sellers_from_raw": (jobs.best_sellers_from_raw_job, sql.BEST_SELLING_BY_CHANNEL_SQL),
    "sales_trend_by_channel": (jobs.sales_trend_by_channel_job, sql.SALES_TREND_BY_CHANNEL_SQL),
    "clustered_sales_fact": (jobs.clustered_sales_fact_job, sql.BSS_SALES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_model_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, statement = CASES[name]
    assert_same_rows(rows_of(job(spark, data_dir)), duckdb_rows(statement, data_dir))
