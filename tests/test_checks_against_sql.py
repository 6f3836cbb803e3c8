"""Data tests and single-table reads against their direct statements, run by DuckDB."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duckdb_rows, rows_of
from tillroll.operators import relational_sql as sql
from tillroll.plans import jobs, landed_jobs, quality_jobs

CASES = {
    "check_not_null": (quality_jobs.check_not_null_job, sql.CHECK_NOT_NULL_SQL),
    "check_unique": (quality_jobs.check_unique_job, sql.CHECK_UNIQUE_SQL),
    "check_accepted_values": (quality_jobs.check_accepted_values_job, sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (quality_jobs.check_relationships_job, sql.CHECK_RELATIONSHIPS_SQL),
    "check_matches_regex": (quality_jobs.check_matches_regex_job, sql.CHECK_MATCHES_REGEX_SQL),
    "check_values_between": (quality_jobs.check_values_between_job, sql.CHECK_VALUES_BETWEEN_SQL),
    "check_sum_between": (quality_jobs.check_sum_between_job, sql.CHECK_SUM_BETWEEN_SQL),
    "check_top_ranking": (quality_jobs.check_top_ranking_job, sql.CHECK_TOP_RANKING_SQL),
    "table_diff": (quality_jobs.table_diff_job, sql.TABLE_DIFF_SQL),
    "sales_in_date_range": (jobs.sales_in_date_range_job, sql.SALES_IN_DATE_RANGE_SQL),
    "sales_fact_rejects": (jobs.sales_fact_rejects_job, sql.SALES_FACT_REJECTS_SQL),
    "monthly_sales_by_channel_since": (jobs.monthly_sales_by_channel_since_job, sql.MONTHLY_SALES_SINCE_SQL),
    "load_seed_channels": (landed_jobs.load_seed_channels_job, sql.STG_CHANNEL_SEED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_check_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, statement = CASES[name]
    assert_same_rows(rows_of(job(spark, data_dir)), duckdb_rows(statement, data_dir))


def test_preview_is_the_first_fifty_article_ids(spark, sf01):
    preview = jobs.preview_articles_job(spark, sf01).collect()
    expected = duckdb_rows(sql.PREVIEW_ARTICLES_SQL, sf01)
    assert len(preview) == 50
    assert sorted(r["article_id"] for r in preview) == sorted(row[0] for row in expected.elements())
