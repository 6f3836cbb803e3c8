"""Buyers per period, products bought together, dated catalogue data and restated months, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows_of
from tillroll.operators import business, buyers, history, stage
from tillroll.plans import jobs, landed_jobs, loads
from tillroll.plans.warehouse import Warehouse
from tillroll.scratch import ScratchTables
from tillroll.sources.raw import RawTables, read_landed_lines, read_relanded_lines


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_buyers_are_close_to_the_exact_numbers(spark, folder):
    exact = defaultdict(set)
    for row in jobs.bss_sales_job(spark, folder).collect():
        values = row["sales_month"], row["sales_channel_name"], row["product_reference"]
        for chosen in product(*((value, None) for value in values)):
            exact[row["sales_year"], *chosen].add(row["customer_reference"])
    found = jobs.buyers_by_period_job(spark, folder).collect()
    assert len(found) == len(exact)
    for *group, customers in found:
        assert abs(customers - len(exact[tuple(group)])) <= 0.05 * len(exact[tuple(group)])


def test_a_new_month_leaves_stored_months_alone(spark, sf001):
    fact = jobs.bss_sales_job(spark, sf001)
    stored = jobs.monthly_buyers_table(Warehouse.for_run(spark, "months"))
    last = (F.col("sales_year") == 2020) & (F.col("sales_month") == 8)
    stored.replace(buyers.monthly_buyers(fact.where(~last)))
    before = {row["file"] for row in stored.files().collect()}
    stored.replace(buyers.monthly_buyers(fact.where(last)), ["2020/8"])
    assert before < {row["file"] for row in stored.files().collect()}
    assert_same_rows(rows_of(buyers.buyers_by_period(stored.rows())), rows_of(jobs.buyers_by_period_job(spark, sf001)))


def test_pairs_of_products_equal_a_count_by_hand(spark, folder):
    baskets = defaultdict(set)
    fact = jobs.bss_sales_job(spark, folder)
    for row in fact.collect():
        baskets[row["customer_reference"], row["sales_date"]].add(row["product_reference"])
    single = Counter(item for basket in baskets.values() for item in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    for least in (1, 5):
        expected = Counter(
            (a, b, n, single[a], single[b], round(n * len(baskets) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items() if n >= least
        )
        assert_same_rows(rows_of(buyers.products_bought_together(fact.union(fact), ScratchTables(spark), least)), expected)


def test_a_sale_takes_the_version_of_its_day(spark):
    day = lambda number: dt.datetime(2020, 5, number, 13)
    versions = spark.createDataFrame(
        [("a", 1, None, "old"), ("a", 2, day(3), "new"), ("b", 1, day(4), "first"), ("b", 2, day(6), "second")],
        "article_id string, version int, valid_from timestamp_ntz, prod_name string",
    ).selectExpr("*", "'p' as product_code", "'d' as department_name", "'s' as section_name")
    sales = spark.createDataFrame(
        [(day(number).date(), "c", article, channel) for number in (2, 3, 6) for article in "abx" for channel in (1, 9)] + [(day(2).date(), "c", "a", 1)],
        "t_dat date, customer_id string, article_id string, sales_channel_id int",
    ).withColumn("price", F.lit(1))
    channels = spark.createDataFrame([(1, "store")], "sales_channel_id int, sales_channel_name string")
    found = history.with_article_version(sales, versions, channels)
    assert Counter((r["sales_date"].day, r["article_reference"], r["product_name"]) for r in found.collect()) == {
        (2, "a", "old"): 2, (3, "a", "new"): 1, (6, "a", "new"): 1, (2, "b", "first"): 1, (3, "b", "first"): 1, (6, "b", "second"): 1,
    }


def test_restatements_equal_a_build_at_each_moment(spark, folder):
    raw = RawTables.read(spark, folder)
    deliveries = [read_landed_lines(spark, folder), read_relanded_lines(spark, folder)]
    landings, rows = loads.sales_landings(deliveries)
    articles = business.bss_articles(stage.stg_articles(raw.articles))
    channels = business.bss_sales_channels(stage.stg_sales_channels(raw.sales_channels))
    sums = lambda fact, *more: {tuple(r[:-2]): tuple(r[-2:]) for r in fact.groupBy(*more, "sales_year", "sales_month", "sales_channel_name").agg(F.sum("price"), F.count("*")).collect()}
    start = sums(business.bss_sales(stage.stg_sales(raw.sales), articles, channels))
    arrival = ["file_name", "landed_at"]
    per_landing = sums(business.bss_sales(stage.stg_sales(rows, keep=arrival), articles, channels, keep=arrival), *arrival)
    known, before, expected = {}, start, Counter()
    arrivals = sorted((r["landed_at"], r["file_name"]) for r in landings.collect())
    for moment in sorted({at for at, _ in arrivals}):
        known |= {name: at for at, name in arrivals if at == moment}
        after = dict(start)
        for (name, at, *group), (volume, count) in per_landing.items():
            if known.get(name) == at:
                old = after.get(tuple(group), (0, 0))
                after[tuple(group)] = old[0] + volume, old[1] + count
        for group in before.keys() | after.keys():
            old, new = before.get(group, (0, 0)), after.get(group, (0, 0))
            if old != new:
                expected[moment, *group, old[0], new[0], old[1], new[1]] += 1
        before = after
    assert expected
    assert_same_rows(rows_of(landed_jobs.sales_restatements_job(spark, folder)), expected)
