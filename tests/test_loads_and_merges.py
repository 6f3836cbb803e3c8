"""Loads into raw tables, appends without a key, and merges by key."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tillroll.operators import business, quality, stage
from tillroll.plans import build, landed_jobs, loads, quality_jobs
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import RAW_CUSTOMERS_COLUMNS, RAW_SALES_COLUMNS, SALES_FACT_COLUMNS
from tillroll.sources import csv_files, landed
from tillroll.sources.raw import RawTables, read_landed_lines

LINE_SCHEMA = "file_name string, line_number bigint, line string, landed_at timestamp"


def _warehouse(spark, name):
    return Warehouse(spark, tempfile.mkdtemp(prefix=f"{name}-"), f"test_{name}")


def _customer_lines(spark):
    # Made-up customer files: the second file re-sends c1 twice; the later line wins.
    header = ",".join(RAW_CUSTOMERS_COLUMNS)
    first = dt.datetime(2020, 9, 1)
    second = dt.datetime(2020, 9, 8)
    rows = [
        ("landing/customers/a.csv", 1, header, first),
        ("landing/customers/a.csv", 2, "c1,,1.0,ACTIVE,NONE,30,p1", first),
        ("landing/customers/a.csv", 3, "c9,,0.0,ACTIVE,NONE,40,p9", first),
        ("landing/customers/b.csv", 1, header, second),
        ("landing/customers/b.csv", 2, "c1,,0.0,LEFT CLUB,NONE,31,p1", second),
        ("landing/customers/b.csv", 3, "c1,,1.0,ACTIVE,Regularly,32,p1", second),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_upsert_customers_replaces_by_key_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [("c1", None, "1", "ACTIVE", "NONE", "20", "p1"), ("c1", None, "1", "ACTIVE", "NONE", "21", "p1"),
         ("c2", None, None, "ACTIVE", "NONE", "50", "p2"), ("c2", None, None, "ACTIVE", "NONE", "50", "p2")],
        "customer_id string, FN string, Active string, club_member_status string, "
        "fashion_news_frequency string, age string, postal_code string",
    )
    dimension = business.bss_customers(stage.stg_customers(target))
    warehouse = _warehouse(spark, "upsert_customers")
    records = landed.landed_records(_customer_lines(spark))
    once = rows_of(landed_jobs.upsert_customers(warehouse, dimension, records))
    twice = rows_of(landed_jobs.upsert_customers(warehouse, dimension, records))
    assert once == twice
    by_ref = sorted((r[0], r[4]) for r in once.elements())
    assert by_ref == [("c1", 32), ("c2", 50), ("c2", 50), ("c9", 40)]


def test_upsert_articles_is_idempotent(spark, sf01):
    warehouse = _warehouse(spark, "upsert_articles")
    raw = RawTables.read(spark, sf01)
    records = landed.landed_records(read_landed_lines(spark, sf01))
    catalogue = stage.stg_articles(raw.articles)
    once = rows_of(landed_jobs.upsert_articles(warehouse, catalogue, records))
    twice = rows_of(landed_jobs.upsert_articles(warehouse, catalogue, records))
    assert once == twice
    landed_ids = {r["article_id"] for r in loads.load_strict(records, landed.ARTICLES_SOURCE).collect()}
    kept = {r["article_id"] for r in catalogue.collect()} - landed_ids
    assert {r[0] for r in once.elements()} == kept | landed_ids
    assert sum(1 for r in once.elements() if r[0] in landed_ids) == len(landed_ids)


def test_append_without_key_appends_again(spark, sf01):
    warehouse = _warehouse(spark, "append")
    raw = RawTables.read(spark, sf01)
    records = landed.landed_records(read_landed_lines(spark, sf01))
    batch = loads.valid_rows(records, landed.SALES_SOURCE).count()
    base = raw.sales.count()
    assert landed_jobs.append_sales_batch(warehouse, raw.sales, records).count() == base + batch
    assert landed_jobs.append_sales_batch(warehouse, raw.sales, records).count() == base + 2 * batch
    assert warehouse.read("quarantined_records").count() >= 1


def test_incremental_fact_adds_the_batch(spark, sf01):
    warehouse = _warehouse(spark, "incremental")
    raw = RawTables.read(spark, sf01)
    records = landed.landed_records(read_landed_lines(spark, sf01))
    built = landed_jobs.incremental_sales_fact(warehouse, raw, records)
    fact = landed_jobs.business.bss_sales(
        stage.stg_sales(raw.sales.unionByName(
            loads.valid_rows(records, landed.SALES_SOURCE).select(*RAW_SALES_COLUMNS))),
        business.bss_articles(stage.stg_articles(raw.articles)),
        business.bss_sales_channels(stage.stg_sales_channels(raw.sales_channels)),
    )
    assert rows_of(built) == rows_of(fact)


def test_appends_reach_a_fact_stored_in_month_folders(spark, sf01):
    warehouse = _warehouse(spark, "month_folders")
    raw = RawTables.read(spark, sf01)
    records = landed.landed_records(read_landed_lines(spark, sf01))
    articles = business.bss_articles(stage.stg_articles(raw.articles))
    channels = business.bss_sales_channels(stage.stg_sales_channels(raw.sales_channels))
    facts = lambda sales: business.bss_sales(stage.stg_sales(sales), articles, channels)
    before = build.write_clustered_fact(warehouse, facts(raw.sales))
    for (file,) in before.select(F.input_file_name()).distinct().collect():
        dates = [row[0] for row in spark.read.parquet(file).select("sales_date").collect()]
        assert dates == sorted(dates)
    expected = rows_of(before) + rows_of(facts(loads.valid_rows(records, landed.SALES_SOURCE).select(*RAW_SALES_COLUMNS)))
    built = landed_jobs.incremental_sales_fact(warehouse, raw, records)
    assert built.columns == SALES_FACT_COLUMNS
    assert rows_of(built) == expected


def test_runs_over_two_folders_stay_apart(spark, sf01, sf001):
    small = landed_jobs.append_sales_batch_job(spark, sf001).count()
    large = landed_jobs.append_sales_batch_job(spark, sf01).count()
    assert small < RawTables.read(spark, sf01).sales.count() < large


def test_blank_lines_and_unknown_folders_are_reported(spark):
    # Made-up files: one has a blank line, the other lies in a folder of no source.
    now = dt.datetime(2020, 9, 1)
    sale = "2020-09-01,c1,0100011001,1.00,1"
    lines = spark.createDataFrame(
        [("landing/sales/a.csv", n, text, now) for n, text in enumerate([",".join(RAW_SALES_COLUMNS), sale, "", sale], 1)]
        + [("landing/other/b.csv", 1, "x", now), ("landing/other/b.csv", 2, "1", now)],
        LINE_SCHEMA,
    )
    records = landed.landed_records(lines)
    audit = {row["file_name"]: tuple(row)[1:] for row in loads.load_audit(lines, records).collect()}
    assert audit == {
        "landing/sales/a.csv": ("LOAD_FAILED", 3, 0, 1, 1, 3),
        "landing/other/b.csv": ("LOAD_FAILED", 1, 0, 1, 1, 2),
    }
    assert {(row["file_name"], row["line_number"]) for row in landed.malformed_records(records).collect()} == {
        ("landing/sales/a.csv", 3), ("landing/other/b.csv", 2)
    }


def test_quality_summary_is_stored_before_it_fails(spark):
    warehouse = _warehouse(spark, "summary")
    rows = spark.createDataFrame([(1,), (None,)], "n int")
    checks = [
        quality.row_check("full", "t", rows.where("n = 5")),
        quality.row_check("tolerated", "t", rows.where("n is null"), severity="warn"),
    ]
    assert {row["status"] for row in quality_jobs.stored_summary(warehouse, checks).collect()} == {"PASS", "WARN"}
    with pytest.raises(quality.ChecksFailed):
        quality_jobs.stored_summary(warehouse, [*checks, quality.row_check("empty", "t", rows.where("n is null"))])
    assert sorted(row["status"] for row in warehouse.read("quality_summary").collect()) == ["FAIL", "PASS", "WARN"]


def test_load_raw_sources_reports_and_fails(spark, sf01):
    warehouse = _warehouse(spark, "load_raw")
    with pytest.raises(loads.LoadFailed) as failure:
        landed_jobs.load_raw_sources(warehouse, read_landed_lines(spark, sf01), database="test_raw")
    report = {r["source_table"]: r for r in failure.value.report.collect()}
    assert report["raw_sales"]["status"] == "FAILED" and report["raw_sales"]["rows_loaded"] == 0
    assert report["raw_customers"]["status"] == "LOADED"
    raw = Warehouse(spark, warehouse.root, "test_raw")
    assert raw.read("raw_sales").count() == 0
    assert raw.read("raw_customers").count() == report["raw_customers"]["records"]
    assert raw.read("raw_customers").columns == RAW_CUSTOMERS_COLUMNS


def test_csv_round_trip_keeps_text(spark, sf01):
    folder = tempfile.mkdtemp(prefix="csv-")
    articles = RawTables.read(spark, sf01).articles
    csv_files.write_csv(articles, f"{folder}/articles", compression="gzip")
    back = csv_files.read_raw(spark, f"{folder}/articles", "part-", articles.columns, multiline=True)
    assert rows_of(back) == rows_of(articles)


def test_csv_shards_load_as_one_table_and_bad_rows_fail(spark, sf01):
    folder = tempfile.mkdtemp(prefix="shards-")
    sales = RawTables.read(spark, sf01).sales
    for shard in range(3):
        csv_files.write_csv(sales.where(F.abs(F.hash("t_dat", "customer_id")) % 3 == shard),
                            f"{folder}/sales_{shard:02d}")
    loaded = csv_files.read_raw(spark, folder, "sales_*/part-", RAW_SALES_COLUMNS)
    assert rows_of(loaded) == rows_of(sales)
    bad = tempfile.mkdtemp(prefix="bad-")
    with open(f"{bad}/sales_bad.csv", "w") as handle:
        handle.write(",".join(RAW_SALES_COLUMNS) + "\n2020-01-01,c,0001,1.0,1\n2020-01-02,c,0001\n")
    with pytest.raises(Exception):
        csv_files.read_raw(spark, bad, "sales_", RAW_SALES_COLUMNS).collect()


def test_replaced_table_is_never_missing(spark, monkeypatch):
    warehouse = _warehouse(spark, "swap")
    warehouse.write_table(spark.range(3), "numbers")
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, query, *a, **k: statements.append(query) or run(self, query, *a, **k))
    warehouse.write_table(spark.range(5), "numbers", description="five numbers")
    assert warehouse.read("numbers").count() == 5
    assert not any(query.startswith("DROP") for query in statements)
    assert spark.catalog.getTable("test_swap.numbers").description == "five numbers"
