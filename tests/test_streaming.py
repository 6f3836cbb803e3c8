"""Streaming ingest of landed files: results equal a batch load, across a restart and replays."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.helpers import rows_of
from tillroll.plans import loads
from tillroll.sources import landed
from tillroll.sources.raw import RawTables
from tillroll.operators import reports
from tillroll.plans.models import BusinessModels
from tillroll.schemas import RAW_SALES_COLUMNS
from tillroll.streaming import sales_files

LINE_SCHEMA = "file_name string, line_number bigint, line string, landed_at timestamp"
HEADER = ",".join(RAW_SALES_COLUMNS)


def _file(name, day, records):
    when = dt.datetime(2020, 9, day, 5, 0)
    text = "\n".join([HEADER, *records])
    return [(name, i + 1, line, when) for i, line in enumerate(text.split("\n"))]


# Made-up sales files; the second holds a record split over two lines, a
# malformed record and a late record for an old month.
FILES = [
    _file("landing/sales/s1.csv", 1, ["2020-09-01,c1,0000001001,1.50,1", "2020-09-01,c1,0000001001,1.50,1"]),
    _file("landing/sales/s2.csv", 8, ['2020-09-08,"c\n2",0000001002,2.25,2', "2020-09-08,c3",
                                      "2020-06-30,c4,0000001001,4.00,1"]),
]


def _land(spark, landing, index, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival-{index:05d}")


def test_ingest_survives_restart_and_equals_batch_load(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, output, checkpoint = f"{run}/landing", f"{run}/output", f"{run}/checkpoint"
    for index, rows in enumerate(FILES):
        _land(spark, landing, index, rows)
        sales_files.start_sales_file_ingest(spark, landing, output, checkpoint).awaitTermination()
    # A third start with nothing new must not repeat anything.
    sales_files.start_sales_file_ingest(spark, landing, output, checkpoint).awaitTermination()
    lines = spark.createDataFrame([r for rows in FILES for r in rows], LINE_SCHEMA)
    expected = loads.valid_rows(landed.landed_records(lines), landed.SALES_SOURCE)
    assert rows_of(sales_files.ingested_sales(spark, output)) == rows_of(expected)
    quarantined = sales_files.quarantined_records(spark, output).collect()
    assert [(r["file_name"], r["line_number"], r["fields"]) for r in quarantined] == [
        ("landing/sales/s2.csv", 4, 2)
    ]


def test_replayed_batch_is_written_once(spark):
    run = tempfile.mkdtemp(prefix="replay-")
    outputs = sales_files.SalesFileOutputs(f"{run}/output")
    writer = sales_files.SalesFileBatchWriter(outputs)
    lines = spark.createDataFrame(FILES[0], LINE_SCHEMA)
    writer(lines, 0)
    writer(lines, 0)
    assert sales_files.ingested_sales(spark, outputs.root).count() == 2


def test_stored_monthly_sales_change_with_each_file(spark, sf01):
    run = tempfile.mkdtemp(prefix="live-")
    landing, output, checkpoint = f"{run}/landing", f"{run}/output", f"{run}/checkpoint"
    raw = RawTables.read(spark, sf01)
    article = raw.articles.first()["article_id"]
    # Made-up sales; the second file brings a late one for an old month.
    landed_sales = [("2020-09-20", "c1", article, "3.10", "1"), ("2019-01-02", "c2", article, "1.00", "2")]
    sales = raw.sales
    for index, sale in enumerate(landed_sales):
        _land(spark, landing, index, _file(f"landing/sales/s{index}.csv", 20 + index, [",".join(sale)]))
        sales_files.start_sales_file_ingest(spark, landing, output, checkpoint, raw=raw).awaitTermination()
        sales = sales.unionByName(spark.createDataFrame([sale], ",".join(f"{c} string" for c in RAW_SALES_COLUMNS)))
        rebuilt = BusinessModels.from_raw(RawTables(sales, raw.articles, raw.customers, raw.sales_channels))
        live = sales_files.live_monthly_sales(spark, output, raw)
        assert rows_of(live) == rows_of(reports.monthly_sales_by_channel(rebuilt.sales, rebuilt.products))


def test_monthly_sales_before_the_first_file_are_those_of_the_raw_sales(spark, sf001):
    raw = RawTables.read(spark, sf001)
    models = BusinessModels.from_raw(raw)
    live = sales_files.live_monthly_sales(spark, tempfile.mkdtemp(prefix="live-"), raw)
    assert rows_of(live) == rows_of(reports.monthly_sales_by_channel(models.sales, models.products))
