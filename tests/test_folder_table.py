"""Tables that change folder by folder, while readers go on."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from tillroll.plans.warehouse import Warehouse


def sales(spark, *rows):
    return spark.createDataFrame(list(rows), "day int, price int, file string, month int")


def test_replaced_tables_leave_a_set_number_of_versions(spark):
    warehouse = Warehouse.for_run(spark, "versions")
    for run in range(10):
        warehouse.write_table(spark.range(run, run + 1), "plain")
        warehouse.write_table(spark.range(run, run + 1).withColumn("month", F.lit(run)), "monthly", partition_by=["month"])
        if run == 3:
            held = warehouse.held("plain")
            rows = held.__enter__()
    assert [row["id"] for row in rows.collect()] == [3]
    folder = Path(warehouse.location("plain").removeprefix("file:")).parent
    assert len(list(folder.iterdir())) == 3
    held.__exit__(None, None, None)
    assert len(list(folder.iterdir())) == 2
    assert [tuple(row) for row in warehouse.read("monthly").collect()] == [(9, 9)]


def test_a_table_in_folders_is_replaced_without_being_dropped(spark, monkeypatch):
    warehouse = Warehouse.for_run(spark, "versions")
    write = lambda value: warehouse.write_table(spark.createDataFrame([(value, 1)], "price int, month int"), "fact", partition_by=["month"])
    write(1)
    statements, run = [], spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **options: statements.append(text) or run(text, *args, **options))
    write(2)
    assert not [text for text in statements if "DROP" in text.upper()]
    assert [row["price"] for row in warehouse.read("fact").collect()] == [2]
