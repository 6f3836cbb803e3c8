"""Load a folder of CSV files, plain or gzip, into the four raw tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import RAW_COLUMNS
from tillroll.scratch import ScratchTables
from tillroll.sources.csv_files import read_raw


@dataclass(frozen=True)
class FolderSource:
    """The files of one raw table: those in ``folder`` whose names start with ``pattern``."""

    table: str
    folder: str
    pattern: str


FOLDER_SOURCES = (
    FolderSource("raw_sales", "sales/", "sales_"),
    FolderSource("raw_customers", "", "customers"),
    FolderSource("raw_articles", "", "articles"),
    FolderSource("raw_sales_channels", "", "sales_channels"),
)


def load_csv_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Replace each raw table by the records of its files; one row per file with its record count.

    Fields may hold quoted line breaks, so Spark reads each file in one task;
    many files of a moderate size load in parallel. The first malformed record
    fails the load before its table is replaced.
    """
    spark, scratch, report = warehouse.spark, ScratchTables(warehouse.spark), []
    for source in FOLDER_SOURCES:
        location = f"{folder.rstrip('/')}/{source.folder}"
        rows = read_raw(spark, location, source.pattern, RAW_COLUMNS[source.table], multiline=True, lineSep="\n")
        parsed = scratch.store(rows.select("*", F.col("_metadata.file_name").alias("file")))
        warehouse.write_table(parsed.drop("file"), source.table)
        listed = spark.read.format("binaryFile").load(f"{location.rstrip('/')}/{source.pattern}*")
        files = listed.select(F.element_at(F.split("path", "/"), -1).alias("file"))
        counts = files.join(parsed.groupBy("file").agg(F.count("*").alias("rows")), "file", "left")
        rows_loaded = F.coalesce("rows", F.lit(0))
        report.append(counts.select(
            F.concat(F.lit(source.folder), "file").alias("file"), F.lit(source.table).alias("source_table"),
            F.lit("LOADED").alias("status"), rows_loaded.alias("rows_parsed"), rows_loaded.alias("rows_loaded"),
            F.lit(0).cast("bigint").alias("errors_seen"),
        ))
    return reduce(DataFrame.unionByName, report)
