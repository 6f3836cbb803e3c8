"""Readers of the landed raw tables stored as Parquet.

A data folder holds one Parquet dataset per raw table (``raw_sales.parquet``,
``raw_articles.parquet`` ...). Columns are selected by name in the declared
order, so that extra columns are ignored and column pruning still reaches the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of one table of a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; raw tables keep their declared column order."""
    df = spark.read.parquet(table_path(data_dir, name))
    columns = RAW_COLUMNS.get(name)
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class RawTables:
    """The four raw sources of the retail model."""

    sales: DataFrame
    articles: DataFrame
    customers: DataFrame
    sales_channels: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(
            sales=read_table(spark, data_dir, "raw_sales"),
            articles=read_table(spark, data_dir, "raw_articles"),
            customers=read_table(spark, data_dir, "raw_customers"),
            sales_channels=read_table(spark, data_dir, "raw_sales_channels"),
        )


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of newly landed CSV files: file_name, line_number, line, landed_at."""
    return _read_lines(spark, data_dir, "landed_lines")


def read_relanded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of files that landed a second time, in the same columns."""
    return _read_lines(spark, data_dir, "relanded_lines")


def _read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).select("file_name", "line_number", "line", "landed_at")
