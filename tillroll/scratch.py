"""Intermediate tables of a job, in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir

BROADCAST_ROWS = 1_000_000
#: Whole texts that a Python worker gets at a time.
BATCH_TEXTS = 1_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def file_system(spark: SparkSession, location: str):
    """The Hadoop path of a location, and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


class ScratchTables:
    """Parquet tables that one job writes for itself.

    A stored table cuts lineage: it survives lost executors, readers take only
    the columns they need, and values such as generated row numbers stay
    fixed. ``drop`` deletes a table that nothing reads any more; the rest goes
    when the Spark application ends, since the job's result may still read it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/scratch-{uuid4().hex}"
        self.stored = 0
        path, files = file_system(self.spark, self.folder)
        files.mkdirs(path)
        files.deleteOnExit(path)

    def store(self, df: DataFrame, batch_rows: int | None = None) -> DataFrame:
        """Compute ``df`` once; the returned table reads the written copy.

        Python functions in ``df`` get at most ``batch_rows`` rows at a time,
        which bounds the memory that long texts take on both sides.
        """
        location = f"{self.folder}/{self.stored}"
        self.stored += 1
        usual = self.spark.conf.get(BATCH_ROWS)
        try:
            self.spark.conf.set(BATCH_ROWS, str(batch_rows or usual))
            df.write.parquet(location)
        finally:
            self.spark.conf.set(BATCH_ROWS, usual)
        table = self.spark.read.schema(df.schema).parquet(location)
        table.scratch_location = location
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete stored tables; only those that this object wrote."""
        for table in tables:
            path, files = file_system(self.spark, table.scratch_location)
            files.delete(path, True)


def broadcast_if_few(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast when it has few rows.

    Counting a stored table reads only its footers. Larger tables stay as they
    are, and Spark joins them with a shuffle.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
