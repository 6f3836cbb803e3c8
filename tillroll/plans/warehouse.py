"""Where models are published: session views and Parquet tables.

A model is published in one of three ways:

* view: a session temporary view, recomputed on each read;
* table: written once as Parquet and registered in the session catalog;
* ephemeral: a lazy DataFrame passed on to the models that read it.

Every table write goes to a fresh folder under the warehouse root, and the
catalog entry is then pointed at it in one step: a reader finds the old table
or the new one, and a model may read the table it replaces (a keyed merge
does). Old versions are deleted once enough newer ones exist and nobody holds
them; a warehouse only deletes what it wrote itself.
"""

from __future__ import annotations

import contextlib
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import packed, unpacked
from tillroll.schemas import CUSTOMER_ID_COLUMNS
from tillroll.scratch import file_system
from tillroll.session import shared_dir

#: Versions of each table that stay: the current one, and one that queries may still read.
KEEP_VERSIONS = 2
#: Codec of stored tables. Unlike Spark's default, it halves hexadecimal ids, the largest part of stored sales.
CODEC = "zstd"


def in_stored_order(rows: DataFrame, ranges: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` spread over tasks by ranges of some columns and sorted by ``order`` within each; customer ids travel packed."""
    ids = [c for c in CUSTOMER_ID_COLUMNS if c in rows.columns]
    moved = rows.withColumns({c: packed(c) for c in ids}).repartitionByRange(*ranges)
    return moved.sortWithinPartitions(*order).withColumns({c: unpacked(c) for c in ids})


@contextlib.contextmanager
def job_label(spark: SparkSession, label: str) -> Iterator[None]:
    """Label the Spark jobs started inside the block with a model name."""
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(label)
    try:
        yield
    finally:
        sc.setJobDescription(previous)


class Warehouse:
    """A folder of Parquet tables registered under one database of the session catalog."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "retail", keep_versions: int = KEEP_VERSIONS
    ):
        self.spark = spark
        self.keep_versions = keep_versions
        self._written: dict[str, list[str]] = {}
        self._held: Counter[str] = Counter()
        self._adopted: dict[str, tuple[Warehouse, str]] = {}
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "run", database: str = "retail") -> "Warehouse":
        """A new, empty warehouse for one run of a job: a folder and a database of its own."""
        run = uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_dir(spark)}/tillroll/{name}-{run}", f"{database}_{run}")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def location(self, name: str) -> str:
        """Folder holding the current version of a table."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        raise LookupError(f"table {name} has no location")

    def read(self, name: str) -> DataFrame:
        """The current contents of a table."""
        return self.spark.table(self.qualified(name))

    @contextlib.contextmanager
    def held(self, name: str) -> Iterator[DataFrame]:
        """The current version of a table, which stays readable inside the block however often it is replaced."""
        location = self.location(name)
        self._held[location] += 1
        try:
            yield self.read(name)
        finally:
            self._held[location] -= 1
            self._delete_old_versions(name)

    def _delete_old_versions(self, name: str) -> None:
        """Delete what this warehouse wrote of a table, except the newest versions and those that are held."""
        versions = self._written.get(name, [])
        for location in versions[: max(0, len(versions) - self.keep_versions)]:
            if not self._held[location]:
                path, files = file_system(self.spark, location)
                files.delete(path, True)
                versions.remove(location)

    def write_table(
        self,
        df: DataFrame,
        name: str,
        *,
        description: str | None = None,
        tags: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return the stored rows.

        The old version, if any, is replaced in the catalog; nothing is
        appended. Jobs run while writing carry the table name as their label.
        """
        folder, files = file_system(self.spark, f"{self.root}/{self.database}/{name}/{uuid.uuid4().hex[:12]}")
        path = files.makeQualified(folder).toString()
        with job_label(self.spark, name):
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.option("compression", CODEC).parquet(path)
        self._register(name, path, description, tags, list(partition_by))
        self._written.setdefault(name, []).append(path)
        self._delete_old_versions(name)
        return self.read(name).select(*df.columns)

    def _register(
        self, name: str, path: str, description: str | None, tags: Sequence[str], partition_by: Sequence[str]
    ) -> None:
        if self._takes_files_of(name, path, partition_by):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
            self.spark.sql(f"COMMENT ON TABLE {self.qualified(name)} IS '{description or ''}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            with self._folders_found_by_listing():
                self.spark.catalog.createTable(
                    f"{self.database}.{name}", path=path, source="parquet",
                    description=description or "",
                )
        if tags:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('tags' = '{','.join(tags)}')"
            )

    @contextlib.contextmanager
    def _folders_found_by_listing(self) -> Iterator[None]:
        """Tables created inside the block have no list of folders in the catalog, so one step moves them whole."""
        setting = "spark.sql.hive.manageFilesourcePartitions"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "false")
        try:
            yield
        finally:
            self.spark.conf.set(setting, before)

    def _partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}") if c.isPartition]

    def _takes_files_of(self, name: str, path: str, partition_by: Sequence[str]) -> bool:
        """Whether a table exists and its files can be swapped for those in ``path``, without a moment in which it is missing."""
        return (
            self.exists(name) and self._partition_columns(name) == list(partition_by)
            and self.read(name).schema == self.spark.read.parquet(path).schema
        )

    def adopt(
        self, source: Warehouse, name: str, *, description: str | None = None, tags: Sequence[str] = ()
    ) -> DataFrame:
        """Publish the current version of another warehouse's table here, without copying its rows.

        The source keeps that version until another one is adopted.
        """
        location = source.location(name)
        source._held[location] += 1
        self._register(name, location, description, tags, source._partition_columns(name))
        owner, before = self._adopted.get(name, (source, None))
        self._adopted[name] = source, location
        if before:
            owner._held[before] -= 1
            owner._delete_old_versions(name)
        return self.read(name)

    def drop(self, name: str) -> None:
        """Take a table out of the catalog; delete the versions that this warehouse wrote and nobody holds."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        for location in self._written.pop(name, []):
            if not self._held[location]:
                path, files = file_system(self.spark, location)
                files.delete(path, True)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows to a table, creating it on the first call.

        Rows go to the table's own partition folders, and new ones are registered.
        """
        if not self.exists(name):
            return self.write_table(df, name)
        with job_label(self.spark, name):
            df.select(*self.read(name).columns).write.insertInto(self.qualified(name))
        return self.read(name)

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` as a session view, recomputed on every read."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
