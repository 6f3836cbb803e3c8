"""Runnable jobs over newly landed files: loads, audit, quarantine, appends and merges.

Each job takes a Spark session and a data folder holding ``landed_lines`` and
the raw tables, and returns its result as a DataFrame. Jobs that publish
tables write them into a new warehouse folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import business, history, stage
from tillroll.plans import loads
from tillroll.plans.refresh import PublishedSales
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import RAW_SALES_CHANNELS_COLUMNS, RAW_SALES_COLUMNS, SALES_FACT_COLUMNS
from tillroll.session import stored_once
from tillroll.sources import landed
from tillroll.sources.landed import ARTICLES_SOURCE, CUSTOMERS_SOURCE, LANDED_SOURCES, SALES_SOURCE
from tillroll.sources.raw import RawTables, read_landed_lines, read_relanded_lines, read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.landed_records(read_landed_lines(spark, data_dir))


def load_sales_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales shards as raw text rows; fails on the first malformed record."""
    return loads.load_strict(stored_once(_records(spark, data_dir)), SALES_SOURCE)


def load_articles_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed catalogue files as raw article rows; fails on the first malformed record."""
    return loads.load_strict(stored_once(_records(spark, data_dir)), ARTICLES_SOURCE)


def load_customers_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer files as raw customer rows; fails on the first malformed record."""
    return loads.load_strict(stored_once(_records(spark, data_dir)), CUSTOMERS_SOURCE)


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_landed_lines(spark, data_dir)
    return loads.load_audit(lines, landed.landed_records(lines))


def quarantine_malformed_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every malformed landed record to the quarantine table and return it."""
    warehouse = Warehouse.for_run(spark, "quarantine")
    return warehouse.write_table(
        landed.malformed_records(_records(spark, data_dir)), "quarantined_records"
    )


def load_valid_sales_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the well-formed sales records as the raw sales table, the rest to quarantine.

    The records are assembled once and stored, and both tables read them.
    """
    warehouse = Warehouse.for_run(spark, "valid_sales")
    records = stored_once(_records(spark, data_dir))
    warehouse.write_table(landed.malformed_records(records, [SALES_SOURCE]), "quarantined_records")
    return warehouse.write_table(loads.valid_rows(records, SALES_SOURCE), "raw_sales")


def load_raw_sources(warehouse: Warehouse, lines: DataFrame, database: str | None = None) -> DataFrame:
    """Replace each raw table by its landed records, one source at a time.

    A source whose records all have its declared field count is LOADED and its
    table holds exactly those records, repeats included. Otherwise it is
    FAILED and its table is left empty. Every source is tried; then, if any
    failed, :class:`loads.LoadFailed` is raised with the per-source report.
    The records are assembled once and stored; every source reads them.
    """
    spark = warehouse.spark
    raw = Warehouse(spark, warehouse.root, database or f"{warehouse.database}_raw")
    records = stored_once(landed.landed_records(lines))
    report = []
    for source in LANDED_SOURCES:
        files, count, malformed = loads.source_summary(lines, records, source)
        rows = landed.parsed_rows(records, source).select(*source.columns)
        if malformed:
            raw.write_table(rows.limit(0), source.table)
            report.append((source.table, files, count, 0, "FAILED"))
        else:
            raw.write_table(rows, source.table)
            report.append((source.table, files, count, count, "LOADED"))
    result = spark.createDataFrame(
        report, "source_table string, files bigint, records bigint, rows_loaded bigint, status string"
    )
    stored = raw.write_table(result, "load_report")
    failed = [r[0] for r in report if r[4] == "FAILED"]
    if failed:
        raise loads.LoadFailed(f"malformed records in {', '.join(failed)}", stored)
    return stored


def load_raw_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.for_run(spark, "load_raw_sources")
    return load_raw_sources(warehouse, read_landed_lines(spark, data_dir))


def load_seed_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the channel list under the raw channel table's name, as text."""
    warehouse = Warehouse.for_run(spark, "seeds")
    seed = read_table(spark, data_dir, "raw_sales_channels").select(
        *[F.col(c).cast("string").alias(c) for c in RAW_SALES_CHANNELS_COLUMNS]
    )
    return warehouse.write_table(seed, "raw_sales_channels")


def append_sales_batch(warehouse: Warehouse, raw_sales: DataFrame, records: DataFrame) -> DataFrame:
    """Append the well-formed landed sales records to the raw sales table.

    The table is created from ``raw_sales`` on the first run. Malformed
    records go to the quarantine table. Sales have no key, so a second run with
    the same batch appends it again.
    """
    if not warehouse.exists("raw_sales"):
        warehouse.write_table(raw_sales.select(*RAW_SALES_COLUMNS), "raw_sales")
    warehouse.write_table(landed.malformed_records(records, [SALES_SOURCE]), "quarantined_records")
    return warehouse.append(loads.valid_rows(records, SALES_SOURCE).select(*RAW_SALES_COLUMNS), "raw_sales")


def append_sales_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.for_run(spark, "append_sales")
    return append_sales_batch(
        warehouse, RawTables.read(spark, data_dir).sales, stored_once(_records(spark, data_dir))
    )


def upsert_customers(warehouse: Warehouse, customers: DataFrame, records: DataFrame) -> DataFrame:
    """Merge landed customer records into the customer dimension by reference.

    Each landed reference's newest record (latest landed_at, then largest
    line number) replaces every target row with that reference; new ones are
    added. The merged dimension replaces the table.
    """
    if not warehouse.exists("bss_customers"):
        warehouse.write_table(customers, "bss_customers")
    target = warehouse.read("bss_customers")
    landed_rows = loads.load_strict(records, CUSTOMERS_SOURCE, keep_landed_at=True)
    newest = loads.newest_versions(landed_rows, "customer_id", loads.LANDED_ORDER).drop("file_name")
    batch = business.bss_customers(stage.stg_customers(newest))
    merged = loads.upsert(target, batch, "customer_reference")
    return warehouse.write_table(merged, "bss_customers")


def upsert_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.for_run(spark, "upsert_customers")
    raw = RawTables.read(spark, data_dir)
    return upsert_customers(
        warehouse, business.bss_customers(stage.stg_customers(raw.customers)),
        stored_once(_records(spark, data_dir)),
    )


def upsert_articles(warehouse: Warehouse, articles: DataFrame, records: DataFrame) -> DataFrame:
    """Merge landed article records into the cleaned catalogue by article id.

    Each landed id's newest record replaces every catalogue row with that id;
    new ids are added; other rows, repeats included, stay.
    """
    if not warehouse.exists("stg_articles"):
        warehouse.write_table(articles, "stg_articles")
    target = warehouse.read("stg_articles")
    landed_rows = loads.load_strict(records, ARTICLES_SOURCE, keep_landed_at=True)
    newest = loads.newest_versions(landed_rows, "article_id", loads.LANDED_ORDER).drop("file_name")
    batch = stage.stg_articles(newest)
    merged = loads.upsert(target, batch, "article_id")
    return warehouse.write_table(merged, "stg_articles")


def upsert_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.for_run(spark, "upsert_articles")
    raw = RawTables.read(spark, data_dir)
    return upsert_articles(warehouse, stage.stg_articles(raw.articles), stored_once(_records(spark, data_dir)))


def article_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each article as a table: the catalogue's, then those of both landings.

    Of several records of an article in one arrival, the last line counts.
    Fails on the first malformed article record.
    """
    warehouse = Warehouse.for_run(spark, "article_history")
    landings = [
        loads.load_strict(landed.landed_records(lines.where(F.col("file_name").startswith(ARTICLES_SOURCE.prefix))),
                          ARTICLES_SOURCE, keep_landed_at=True)
        for lines in (read_landed_lines(spark, data_dir), read_relanded_lines(spark, data_dir))
    ]
    newest = landings[0].unionByName(landings[1]).groupBy("article_id", "landed_at").agg(
        F.max_by(F.struct(*ARTICLES_SOURCE.columns[1:]), F.struct("line_number", "file_name")).alias("row")
    )
    deliveries = stage.stg_articles(newest.select("article_id", "landed_at", "row.*"), keep=["landed_at"])
    catalogue = stage.stg_articles(RawTables.read(spark, data_dir).articles)
    return warehouse.write_table(
        history.article_history(catalogue, deliveries), "article_history",
        description="versions of each catalogue article and when they were valid",
    )


def sales_with_article_version(spark: SparkSession, data_dir: str, versions: DataFrame) -> DataFrame:
    """Write every sale, those of landed files included, with its article as ``versions`` describe it on that day."""
    raw = RawTables.read(spark, data_dir)
    sales = loads.current_sales(raw.sales, [read_landed_lines(spark, data_dir), read_relanded_lines(spark, data_dir)])
    channels = business.bss_sales_channels(stage.stg_sales_channels(raw.sales_channels))
    return Warehouse.for_run(spark, "sales_with_article_version").write_table(
        history.with_article_version(stage.stg_sales(sales), versions, channels), "sales_with_article_version",
        description="sales with the catalogue data of their day",
    )


def sales_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each landing of sales files changed the monthly figures published before it."""
    raw = RawTables.read(spark, data_dir)
    articles = business.bss_articles(stage.stg_articles(raw.articles))
    channels = business.bss_sales_channels(stage.stg_sales_channels(raw.sales_channels))
    landings, rows = loads.sales_landings([read_landed_lines(spark, data_dir), read_relanded_lines(spark, data_dir)])
    arrival = ["file_name", "landed_at"]
    landed_facts = business.bss_sales(stage.stg_sales(rows, keep=arrival), articles, channels, keep=arrival)
    return history.sales_restatements(business.bss_sales(stage.stg_sales(raw.sales), articles, channels), landed_facts, landings)


def incremental_sales_fact(
    warehouse: Warehouse, raw: RawTables, records: DataFrame
) -> DataFrame:
    """Append the fact rows of newly landed sales to the sales fact table.

    The table is built from the raw sales on the first run. Landed records are
    typed, filtered and joined exactly as the raw sales are; sales have no
    key, so the same batch applied twice is appended twice.
    """
    articles = business.bss_articles(stage.stg_articles(raw.articles))
    channels = business.bss_sales_channels(stage.stg_sales_channels(raw.sales_channels))
    if not warehouse.exists("bss_sales"):
        warehouse.write_table(
            business.bss_sales(stage.stg_sales(raw.sales), articles, channels), "bss_sales"
        )
    batch_sales = loads.valid_rows(records, SALES_SOURCE).select(*RAW_SALES_COLUMNS)
    batch = business.bss_sales(stage.stg_sales(batch_sales), articles, channels)
    return warehouse.append(batch, "bss_sales").select(*SALES_FACT_COLUMNS)


def incremental_sales_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.for_run(spark, "incremental_sales_fact")
    return incremental_sales_fact(warehouse, RawTables.read(spark, data_dir), _records(spark, data_dir))


def refresh_after_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the raw tables, then take both landings through to the reports; returns the age segmentation."""
    sales = PublishedSales(Warehouse.for_run(spark, "refresh"), RawTables.read(spark, data_dir))
    sales.build()
    sales.refresh(read_landed_lines(spark, data_dir))
    return sales.refresh(read_relanded_lines(spark, data_dir))
