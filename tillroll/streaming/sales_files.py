"""Continuous ingest of landed sales files with Structured Streaming.

Landed files arrive in a landing folder, each as one Parquet file of its
lines (file_name, line_number, line, landed_at). A streaming query picks up
new files, and every micro-batch:

* rebuilds the CSV records of its files and parses the well-formed sales;
* sets malformed records aside in a quarantine table;
* adds its typed sales to the running sums per month, channel and article, and
  stores the monthly report anew from them, so earlier sales are never reread.

Each micro-batch writes its outputs to folders of its own and then a commit
marker. The query's checkpoint records which files were taken; a batch that
Spark replays after a restart finds its commit marker and is skipped, so every
record is written exactly once across stops and restarts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import business, reports, stage
from tillroll.plans.models import StageModels
from tillroll.schemas import RAW_SALES_COLUMNS
from tillroll.session import stored_once
from tillroll.sources import landed
from tillroll.sources.landed import SALES_SOURCE
from tillroll.sources.raw import RawTables

LINE_SCHEMA = "file_name string, line_number bigint, line string, landed_at timestamp"

SALES = "sales"
QUARANTINE = "quarantine"
ARTICLE_MONTHS = "article_months"
MONTHLY_SALES = "monthly_sales"
COMMITS = "commits"

OUTPUT_SCHEMAS = {
    SALES: "file_name string, line_number bigint, t_dat string, customer_id string, "
           "article_id string, price string, sales_channel_id string",
    QUARANTINE: "file_name string, line_number bigint, record string, fields int, expected_fields int",
    ARTICLE_MONTHS: "sales_year int, sales_month int, sales_channel_id int, article_id string, "
                    "volume decimal(21,2), sales bigint, last_sale_date date, has_undated_sale boolean",
    MONTHLY_SALES: "sales_year int, sales_month int, sales_channel_name string, product_reference string, "
                   "product_name string, product_description string, sales_volume decimal(21,2), sales_total bigint",
    COMMITS: "id bigint",
}


def landed_lines_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the lines of files landing in ``landing_dir`` (one Parquet file each)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir.rstrip('/')}/*/*.parquet")


@dataclass(frozen=True)
class SalesFileOutputs:
    """The folder holding every micro-batch's outputs and commit markers."""

    root: str

    def batch_path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{table}/batch={batch_id:012d}/attempt={attempt}"

    def _stored(self, spark: SparkSession, table: str, folder: str = "") -> DataFrame:
        """All stored rows of a table with their ``batch`` and ``attempt``; none before the first batch."""
        schema = f"{OUTPUT_SCHEMAS[table]}, batch bigint, attempt string"
        location = f"{self.root}/{table}"
        try:
            return spark.read.schema(schema).option("basePath", location).parquet(location + folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a batch has its commit marker; only that batch's folder is looked at.

        A marker is a one-row Parquet file; its writer moves it into place only
        when the write succeeds, so a stored marker means a complete batch.
        """
        return not self._stored(spark, COMMITS, f"/batch={batch_id:012d}").isEmpty()

    def commits(self, spark: SparkSession) -> DataFrame:
        """``batch`` and the ``attempt`` that counts, for every committed batch."""
        return self._stored(spark, COMMITS).groupBy("batch").agg(F.max("attempt").alias("attempt"))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The committed rows of one output table, over all batches."""
        committed = self._stored(spark, table).join(self.commits(spark), ["batch", "attempt"], "left_semi")
        return committed.drop("batch", "attempt")

    def latest(self, spark: SparkSession, table: str) -> DataFrame | None:
        """What the last committed batch stored of a table that each batch writes anew."""
        last = self.commits(spark).orderBy(F.desc("batch")).first()
        if last is None:
            return None
        return spark.read.schema(OUTPUT_SCHEMAS[table]).parquet(self.batch_path(table, last["batch"], last["attempt"]))


def batch_records(lines: DataFrame) -> dict[str, DataFrame]:
    """The well-formed and the malformed records of one micro-batch of landed lines.

    The batch's records are assembled once and stored; both outputs read the
    stored records instead of rebuilding them from the lines each time.
    """
    records = stored_once(landed.landed_records(lines))
    return {
        SALES: landed.parsed_rows(records, SALES_SOURCE).drop("landed_at"),
        QUARANTINE: landed.malformed_records(records, [SALES_SOURCE]),
    }


def monthly_report(sums: DataFrame, raw: RawTables) -> DataFrame:
    """Monthly sales by channel and product from sums per article and month."""
    stg = StageModels.from_raw(raw)
    products = business.products_from_article_dates(stg.articles, business.last_sales_of_article_months(sums))
    return reports.monthly_sales_from_article_sums(
        sums, business.bss_articles(stg.articles), business.bss_sales_channels(stg.sales_channels), products
    )


class SalesFileBatchWriter:
    """``foreachBatch`` function writing a micro-batch's outputs exactly once.

    With ``raw`` it also keeps the monthly report of the raw and all landed
    sales. The first batch sums the raw sales; each later one adds its own
    sales to the sums that the batch before it stored.
    """

    def __init__(self, outputs: SalesFileOutputs, raw: RawTables | None = None):
        self.outputs = outputs
        self.raw = raw

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        if self.outputs.is_committed(spark, batch_id):
            return
        attempt = uuid.uuid4().hex[:12]

        def store(table: str, rows: DataFrame) -> DataFrame:
            path = self.outputs.batch_path(table, batch_id, attempt)
            rows.write.mode("errorifexists").parquet(path)
            return spark.read.schema(OUTPUT_SCHEMAS[table]).parquet(path)

        stored = {table: store(table, rows) for table, rows in batch_records(lines).items()}
        if self.raw is not None:
            earlier = self.outputs.latest(spark, ARTICLE_MONTHS)
            if earlier is None:
                earlier = reports.sales_by_article_month(stage.stg_sales(self.raw.sales))
            landed_sums = reports.sales_by_article_month(stage.stg_sales(stored[SALES].select(*RAW_SALES_COLUMNS)))
            sums = store(ARTICLE_MONTHS, reports.total_article_months(earlier.unionByName(landed_sums)))
            store(MONTHLY_SALES, monthly_report(sums, self.raw))
        store(COMMITS, spark.range(1).coalesce(1))


def start_sales_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    raw: RawTables | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ingesting the files of ``landing_dir``; progress is kept in ``checkpoint_dir``.

    With ``available_now`` the query takes every file present, then stops;
    otherwise it keeps running, checking for new files every ``processing_time``.
    Restarting with the same folders resumes after the last file taken. With
    ``raw``, given at every start, each batch also brings the monthly report
    up to date.
    """
    writer = (
        landed_lines_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(SalesFileBatchWriter(SalesFileOutputs(output_dir), raw))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"sales_file_ingest_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def ingested_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every well-formed landed sales record taken so far: file_name, line_number, fields."""
    return SalesFileOutputs(output_dir).read(spark, SALES)


def quarantined_records(spark: SparkSession, output_dir: str) -> DataFrame:
    return SalesFileOutputs(output_dir).read(spark, QUARANTINE)


def live_monthly_sales(spark: SparkSession, output_dir: str, raw: RawTables) -> DataFrame:
    """Monthly sales by channel and product over the raw sales plus every landed sale so far.

    This is the report that the last batch stored; before the first batch it is
    computed from the raw sales. Late records are in the months of their own dates.
    """
    stored = SalesFileOutputs(output_dir).latest(spark, MONTHLY_SALES)
    if stored is not None:
        return stored
    return monthly_report(reports.sales_by_article_month(stage.stg_sales(raw.sales)), raw)
