"""Loading landed files into raw tables, with per-file audit, quarantine and merges.

Loads read the records rebuilt from landed lines (:mod:`tillroll.sources.landed`).
A strict load fails on the first malformed record and writes nothing; a
tolerant load writes the well-formed records and sets the others aside in a
quarantine table. Merges replace target rows by key with the newest landed
version and never append twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import RAW_SALES_COLUMNS
from tillroll.sources import landed
from tillroll.sources.landed import LANDED_SOURCES, SALES_SOURCE, LandedSource


class MalformedRecordError(ValueError):
    """A strict load met a record whose field count differs from its source's."""


class LoadFailed(RuntimeError):
    """At least one source failed to load; ``report`` holds the per-source result."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _first_malformed(records: DataFrame, source: LandedSource) -> tuple | None:
    bad = landed.malformed_records(records, [source])
    first = bad.orderBy("file_name", "line_number").select(
        "file_name", "line_number", "fields", "expected_fields"
    ).first()
    return tuple(first) if first else None


def load_strict(records: DataFrame, source: LandedSource, keep_landed_at: bool = False) -> DataFrame:
    """Every record of ``source`` parsed by position; raises on any malformed record.

    Columns: file_name, line_number and the source's raw columns (and
    landed_at if asked for). Nothing is returned, and so nothing can be
    written, when a record is malformed.
    """
    first = _first_malformed(records, source)
    if first is not None:
        file_name, line_number, fields, expected = first
        raise MalformedRecordError(
            f"{file_name} line {line_number}: {fields} fields where {source.table} has {expected}"
        )
    rows = landed.parsed_rows(records, source)
    return rows if keep_landed_at else rows.drop("landed_at")


def valid_rows(records: DataFrame, source: LandedSource) -> DataFrame:
    """The well-formed records of ``source``: file_name, line_number and the raw columns."""
    return landed.parsed_rows(records, source).drop("landed_at")


def load_audit(lines: DataFrame, records: DataFrame, sources=LANDED_SOURCES) -> DataFrame:
    """One row per landed file: records parsed, loaded and rejected, as a strict loader reports.

    A file with any malformed record is LOAD_FAILED and loads nothing; the
    error limit is 1, since the first error stops the file. No table takes the
    files of an unknown folder, so all their records count as errors.
    """
    malformed = landed.is_malformed()
    stats = landed.counted_records(records, sources).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count_if(malformed).alias("errors_seen"),
        F.min(F.when(malformed, F.col("line_number"))).alias("first_error_line"),
    )
    files = lines.select("file_name").distinct()
    audit = files.join(stats, "file_name", "left").select(
        "file_name",
        F.coalesce("rows_parsed", F.lit(0)).alias("rows_parsed"),
        F.coalesce("errors_seen", F.lit(0)).alias("errors_seen"),
        "first_error_line",
    )
    loaded = F.col("errors_seen") == 0
    return audit.select(
        "file_name",
        F.when(loaded, F.lit("LOADED")).otherwise(F.lit("LOAD_FAILED")).alias("status"),
        F.col("rows_parsed").cast("bigint").alias("rows_parsed"),
        F.when(loaded, F.col("rows_parsed")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.lit(1).cast("int").alias("error_limit"),
        F.col("errors_seen").cast("bigint").alias("errors_seen"),
        F.col("first_error_line").cast("bigint").alias("first_error_line"),
    )


def sales_landings(deliveries: Sequence[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Each landing of each sales file, and the well-formed records of all landings.

    ``deliveries`` are tables of lines, each with one landing of a file at
    most. A landing without a well-formed record is listed too, since it still
    replaces what the file held before.
    """
    landings, rows = [], []
    for lines in deliveries:
        of_sales = lines.where(F.col("file_name").startswith(SALES_SOURCE.prefix)).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
        landings.append(of_sales.select("file_name", "landed_at").distinct())
        rows.append(landed.parsed_rows(landed.landed_records(of_sales), SALES_SOURCE))
    return reduce(DataFrame.unionByName, landings).distinct(), reduce(DataFrame.unionByName, rows)


def current_sales(raw_sales: DataFrame, deliveries: Sequence[DataFrame]) -> DataFrame:
    """The raw sales history and the records of each landed file's latest landing."""
    landings, rows = sales_landings(deliveries)
    latest = landings.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return raw_sales.select(*RAW_SALES_COLUMNS).unionByName(rows.join(latest, ["file_name", "landed_at"], "left_semi").select(*RAW_SALES_COLUMNS))


def source_summary(lines: DataFrame, records: DataFrame, source: LandedSource) -> tuple[int, int, int]:
    """Files, records and malformed records of one source, from one aggregate."""
    files = lines.where(F.col("file_name").startswith(source.prefix)).select("file_name").distinct()
    row = landed.source_records(records, source).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("fields") != F.col("expected_fields")).alias("malformed"),
    ).first()
    return files.count(), row["records"], row["malformed"]


def newest_versions(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row that is largest by ``order``.

    A hash aggregate with ``max_by`` keeps one candidate per key and task
    before the shuffle, so a key repeated many times costs no more than once.
    """
    value_columns = [c for c in rows.columns if c != key]
    newest = rows.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("newest")
    )
    return newest.select(key, *[F.col("newest")[c].alias(c) for c in value_columns])


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    The batch must hold one row per key. Applying the same batch again gives
    the same result, so the merge is idempotent.
    """
    batch_keys = batch.select(F.col(key).alias("batch_key"))
    kept = target.join(batch_keys, F.col(key).eqNullSafe(F.col("batch_key")), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


# Order of landed versions of one key: the latest file arrival, then the latest line.
LANDED_ORDER = ["landed_at", "line_number", "file_name"]
