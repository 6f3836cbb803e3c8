"""CSV records from the lines of landed files.

Landed files arrive as a table of lines (file_name, line_number, line,
landed_at). A CSV record may span several lines when a quoted field holds a
line break, so records are rebuilt before they are parsed:

1. A line starts a record when the number of double quotes before it in its
   file is even, i.e. it does not begin inside a quoted field. The quote count
   before each line is a running sum per file, computed in fixed-size blocks
   of lines: one small aggregate gives each block's offset, and a window over
   each block gives the rest. No task ever holds a whole file.
2. Each line takes the start line of its record (the latest start at or
   before it, carried over block edges the same way), the lines of a record
   are joined by LF, and line 1 of each file, the header, is dropped.
3. The field count of a record is one more than its commas outside quoted
   fields; a well-formed record is parsed with Spark's CSV reader
   (``from_csv``): comma separated, ``"`` quoting with ``""`` for a quote, an
   empty unquoted field NULL and a quoted empty field the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import RAW_ARTICLES_COLUMNS, RAW_CUSTOMERS_COLUMNS, RAW_SALES_COLUMNS

# Lines per block of the running quote count.
BLOCK_LINES = 4096

# A record of more lines is taken for an unclosed quote, which would otherwise gather the rest of its file.
MAX_RECORD_LINES = 10_000

# Value the CSV reader turns into NULL. Only unquoted empty fields are NULL,
# so this is set to a string that landed text does not contain.
NO_NULL_MARKER = "\u0000"


@dataclass(frozen=True)
class LandedSource:
    """A family of landed files: its folder prefix, raw table and columns."""

    prefix: str
    table: str
    columns: tuple[str, ...]

    @property
    def expected_fields(self) -> int:
        return len(self.columns)


SALES_SOURCE = LandedSource("landing/sales/", "raw_sales", tuple(RAW_SALES_COLUMNS))
CUSTOMERS_SOURCE = LandedSource("landing/customers/", "raw_customers", tuple(RAW_CUSTOMERS_COLUMNS))
ARTICLES_SOURCE = LandedSource("landing/articles/", "raw_articles", tuple(RAW_ARTICLES_COLUMNS))
LANDED_SOURCES = (SALES_SOURCE, CUSTOMERS_SOURCE, ARTICLES_SOURCE)


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def landed_records(
    lines: DataFrame, block_lines: int = BLOCK_LINES, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """One row per CSV data record of every landed file.

    Columns: file_name, line_number (where the record starts), record (its
    lines joined by LF) and landed_at. Header records (line 1) are dropped. A
    blank line is a record with one empty field. Reading the result fails when a
    record has more than ``max_record_lines`` lines, before they are gathered;
    the error names the file and the line where the record starts.
    """
    block_window = Window.partitionBy("file_name").orderBy("block")
    earlier_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("file_name", "block").orderBy("line_number")

    counted = lines.select(
        "file_name", "line_number", "line", "landed_at",
        F.floor((F.col("line_number") - 1) / F.lit(block_lines)).alias("block"),
        (_quote_count(F.col("line")) % 2).alias("odd_quotes"),
    )
    block_offsets = (
        counted.groupBy("file_name", "block")
        .agg(F.sum("odd_quotes").alias("block_quotes"))
        .select(
            "file_name", "block",
            F.coalesce(F.sum("block_quotes").over(earlier_blocks), F.lit(0)).alias("quotes_before_block"),
        )
    )
    quotes_before = (
        F.col("quotes_before_block")
        + F.coalesce(
            F.sum("odd_quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
    )
    starts = (
        counted.join(block_offsets, ["file_name", "block"])
        .withColumn("is_start", quotes_before % 2 == 0)
        .withColumn(
            "start_in_block",
            F.max(F.when(F.col("is_start"), F.col("line_number"))).over(
                in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    carried_starts = (
        starts.groupBy("file_name", "block")
        .agg(F.max("start_in_block").alias("last_start"))
        .select(
            "file_name", "block",
            F.max("last_start").over(earlier_blocks).alias("start_before_block"),
        )
    )
    start = F.coalesce(F.col("start_in_block"), F.col("start_before_block"))
    unclosed = F.raise_error(F.concat(
        F.col("file_name"), F.lit(" line "), start.cast("string"), F.lit(f": a quote is still open {max_record_lines} lines later")
    ))
    assigned = starts.join(carried_starts, ["file_name", "block"]).withColumn(
        "record_line", F.when(F.col("line_number") - start >= max_record_lines, unclosed.cast("bigint")).otherwise(start)
    )
    records = assigned.groupBy("file_name", "record_line").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("line_number", "line"))), lambda x: x["line"]
            ),
            "\n",
        ).alias("record"),
        F.max("landed_at").alias("landed_at"),
    )
    return records.where("record_line > 1").select(
        "file_name", F.col("record_line").alias("line_number"), "record", "landed_at"
    )


def field_count(record: Column) -> Column:
    """Number of CSV fields: commas outside quoted fields, plus one."""
    unquoted = F.regexp_replace(record, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_fields(record: Column, columns: tuple[str, ...] | list[str]) -> Column:
    """A struct of the record's fields by position, as text, named ``columns``."""
    return F.from_csv(
        record,
        ", ".join(f"`{c}` STRING" for c in columns),
        {"sep": ",", "quote": '"', "escape": '"', "nullValue": NO_NULL_MARKER, "mode": "PERMISSIVE"},
    )


def source_records(records: DataFrame, source: LandedSource) -> DataFrame:
    """Records of one source's files, with their field count and the expected one."""
    return records.where(F.col("file_name").startswith(source.prefix)).withColumns({
        "fields": field_count(F.col("record")),
        "expected_fields": F.lit(source.expected_fields),
    })


def parsed_rows(records: DataFrame, source: LandedSource) -> DataFrame:
    """Well-formed records of a source parsed into its raw columns.

    Columns: file_name, line_number, the source's columns, and landed_at.
    """
    return (
        source_records(records, source)
        .where(F.col("fields") == F.col("expected_fields"))
        .select(
            "file_name", "line_number",
            parse_fields(F.col("record"), source.columns).alias("row"),
            "landed_at",
        )
        .select("file_name", "line_number", *[F.col("row")[c].alias(c) for c in source.columns],
                "landed_at")
    )


def counted_records(records: DataFrame, sources: Sequence[LandedSource] = LANDED_SOURCES) -> DataFrame:
    """All records with their field count and the one that their source expects; NULL for files of no source."""
    expected = F.coalesce(*(
        F.when(F.col("file_name").startswith(source.prefix), F.lit(source.expected_fields)) for source in sources
    ))
    return records.withColumns({"fields": field_count(F.col("record")), "expected_fields": expected})


def is_malformed() -> Column:
    """Whether a counted record has another number of fields than expected, or belongs to no source."""
    return ~F.col("fields").eqNullSafe(F.col("expected_fields"))


def malformed_records(records: DataFrame, sources: Sequence[LandedSource] | None = None) -> DataFrame:
    """Records that cannot be loaded: of the given sources, or of all files.

    Without ``sources``, records of files that belong to no source are included.
    """
    counted = counted_records(records, sources or LANDED_SOURCES)
    if sources:
        counted = counted.where(F.col("expected_fields").isNotNull())
    return counted.where(is_malformed()).select(
        "file_name", "line_number", "record", F.col("fields").cast("int").alias("fields"),
        F.col("expected_fields").cast("int").alias("expected_fields"),
    )
