"""Readers of CSV files landed in storage: raw sources and seeds.

Raw sources are read by position into declared text columns, never with an
inferred schema (identifiers keep their leading zeros). A seed is a small CSV
read by its header names, with optional type overrides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import text_schema

# CSV dialect of the landed sources: one header line, comma separated, double
# quotes with a doubled quote inside, and no trimming of field text.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


def read_raw(
    spark: SparkSession,
    location: str,
    pattern: str,
    columns: Sequence[str],
    *,
    multiline: bool = False,
    strict: bool = True,
    **options: str,
) -> DataFrame:
    """Read every file ``location/pattern*`` (plain or gzip) into text columns by position.

    With ``strict`` the read fails on the first malformed row. ``multiline``
    allows quoted line breaks; such files cannot be split, so set it only for
    sources with free text. A prefix pattern loads a set of shards as one table.
    """
    reader = spark.read.schema(text_schema(list(columns))).options(**CSV_OPTIONS)
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    reader = reader.option("multiLine", "true" if multiline else "false").options(**options)
    return reader.csv(f"{location.rstrip('/')}/{pattern}*")


def load_seed(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a small CSV by its header names as text, casting the named columns."""
    seed = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    types = dict(column_types or {})
    return seed.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in seed.columns]
    )


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as CSV in the landed dialect, keeping leading and trailing spaces."""
    writer = df.write.options(**{**CSV_OPTIONS, "quoteAll": "false", "emptyValue": '""'})
    if compression:
        writer = writer.option("compression", compression)
    writer.mode("errorifexists").csv(path)
