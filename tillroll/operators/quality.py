"""Data-quality checks: each returns the rows that violate it; no rows means a pass.

Generic checks (not null, unique, accepted values, relationships, column
contracts, patterns, ranges) take a DataFrame and column names. Business
checks state a rule of the retail model. :func:`run_checks` evaluates a whole
suite with one Spark job and reports a failure count and status per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions import packed, unpacked
from tillroll.operators.business import recency_key

# Rows that are made at a time from one counted key.
REPEATED_ROWS = 10_000


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, every column kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` found in more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value of ``column`` outside ``values``, with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One ``from_field`` row per child row whose non-NULL key has no parent row.

    Orphans are not deduplicated: an orphan key sold five times gives five rows.
    They are counted per key, and each key is repeated at the end.
    """
    orphans, restored = _orphan_keys(child, column, parent, field)
    first = F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(REPEATED_ROWS))).alias("first")
    some = orphans.select("key", "rows", first)
    last = F.least(F.col("rows"), F.col("first") + REPEATED_ROWS)
    return some.select("key", F.explode(F.sequence(F.col("first") + 1, last))).select(restored.alias("from_field"))


def _orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> tuple[DataFrame, Column]:
    """Each non-NULL ``key`` without a parent row with its number of child ``rows``, and the column's value from ``key``.

    The child is reduced to one row per key and task before any shuffle, so a
    hot key costs one row. Text keys travel packed.
    """
    both_text = all(isinstance(df.schema[c].dataType, StringType) for df, c in ((child, column), (parent, field)))
    key, restored = (packed, unpacked("key")) if both_text else (F.col, F.col("key"))
    per_key = child.where(F.col(column).isNotNull()).groupBy(key(column).alias("key")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_key.join(parent.select(key(field).alias("key")), "key", "left_anti"), restored


def _count_relationship_orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    orphans, _ = _orphan_keys(child, column, parent, field)
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))


def check_columns_exist(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Contract columns absent from ``df``, by exact name. Reads no data rows."""
    spark = df.sparkSession
    present = set(df.columns)
    missing = [(c,) for c in columns if c not in present]
    return spark.createDataFrame(missing, "column_name string")


def check_column_count(df: DataFrame, expected: int) -> DataFrame:
    """One row (actual_columns, expected_columns) when the counts differ. Reads no data rows."""
    actual = len(df.columns)
    rows = [(actual, expected)] if actual != expected else []
    return df.sparkSession.createDataFrame(rows, "actual_columns int, expected_columns int")


def check_matches_regex(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Rows whose non-NULL ``column`` does not match ``regex`` (anchor it to match whole values)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(regex))


def check_values_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``[low, high]``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).between(low, high))


def check_sum_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """One row with the column's total when it lies outside ``[low, high]``."""
    total = df.agg(F.sum(column).alias("total"))
    return total.where(~F.col("total").between(low, high))


def check_top_ranking(report: DataFrame, top_n: int = 5) -> DataFrame:
    """Report rows ranked beyond ``top_n``."""
    return report.where(F.col("ranking") > F.lit(top_n))


def last_sold_in_fact(sales: DataFrame) -> DataFrame:
    """Per product of the fact, its article on the latest sale day (smallest id on ties)."""
    per_article = sales.groupBy("product_reference", F.col("article_reference").alias("article_id")).agg(
        F.max("sales_date").alias("last_sale_date"),
        F.max(F.col("sales_date").isNull()).alias("has_undated_sale"),
    )
    return per_article.groupBy("product_reference").agg(
        F.min_by("article_id", recency_key()).alias("article_id")
    )


def check_product_last_sold(products: DataFrame, stg_articles: DataFrame, sales: DataFrame) -> DataFrame:
    """Products whose name or description differs from those of their last sold article.

    The last sold article is taken from the fact. A comparison with NULL on
    either side never counts as a difference.
    """
    last = last_sold_in_fact(sales)
    catalogue = stg_articles.select(
        F.col("product_code").alias("product_reference"), "article_id",
        F.col("prod_name").alias("expected_name"),
        F.col("detail_desc").alias("expected_product_description"),
    )
    expected = last.join(catalogue, ["product_reference", "article_id"])
    joined = products.join(expected, "product_reference")
    differs = (F.col("product_name") != F.col("expected_name")) | (
        F.col("product_description") != F.col("expected_product_description")
    )
    return joined.where(F.coalesce(differs, F.lit(False))).select(
        "product_reference", "product_name", "product_description",
        "expected_name", "expected_product_description",
    )


def table_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in only one table, tagged ``a_minus_b`` or ``b_minus_a``.

    Rows compare on ``a``'s columns, matched by name; NULL equals NULL and
    repeat counts are ignored.
    """
    b_on_a = b.select(*a.columns)
    return a.subtract(b_on_a).withColumn("which_diff", F.lit("a_minus_b")).unionByName(
        b_on_a.subtract(a).withColumn("which_diff", F.lit("b_minus_a"))
    )


@dataclass(frozen=True)
class Check:
    """One check of a suite: its violations, and a one-row frame whose column ``counted_as`` counts them.

    Checks may share that frame; it is then computed once for all of them.
    """

    name: str
    table_name: str
    violations: DataFrame
    failures: DataFrame
    severity: str = "error"
    counted_as: str = "failures"


def row_check(name: str, table_name: str, violations: DataFrame, severity: str = "error") -> Check:
    """A check whose failure count is the number of violation rows."""
    return Check(name, table_name, violations,
                 violations.agg(F.count(F.lit(1)).alias("failures")), severity)


def not_null(table_name: str, df: DataFrame, column: str, severity: str = "error") -> Check:
    return row_check(f"not_null_{table_name}_{column}", table_name,
                     check_not_null(df, column), severity)


def not_null_all(
    table_name: str, df: DataFrame, columns: Sequence[str], warn: Sequence[str] = ()
) -> list[Check]:
    """Not-null checks of several columns of one table, counted by one scan.

    All counts come from a single aggregate of ``count_if`` per column; each
    check reads its own count from that one-row result.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return [
        Check(f"not_null_{table_name}_{c}", table_name, check_not_null(df, c),
              counts, "warn" if c in warn else "error", counted_as=c)
        for c in columns
    ]


def unique(table_name: str, df: DataFrame, column: str) -> Check:
    return row_check(f"unique_{table_name}_{column}", table_name, check_unique(df, column))


def accepted_values(table_name: str, df: DataFrame, column: str, values: Sequence) -> Check:
    return row_check(f"accepted_values_{table_name}_{column}", table_name,
                     check_accepted_values(df, column, values))


def relationships(table_name: str, child: DataFrame, column: str, parent: DataFrame, field: str) -> Check:
    return Check(
        f"relationships_{table_name}_{column}", table_name,
        check_relationships(child, column, parent, field),
        _count_relationship_orphans(child, column, parent, field),
    )


def column_exists(table_name: str, df: DataFrame, column: str) -> Check:
    return row_check(f"column_exists_{table_name}_{column}", table_name,
                     check_columns_exist(df, [column]))


SUMMARY_SCHEMA = "check_name string, table_name string, failures bigint, severity string, status string"


class ChecksFailed(RuntimeError):
    """A check of severity error found violations; ``summary`` holds every check's result."""

    def __init__(self, message: str, summary: DataFrame):
        super().__init__(message)
        self.summary = summary


def failure_counts(checks: Sequence[Check]) -> dict[str, int]:
    """Failure count of every check, computed by one Spark job over a union of counts."""
    sharing: dict[int, list[Check]] = {}
    for check in checks:
        sharing.setdefault(id(check.failures), []).append(check)
    frames = [
        group[0].failures.select(F.inline(F.array(*(
            F.struct(F.lit(c.name).alias("check_name"), F.col(c.counted_as).cast("bigint").alias("failures"))
            for c in group
        ))))
        for group in sharing.values()
    ]
    rows = reduce(DataFrame.unionByName, frames).collect()
    return {row["check_name"]: row["failures"] for row in rows}


def run_checks(
    spark: SparkSession, checks: Sequence[Check], raise_on_failure: bool = True
) -> DataFrame:
    """Run every check and report failures, severity and PASS, WARN or FAIL per check.

    Every check runs even when others fail. With ``raise_on_failure``, a
    :class:`ChecksFailed` carrying the summary is raised afterwards when any
    check has status FAIL.
    """
    counts = failure_counts(checks)
    rows = []
    for check in checks:
        failures = counts[check.name]
        status = "PASS" if failures == 0 else ("WARN" if check.severity == "warn" else "FAIL")
        rows.append((check.name, check.table_name, failures, check.severity, status))
    summary = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    failed = [r[0] for r in rows if r[4] == "FAIL"]
    if failed and raise_on_failure:
        raise ChecksFailed(f"{len(failed)} checks failed: {', '.join(failed)}", summary)
    return summary
