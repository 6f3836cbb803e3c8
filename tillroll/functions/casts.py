"""Strict casts from landed text to typed values.

The session runs in ANSI mode (Spark's default), so text that is not a number
or not a date raises an error and fails the job instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_DATE_PATTERN = "yyyy-MM-dd"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def to_whole_number(column: Column | str) -> Column:
    """Read numeric text as an integer, rounding half away from zero.

    ``'34.0'`` gives 34 and ``'25.5'`` gives 26. Going through a scale-0
    decimal accepts decimal text, which a direct integer cast rejects.
    """
    return _col(column).cast("decimal(38,0)").cast("int")


def to_flag(column: Column | str) -> Column:
    """Numeric text to a boolean: true when the whole number is above 0.

    ``'0.4'`` rounds to 0 and gives false; NULL stays NULL.
    """
    return _col(column).cast("decimal(38,0)") > F.lit(0)


def to_price(column: Column | str) -> Column:
    """Decimal text to ``decimal(11,2)``, rounding half away from zero."""
    return _col(column).cast("decimal(11,2)")


def to_sale_date(column: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; any other text fails the job."""
    return F.to_date(_col(column), SALE_DATE_PATTERN)
