"""Column functions: text cleaning, strict casts and exact decimal arithmetic.

Every function maps Columns to a Column built from Spark's own expressions, so
the work stays in the JVM and inside whole-stage code generation.
"""
from tillroll.functions.casts import to_flag, to_price, to_sale_date, to_whole_number
from tillroll.functions.text import packed, strip, unpacked

__all__ = [
    "packed", "strip", "to_flag", "to_price", "to_sale_date", "to_whole_number", "unpacked",
]
