"""Stage layer: clean and type one raw source each, with no business logic.

Every function takes the raw DataFrame and returns a lazy DataFrame with one
output row per kept input row. Repeated rows are kept: a sale has no key, so
identical rows are separate sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import strip, to_flag, to_price, to_sale_date, to_whole_number

# Customer id that the sales history uses when the buyer is not known.
UNKNOWN_CUSTOMER = "unknown"


def stg_articles(raw_articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Catalogue rows with text stripped and the six ``*_no`` codes as integers.

    ``detail_desc`` moves to fourth place. Colour and index codes and the two
    perceived colour ids stay text (``'09'``, ``'A'``). Columns named in ``keep``
    follow unchanged.
    """
    a = F.col
    return raw_articles.select(
        a("article_id"),
        a("product_code"),
        strip("prod_name").alias("prod_name"),
        strip("detail_desc").alias("detail_desc"),
        to_whole_number("product_type_no").alias("product_type_no"),
        strip("product_type_name").alias("product_type_name"),
        strip("product_group_name").alias("product_group_name"),
        to_whole_number("graphical_appearance_no").alias("graphical_appearance_no"),
        strip("graphical_appearance_name").alias("graphical_appearance_name"),
        a("colour_group_code"),
        strip("colour_group_name").alias("colour_group_name"),
        a("perceived_colour_value_id"),
        strip("perceived_colour_value_name").alias("perceived_colour_value_name"),
        a("perceived_colour_master_id"),
        strip("perceived_colour_master_name").alias("perceived_colour_master_name"),
        to_whole_number("department_no").alias("department_no"),
        strip("department_name").alias("department_name"),
        a("index_code"),
        strip("index_name").alias("index_name"),
        to_whole_number("index_group_no").alias("index_group_no"),
        strip("index_group_name").alias("index_group_name"),
        to_whole_number("section_no").alias("section_no"),
        strip("section_name").alias("section_name"),
        to_whole_number("garment_group_no").alias("garment_group_no"),
        strip("garment_group_name").alias("garment_group_name"),
        *keep,
    )


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with a boolean activity flag and an integer age; ``FN`` is dropped.

    Customer text is not stripped: status, news frequency and postal code keep
    their case and spacing.
    """
    return raw_customers.select(
        F.col("customer_id"),
        to_flag("Active").alias("active"),
        F.col("club_member_status"),
        F.col("fashion_news_frequency"),
        to_whole_number("age").alias("age"),
        F.col("postal_code"),
    )


def stg_sales_channels(raw_sales_channels: DataFrame) -> DataFrame:
    """Channel id as an integer and a stripped description."""
    return raw_sales_channels.select(
        to_whole_number("sales_channel_id").alias("sales_channel_id"),
        strip("description").alias("description"),
    )


def stg_sales(raw_sales: DataFrame, drop_unknown: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Typed sales: date, two-decimal price and integer channel.

    With ``drop_unknown`` (the default) sales by the placeholder customer
    ``unknown`` or by no customer are removed; the comparison is exact text.
    ``drop_unknown=False`` keeps every row, as the first version of the stage
    did. Columns named in ``keep`` pass through.
    """
    sales = raw_sales
    if drop_unknown:
        sales = sales.where(
            F.col("customer_id").isNotNull() & (F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER))
        )
    return sales.select(
        to_sale_date("t_dat").alias("t_dat"),
        F.col("customer_id"),
        F.col("article_id"),
        to_price("price").alias("price"),
        to_whole_number("sales_channel_id").alias("sales_channel_id"),
        *keep,
    )
