"""Column lists of the raw sources and the published shapes of the models.

Raw sources are landed as text: every column is a string, in the order the
CSV files deliver them. Typing happens in the stage layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw source columns, in CSV order.
RAW_SALES_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]

RAW_CUSTOMERS_COLUMNS = [
    "customer_id", "FN", "Active", "club_member_status", "fashion_news_frequency", "age",
    "postal_code",
]

RAW_SALES_CHANNELS_COLUMNS = ["sales_channel_id", "description"]

RAW_ARTICLES_COLUMNS = [
    "article_id", "product_code", "prod_name", "product_type_no", "product_type_name",
    "product_group_name", "graphical_appearance_no", "graphical_appearance_name",
    "colour_group_code", "colour_group_name", "perceived_colour_value_id",
    "perceived_colour_value_name", "perceived_colour_master_id", "perceived_colour_master_name",
    "department_no", "department_name", "index_code", "index_name", "index_group_no",
    "index_group_name", "section_no", "section_name", "garment_group_no", "garment_group_name",
    "detail_desc",
]

RAW_COLUMNS = {
    "raw_sales": RAW_SALES_COLUMNS,
    "raw_customers": RAW_CUSTOMERS_COLUMNS,
    "raw_sales_channels": RAW_SALES_CHANNELS_COLUMNS,
    "raw_articles": RAW_ARTICLES_COLUMNS,
}


def text_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns, as raw sources are landed."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Published column list of the sales fact; checked by the contract tests.
SALES_FACT_COLUMNS = [
    "sales_year", "sales_month", "sales_date", "customer_reference", "article_reference",
    "product_reference", "price", "sales_channel_id", "sales_channel_name",
]

# Names of the column that holds a customer's id of 64 hexadecimal characters.
CUSTOMER_ID_COLUMNS = ["customer_id", "customer_reference"]

MONTHLY_KEYS = ["sales_year", "sales_month", "sales_channel_name"]
