"""Business layer: conformed dimensions and the denormalized sales fact.

The fact is the only large input. Every model that needs one value per
article or product from it reduces the fact to one row per article first, with
map-side partial aggregation, so a best-selling article that holds a large
share of all sales never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import packed, to_whole_number, unpacked
from tillroll.operators.stage import UNKNOWN_CUSTOMER
from tillroll.scratch import BROADCAST_ROWS

PRODUCT_ATTRIBUTES = [
    ("product_name", "prod_name"),
    ("product_description", "detail_desc"),
    ("product_type_name", "product_type_name"),
    ("product_type_no", "product_type_no"),
    ("product_group_name", "product_group_name"),
    ("department_no", "department_no"),
    ("department_name", "department_name"),
    ("section_no", "section_no"),
    ("section_name", "section_name"),
    ("garment_group_no", "garment_group_no"),
    ("garment_group_name", "garment_group_name"),
]


def bss_articles(stg_articles: DataFrame) -> DataFrame:
    """Article dimension: the two references and the six colour attributes."""
    return stg_articles.select(
        F.col("article_id").alias("article_reference"),
        F.col("product_code").alias("product_reference"),
        "colour_group_code",
        "colour_group_name",
        "perceived_colour_value_id",
        "perceived_colour_value_name",
        "perceived_colour_master_id",
        "perceived_colour_master_name",
    )


def bss_customers(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension; an unknown activity flag counts as inactive."""
    return stg_customers.select(
        F.col("customer_id").alias("customer_reference"),
        F.coalesce(F.col("active"), F.lit(False)).alias("active"),
        "club_member_status",
        "fashion_news_frequency",
        "age",
        "postal_code",
    )


def bss_sales_channels(stg_sales_channels: DataFrame) -> DataFrame:
    """Channel dimension: id and name."""
    return stg_sales_channels.select(
        "sales_channel_id", F.col("description").alias("sales_channel_name")
    )


def article_products(articles: DataFrame) -> DataFrame:
    """The article-to-product key map of the article dimension, one row per article row.

    Repeated catalogue rows stay, so that joins through the map keep the
    multiplicity a join with the full dimension has.
    """
    return articles.select("article_reference", "product_reference")


def bss_sales(stg_sales: DataFrame, articles: DataFrame, channels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Denormalized fact: every typed sale with year, month, product and channel name.

    Sales whose article or channel is not in its dimension are dropped (inner
    joins, exact text on the article id). An article listed twice gives two
    rows per sale. Customers are not joined. The articles are counted first:
    up to a million are broadcast, as only their two keys are needed, so the
    sales stay where they are. More articles are joined with a shuffle, in which
    customer ids travel packed and adaptive execution splits a skewed article.
    Columns of the sales named in ``keep`` pass through.
    """
    article_map, customer = article_products(articles), F.col("customer_id")
    if article_map.count() <= BROADCAST_ROWS:
        article_map = F.broadcast(article_map)
    else:
        stg_sales, customer = stg_sales.withColumn("customer_id", packed("customer_id")), unpacked("customer_id")
    channel_names = channels.select("sales_channel_id", "sales_channel_name")
    joined = (
        stg_sales.join(article_map, stg_sales["article_id"] == article_map["article_reference"])
        .join(channel_names, "sales_channel_id")
    )
    return joined.select(
        F.year("t_dat").alias("sales_year"),
        F.month("t_dat").alias("sales_month"),
        F.col("t_dat").alias("sales_date"),
        customer.alias("customer_reference"),
        F.col("article_reference"),
        F.col("product_reference"),
        F.col("price"),
        F.col("sales_channel_id"),
        F.col("sales_channel_name"),
        *keep,
    )


def sales_fact_rejects(raw_sales: DataFrame, article_ids: DataFrame, channel_ids: DataFrame) -> DataFrame:
    """Raw sales that reach no row of the fact, unchanged, with the first ``reason`` that applies.

    ``customer``: none, or the placeholder. ``article``: not in the catalogue
    by exact text. ``channel``: none, or not in the channel list.
    ``article_ids`` (``known_article``) and ``channel_ids`` (``known_channel``)
    hold each id once, so a sale is listed once.
    """
    no_customer = F.col("customer_id").isNull() | (F.col("customer_id") == F.lit(UNKNOWN_CUSTOMER))
    matched = raw_sales.join(article_ids, F.col("article_id") == F.col("known_article"), "left").join(
        channel_ids, to_whole_number("sales_channel_id") == F.col("known_channel"), "left"
    )
    reason = (
        F.when(no_customer, F.lit("customer"))
        .when(F.col("known_article").isNull(), F.lit("article"))
        .when(F.col("known_channel").isNull(), F.lit("channel"))
    )
    return matched.select(*raw_sales.columns, reason.alias("reason")).where("reason is not null")


def last_sale_by_article(stg_sales: DataFrame) -> DataFrame:
    """One row per sold article id: its latest sale day and whether a sale is undated.

    A NULL sale day sorts after every date, so an undated sale makes its
    article the latest sold one.
    """
    return stg_sales.groupBy("article_id").agg(
        F.max("t_dat").alias("last_sale_date"),
        F.max(F.col("t_dat").isNull()).alias("has_undated_sale"),
    )


def last_sales_of_article_months(per_article_month: DataFrame) -> DataFrame:
    """Per-article last sale dates from per-article, per-month sums of the sales."""
    return per_article_month.groupBy("article_id").agg(
        F.max("last_sale_date").alias("last_sale_date"),
        F.max("has_undated_sale").alias("has_undated_sale"),
    )


def recency_key() -> F.Column:
    # Smallest key wins: an undated sale first, then the latest day, then the
    # smallest article id in text order.
    return F.struct(
        (~F.col("has_undated_sale")).alias("dated"),
        F.when(~F.col("has_undated_sale"), -F.unix_date("last_sale_date")).alias("days_back"),
        F.col("article_id"),
    )


def last_sold_from_article_dates(stg_articles: DataFrame, last_sales: DataFrame) -> DataFrame:
    """Per product with a sale, its most recently sold article, from per-article dates.

    ``last_sales`` has the columns of :func:`last_sale_by_article` and may hold
    several rows per article (dates of several batches).
    """
    catalogue_pairs = stg_articles.select("product_code", "article_id").distinct()
    sold = catalogue_pairs.join(last_sales, "article_id")
    return sold.groupBy("product_code").agg(
        F.min_by("article_id", recency_key()).alias("article_id")
    )


def last_sold_article(stg_articles: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """Per product with a sale, the article sold most recently.

    Ties on the latest day go to the smallest article id (text order). The fact
    is reduced to one row per article before it meets the catalogue, and the
    choice per product is a hash aggregate rather than a sort of its sales.
    """
    return last_sold_from_article_dates(stg_articles, last_sale_by_article(stg_sales))


def products_without_sales(stg_articles: DataFrame, last_sold: DataFrame) -> DataFrame:
    """Per catalogue product with no sold article, its largest article id (text order)."""
    largest = stg_articles.groupBy("product_code").agg(F.max("article_id").alias("article_id"))
    return largest.join(last_sold.select("product_code"), "product_code", "left_anti")


def products_from_article_dates(stg_articles: DataFrame, last_sales: DataFrame) -> DataFrame:
    """The product dimension from per-article last sale dates (see :func:`bss_products`).

    One aggregate per product over its catalogue articles chooses both
    candidates at once: the most recently sold article (by
    :func:`recency_key`, over the articles with a sale) and the largest article
    id; the sold one wins when there is one. ``last_sales`` is read once, and
    repeated catalogue rows change neither minimum nor maximum.
    """
    pairs = stg_articles.select("product_code", "article_id")
    dated = pairs.join(last_sales, "article_id", "left")
    sold = F.col("has_undated_sale").isNotNull()
    chosen = dated.groupBy("product_code").agg(
        F.coalesce(
            F.min_by("article_id", F.when(sold, recency_key())),
            F.max("article_id"),
        ).alias("article_id")
    )
    rows = stg_articles.join(chosen, ["product_code", "article_id"], "left_semi")
    return rows.select(
        F.col("product_code").alias("product_reference"),
        *[F.col(source).alias(name) for name, source in PRODUCT_ATTRIBUTES],
    )


def bss_products(stg_articles: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """Product dimension: one row per product from its representative catalogue row.

    The representative is the last sold article, else the largest article id.
    A product whose chosen catalogue row is listed twice appears twice.
    """
    return products_from_article_dates(stg_articles, last_sale_by_article(stg_sales))
