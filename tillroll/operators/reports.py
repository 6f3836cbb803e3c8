"""Reports: monthly sales, product rankings, best sellers, age bands, low-share articles.

Parameters are keyword arguments with the defaults of the published reports.
All arithmetic on money is exact decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_percentage
from tillroll.operators.business import article_products
from tillroll.schemas import MONTHLY_KEYS
from tillroll.scratch import ScratchTables

PRODUCT_KEYS = MONTHLY_KEYS + ["product_reference"]

RANKING_METHODS = ("dense_rank", "rank", "row_number")


def _with_product_names(grouped: DataFrame, products: DataFrame) -> DataFrame:
    # Every product row joins: a product listed twice gives two identical rows.
    names = products.select("product_reference", "product_name", "product_description")
    return grouped.join(names, "product_reference").select(
        *PRODUCT_KEYS, "product_name", "product_description", "sales_volume", "sales_total"
    )


def monthly_sales_by_channel(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Volume (exact sum of price) and number of sales per month, channel and product.

    ``sales`` is the sales fact. Aggregating before the product join keeps the
    join at one row per group instead of one per sale.
    """
    grouped = sales.groupBy(*PRODUCT_KEYS).agg(
        F.sum("price").alias("sales_volume"), F.count(F.lit(1)).alias("sales_total")
    )
    return _with_product_names(grouped, products)


def sales_by_article_month(stg_sales: DataFrame) -> DataFrame:
    """Typed sales summed per year, month, channel id and article id.

    Columns: sales_year, sales_month, sales_channel_id, article_id, volume
    (exact sum of price), sales (row count), last_sale_date and
    has_undated_sale. The aggregate combines rows map-side before its shuffle,
    so a hot article costs one row per task. One such scan of the sales feeds
    both the monthly report and the choice of each product's last sold article.
    """
    return stg_sales.groupBy(
        F.year("t_dat").alias("sales_year"),
        F.month("t_dat").alias("sales_month"),
        "sales_channel_id",
        "article_id",
    ).agg(
        F.sum("price").alias("volume"),
        F.count(F.lit(1)).alias("sales"),
        F.max("t_dat").alias("last_sale_date"),
        F.max(F.col("t_dat").isNull()).alias("has_undated_sale"),
    )


def total_article_months(sums: DataFrame) -> DataFrame:
    """Sums of several batches, in the columns of :func:`sales_by_article_month`, added up to one row per key."""
    return sums.groupBy("sales_year", "sales_month", "sales_channel_id", "article_id").agg(
        F.sum("volume").cast("decimal(21,2)").alias("volume"),
        F.sum("sales").alias("sales"),
        F.max("last_sale_date").alias("last_sale_date"),
        F.max("has_undated_sale").alias("has_undated_sale"),
    )


def monthly_sales_from_article_sums(
    per_article: DataFrame, articles: DataFrame, channels: DataFrame, products: DataFrame
) -> DataFrame:
    """Monthly sales by channel and product from per-article sums.

    ``per_article`` has the columns of :func:`sales_by_article_month`, and may
    hold several rows per key (sums of several batches). Joining the sums to
    every matching article and channel row and summing again gives exactly the
    sums over the fact's rows.
    """
    article_map = article_products(articles)
    channel_names = channels.select("sales_channel_id", "sales_channel_name")
    joined = per_article.join(
        article_map, per_article["article_id"] == article_map["article_reference"]
    ).join(channel_names, "sales_channel_id")
    grouped = joined.groupBy(*PRODUCT_KEYS).agg(
        F.sum("volume").cast("decimal(21,2)").alias("sales_volume"),
        F.sum("sales").alias("sales_total"),
    )
    return _with_product_names(grouped, products)


def monthly_sales_from_stage(
    stg_sales: DataFrame, articles: DataFrame, channels: DataFrame, products: DataFrame
) -> DataFrame:
    """The rows of :func:`monthly_sales_by_channel`, computed from the typed sales.

    The sales are summed per month, channel id and article id before any
    join, so the dimension joins see one row per group instead of one per
    sale, and a hot article never crosses the network row by row.
    """
    return monthly_sales_from_article_sums(
        sales_by_article_month(stg_sales), articles, channels, products
    )


def _ranking(method: str) -> Column:
    by_volume = Window.partitionBy(*MONTHLY_KEYS).orderBy(F.col("sales_volume").desc_nulls_first())
    if method == "dense_rank":
        return F.dense_rank().over(by_volume)
    if method == "rank":
        return F.rank().over(by_volume)
    if method == "row_number":
        return F.row_number().over(by_volume.orderBy(
            F.col("sales_volume").desc_nulls_first(), F.col("product_reference").asc()
        ))
    raise ValueError(f"unknown ranking method {method!r}; use one of {RANKING_METHODS}")


def ranked_products(monthly: DataFrame, method: str = "dense_rank") -> DataFrame:
    """Rank products by descending volume within each year, month and channel.

    ``dense_rank`` (default): equal volumes share a rank and ranks stay
    consecutive (1, 1, 2). ``rank``: ranks leave gaps after ties (1, 1, 3).
    ``row_number``: ties are broken by product reference (1, 2, 3). A NULL
    volume sorts first.
    """
    return monthly.withColumn("ranking", _ranking(method).cast("int"))


def best_selling_by_channel(ranked: DataFrame, top_n: int = 5) -> DataFrame:
    """Rows ranked within the first ``top_n``, ties included, without the description.

    A rank filter straight over the ranking window lets Spark plan a per-group
    limit before the shuffle.
    """
    return ranked.where(F.col("ranking") <= F.lit(top_n)).drop("product_description")


def top_products(ranked: DataFrame, top_n: int = 5) -> DataFrame:
    """(year, month, product) keys ranked within ``top_n`` in at least one channel."""
    return (
        ranked.where(F.col("ranking") <= F.lit(top_n))
        .select("sales_year", "sales_month", "product_reference")
        .distinct()
    )


def age_band_label(band: Column, interval_size: int) -> Column:
    """``'[30-40)'`` for band 3 of width 10; ``'[-10-0)'`` for unknown ages."""
    return F.concat(
        F.lit("["),
        (band * F.lit(interval_size)).cast("string"),
        F.lit("-"),
        ((band + F.lit(1)) * F.lit(interval_size)).cast("string"),
        F.lit(")"),
    )


def age_segmentation(
    ranked: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    top_n: int = 5,
    interval_size: int = 10,
) -> DataFrame:
    """Each month's sales of its top products split into customer age bands.

    A sale is a top sale when its product ranks within ``top_n`` that month in
    any channel; it counts once, from every channel. A missing customer or
    NULL age is age -1, band ``[-10-0)``. A customer listed several times
    counts once per row in the band volumes. The share is of the month's
    total top-sale volume, NULL when that total is 0.

    The top products (a few per month and channel, more only on tied volumes)
    are stored first. Spark then knows that they are small and broadcasts them,
    so the fact is filtered where it is read. Top sales are summed per month and customer, and the customer rows are reduced to one row per customer and band with its row count. One
    aggregate per month and band then gives both the band volumes (weighted
    by the row counts) and the month totals (each customer's volume taken
    once, on its smallest band), so the fact is read once.
    """
    top_sales = sales.join(
        ScratchTables(sales.sparkSession).store(top_products(ranked, top_n)),
        ["sales_year", "sales_month", "product_reference"],
        "left_semi",
    )
    by_customer = top_sales.groupBy("sales_year", "sales_month", "customer_reference").agg(
        F.sum("price").alias("volume")
    )
    unknown_band = F.floor(F.lit(-1) / F.lit(interval_size)).cast("bigint")
    customer_bands = (
        customers.select(
            "customer_reference",
            F.floor(F.coalesce(F.col("age"), F.lit(-1)) / F.lit(interval_size)).cast("bigint").alias("band"),
        )
        .groupBy("customer_reference", "band")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn(
            "first_band",
            F.col("band") == F.min("band").over(Window.partitionBy("customer_reference")),
        )
    )
    joined = by_customer.join(customer_bands, "customer_reference", "left").select(
        "sales_year",
        "sales_month",
        "volume",
        F.coalesce(F.col("band"), unknown_band).alias("band"),
        F.coalesce(F.col("copies"), F.lit(1)).alias("copies"),
        F.coalesce(F.col("first_band"), F.lit(True)).alias("first_band"),
    )
    bands = joined.groupBy("sales_year", "sales_month", "band").agg(
        F.sum(F.col("volume") * F.col("copies")).cast("decimal(21,2)").alias("segment_sales_volume"),
        F.sum(F.when(F.col("first_band"), F.col("volume"))).alias("counted_volume"),
    )
    month_volume = F.sum("counted_volume").over(Window.partitionBy("sales_year", "sales_month"))
    return bands.select(
        "sales_year",
        "sales_month",
        age_band_label(F.col("band"), interval_size).alias("segment"),
        "segment_sales_volume",
        exact_percentage(F.col("segment_sales_volume"), month_volume, 11).alias("sales_percentage"),
    )


def _as_date(value: str | dt.date | None) -> Column:
    if value is None:
        return F.current_date()
    return F.lit(str(value)).cast("date")


def low_sales_articles(
    sales: DataFrame,
    articles: DataFrame,
    products: DataFrame,
    reference_date: str | dt.date | None = None,
    months_period: int = 3,
    min_sales_percentage: float = 10,
    section: str | None = None,
) -> DataFrame:
    """Articles whose share of their product's revenue in a trailing period is low.

    The period runs from ``months_period`` calendar months before
    ``reference_date`` (today when None) to ``reference_date``, both ends
    included. Each sale in the period joins every article row of its article
    and every product row of that article's product; with ``section`` only
    product rows of that section count. Attributes are the largest values over
    the joined rows. The share is rounded to two places first and then
    compared strictly with ``min_sales_percentage``.

    Sales are summed per article before the joins; the joined multiplicities
    are carried as row counts, which gives the same sums as joining every sale.
    """
    end = _as_date(reference_date)
    start = F.add_months(end, -months_period)
    # The month bounds restate the date bounds on the year and month columns,
    # so a fact stored in year and month folders is pruned by folder.
    month_index = F.col("sales_year") * F.lit(12) + F.col("sales_month")
    in_months = month_index.between(
        F.year(start) * F.lit(12) + F.month(start), F.year(end) * F.lit(12) + F.month(end)
    )
    in_period = (
        sales.where(in_months & F.col("sales_date").between(start, end))
        .groupBy("article_reference")
        .agg(F.sum("price").alias("volume"))
    )
    article_rows = articles.groupBy("article_reference", "product_reference").agg(
        F.count(F.lit(1)).alias("article_rows"),
        F.max("colour_group_name").alias("colour"),
        F.max("perceived_colour_value_name").alias("perceived_colour"),
    )
    product_rows = products
    if section:
        product_rows = product_rows.where(F.col("section_name") == F.lit(section))
    product_rows = product_rows.groupBy("product_reference").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.max("product_name").alias("product_name"),
        F.max("product_description").alias("product_description"),
        F.max("section_name").alias("section"),
    )
    joined = in_period.join(article_rows, "article_reference").join(product_rows, "product_reference")
    per_article = joined.groupBy("article_reference").agg(
        F.max("product_reference").alias("product_reference"),
        F.max("product_name").alias("product_name"),
        F.max("product_description").alias("product_description"),
        F.max("colour").alias("colour"),
        F.max("perceived_colour").alias("perceived_colour"),
        F.max("section").alias("section"),
        F.sum(F.col("volume") * F.col("article_rows") * F.col("product_rows"))
        .cast("decimal(21,2)")
        .alias("article_sales_volume"),
    )
    with_product = per_article.withColumn(
        "sales_volume_by_product",
        F.sum("article_sales_volume").over(Window.partitionBy("product_reference")),
    ).withColumn(
        "article_sales_percentage",
        exact_percentage(F.col("article_sales_volume"), F.col("sales_volume_by_product"), 5),
    )
    return with_product.where(
        F.col("article_sales_percentage") < F.lit(min_sales_percentage)
    ).select(
        "article_reference", "product_reference", "product_name", "product_description",
        "colour", "perceived_colour", "section", "article_sales_volume",
        "sales_volume_by_product", "article_sales_percentage",
    )


def sales_trend_by_channel(monthly: DataFrame) -> DataFrame:
    """Total volume and number of sales per year, month and channel."""
    return monthly.groupBy(*MONTHLY_KEYS).agg(
        F.sum("sales_volume").alias("sales_volume"), F.sum("sales_total").alias("sales_total")
    )
