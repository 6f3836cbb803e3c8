"""How many different customers bought, and which products they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import ScratchTables

#: Binary logarithm of a sketch's registers; the standard error is 0.8%.
SKETCH_SIZE = 14


def monthly_buyers(fact: DataFrame) -> DataFrame:
    """A sketch of the customers of each month, channel and product.

    Sketches of several months, channels or products can be united, and a
    customer in more than one of them still counts once. So this is all that
    longer periods need, and a new month is added without reading older sales.
    """
    return fact.groupBy("sales_year", "sales_month", "sales_channel_name", "product_reference").agg(
        F.hll_sketch_agg("customer_reference", SKETCH_SIZE).alias("buyers")
    )


def buyers_by_period(monthly: DataFrame) -> DataFrame:
    """Estimated ``customers`` by year, and by month, channel and product or all of them (NULL).

    The totals over products are united first, and the wider groups from them,
    so the many sketches of single products are read for few groups only.
    """
    keys = ["sales_year", "sales_month", "sales_channel_name", "product_reference"]
    year, month, channel, product = keys
    by_product = monthly.groupingSets([keys, [year, month, product], [year, channel, product], [year, product]], *keys)
    totals = monthly.groupBy(year, month, channel).agg(F.hll_union_agg("buyers").alias("buyers"))
    overall = totals.groupingSets([keys[:3], [year, month], [year, channel], [year]], *keys[:3])
    customers = F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("customers")
    return by_product.agg(customers).select(*keys, "customers").unionByName(
        overall.agg(customers).select(*keys[:3], F.lit(None).cast("string").alias(product), "customers")
    )


def products_bought_together(fact: DataFrame, scratch: ScratchTables, min_purchases: int = 5) -> DataFrame:
    """Pairs of products in at least ``min_purchases`` common purchases, with their lift.

    A purchase is all that a customer bought on one day. ``lift`` says how much
    more often a pair is bought together than if the products were independent.
    A product in fewer purchases than that has no such pair, so it is left out
    before pairs are formed. Purchases get short numbers and are stored; Spark
    can then split one with very many products.
    """
    purchases = scratch.store(
        fact.groupBy("customer_reference", "sales_date").agg(F.collect_set("product_reference").alias("products"))
        .select(F.monotonically_increasing_id().alias("purchase"), "products")
    )
    items = purchases.select("purchase", F.explode("products").alias("product"))
    counts = scratch.store(items.groupBy("product").agg(F.count("*").alias("purchases")).where(F.col("purchases") >= min_purchases))
    shared = purchases.where(F.size("products") > 1).select("purchase", F.explode("products").alias("product"))
    frequent = scratch.store(shared.join(counts, "product", "left_semi"))
    side = lambda name: frequent.select("purchase", F.col("product").alias(f"product_{name}"))
    pairs = side("a").join(side("b"), "purchase").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("purchases_together")
    ).where(F.col("purchases_together") >= min_purchases)
    count = lambda name: counts.select(F.col("product").alias(f"product_{name}"), F.col("purchases").alias(f"purchases_{name}"))
    every = float(purchases.count())
    chance = F.col("purchases_a").cast("double") * F.col("purchases_b")
    return pairs.join(count("a"), "product_a").join(count("b"), "product_b").select(
        "product_a", "product_b", "purchases_together", "purchases_a", "purchases_b",
        (F.col("purchases_together") * F.lit(every) / chance).alias("lift"),
    )
