"""Article versions over time, the sales they belong to, and how landings restate published months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import packed, unpacked


def article_history(catalogue: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per version of each article.

    ``catalogue`` holds the typed articles at the start, repeated rows
    counting once. ``deliveries`` has the same columns and ``landed_at``, with
    one row per article and arrival. An arrival that changes no column opens no
    version; a value that comes back after a change does. ``valid_from`` is
    NULL for the first catalogue rows, ``valid_to`` for current versions.
    """
    attributes = [c for c in catalogue.columns if c != "article_id"]
    first = catalogue.dropDuplicates(["article_id"]).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    in_time = Window.partitionBy("article_id").orderBy(F.col("landed_at").asc_nulls_first())
    content = F.struct(*attributes)
    versions = (
        first.unionByName(deliveries)
        .withColumn("changed", ~content.eqNullSafe(F.lag(content).over(in_time)))
        .where("changed")
    )
    return versions.select(
        "article_id",
        F.row_number().over(in_time).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
        *attributes,
    )


def with_article_version(sales: DataFrame, versions: DataFrame, channels: DataFrame) -> DataFrame:
    """Typed sales with the name, department and section their article had on the sale date.

    ``versions`` is an article history. The last version that started on the
    sale date or earlier counts, or else the article's first. The versions of an
    article travel as one row, so each sale meets its article once and is never
    repeated; customer ids travel packed. Sales of unknown articles or channels are dropped.
    """
    version = F.struct("version", "valid_from", "product_code", "prod_name", "department_name", "section_name")
    articles = versions.groupBy(F.col("article_id").alias("article_reference")).agg(F.array_sort(F.collect_list(version)).alias("versions"))
    started = lambda one: one["valid_from"].isNull() | (one["valid_from"].cast("date") <= F.col("t_dat"))
    valid = F.coalesce(F.try_element_at(F.filter("versions", started), F.lit(-1)), F.element_at("versions", 1))
    names = channels.select("sales_channel_id", "sales_channel_name")
    moved = sales.withColumn("customer_id", packed("customer_id"))
    dated = moved.join(articles, F.col("article_id") == F.col("article_reference")).join(names, "sales_channel_id").withColumn("valid", valid)
    return dated.select(
        F.col("t_dat").alias("sales_date"), unpacked("customer_id").alias("customer_reference"), "article_reference", "price", "sales_channel_name",
        "valid.version", F.col("valid.product_code").alias("product_reference"), F.col("valid.prod_name").alias("product_name"),
        "valid.department_name", "valid.section_name",
    )


def sales_restatements(published: DataFrame, landed: DataFrame, landings: DataFrame) -> DataFrame:
    """How each landing of sales files changed the monthly figures of each channel.

    ``published`` holds the facts known before any landing; ``landed`` those of
    every landing, with ``file_name`` and ``landed_at``. ``landings`` lists each
    file's landings, also those without a fact. A landing adds its own facts and
    takes back those of the file's landing before it, so sums per landing are
    enough and no moment is computed from all sales.
    """
    group = ["sales_year", "sales_month", "sales_channel_name"]
    sums = F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(21,2)").alias("volume"), F.count("*").alias("sales")
    in_file = Window.partitionBy("file_name").orderBy("landed_at")
    replaced = landings.select("file_name", "landed_at", F.lead("landed_at").over(in_file).alias("replaced_at"))
    per_file = landed.groupBy("file_name", "landed_at", *group).agg(*sums).join(replaced, ["file_name", "landed_at"])
    change = F.explode(F.array(
        F.struct(F.col("landed_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign"))
    ))
    signed = per_file.select(*group, "volume", "sales", change.alias("change")).where("change.at is not null")
    start = published.groupBy(*group).agg(*sums).select(F.lit(None).cast("timestamp_ntz").alias("landed_at"), *group, "volume", "sales")
    changes = signed.groupBy(F.col("change.at").alias("landed_at"), *group).agg(
        F.sum(F.col("volume") * F.col("change.sign")).cast("decimal(21,2)").alias("volume"), F.sum(F.col("sales") * F.col("change.sign")).alias("sales")
    )
    so_far = Window.partitionBy(*group).orderBy(F.col("landed_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    after = lambda name: F.sum(name).over(so_far)
    totals = start.unionByName(changes).select(
        "landed_at", *group,
        (after("volume") - F.col("volume")).cast("decimal(21,2)").alias("volume_before"), after("volume").cast("decimal(21,2)").alias("volume_after"),
        (after("sales") - F.col("sales")).alias("sales_before"), after("sales").alias("sales_after"),
    )
    return totals.where("landed_at is not null and (volume_before <> volume_after or sales_before <> sales_after)")
