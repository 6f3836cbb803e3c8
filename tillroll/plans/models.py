"""The model graph as plain function calls, from raw tables to lazy DataFrames.

Nothing here triggers a Spark action: each attribute is a lazy DataFrame, and
Catalyst plans a whole chain of models as one query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tillroll.operators import business, reports, stage
from tillroll.session import stored_once
from tillroll.sources.raw import RawTables


@dataclass(frozen=True)
class ReportSettings:
    """Report parameters; the defaults are the ones the published reports use."""

    top_sales_ranking: int = 5
    age_segmentation_ranking: int = 5
    age_interval_size: int = 10
    low_sales_reference_date: str | None = "2020-03-01"
    low_sales_months_period: int = 3
    low_sales_min_percentage: float = 10
    low_sales_section: str | None = None
    ranking_method: str = "dense_rank"


@dataclass(frozen=True)
class StageModels:
    articles: DataFrame
    customers: DataFrame
    sales_channels: DataFrame
    sales: DataFrame

    @classmethod
    def from_raw(cls, raw: RawTables, drop_unknown: bool = True) -> "StageModels":
        return cls(
            articles=stage.stg_articles(raw.articles),
            customers=stage.stg_customers(raw.customers),
            sales_channels=stage.stg_sales_channels(raw.sales_channels),
            sales=stage.stg_sales(raw.sales, drop_unknown=drop_unknown),
        )


class BusinessModels:
    """Lazy models of every business table, built on first use from the stage models.

    Nothing is planned, and no dimension size is checked, until a model is
    asked for. The monthly report sums the typed sales once per article and
    month, stores that aggregate, and reads the stored copy twice: for the
    sums and for each article's last sale day, which picks the product rows.
    """

    def __init__(self, stage: StageModels):
        self.stage = stage

    @classmethod
    def from_stage(cls, stg: StageModels) -> "BusinessModels":
        return cls(stg)

    @cached_property
    def articles(self) -> DataFrame:
        return business.bss_articles(self.stage.articles)

    @cached_property
    def customers(self) -> DataFrame:
        return business.bss_customers(self.stage.customers)

    @cached_property
    def sales_channels(self) -> DataFrame:
        return business.bss_sales_channels(self.stage.sales_channels)

    @cached_property
    def article_month_sums(self) -> DataFrame:
        return reports.sales_by_article_month(self.stage.sales)

    @cached_property
    def stored_article_month_sums(self) -> DataFrame:
        return stored_once(self.article_month_sums)

    @cached_property
    def products(self) -> DataFrame:
        return business.bss_products(self.stage.articles, self.stage.sales)

    @cached_property
    def sales(self) -> DataFrame:
        return business.bss_sales(self.stage.sales, self.articles, self.sales_channels)

    @classmethod
    def from_raw(cls, raw: RawTables, drop_unknown: bool = True) -> "BusinessModels":
        return cls.from_stage(StageModels.from_raw(raw, drop_unknown=drop_unknown))

    def monthly_sales(self) -> DataFrame:
        """Monthly sales by channel, aggregated from the typed sales before any join."""
        sums = self.stored_article_month_sums
        products = business.products_from_article_dates(
            self.stage.articles, business.last_sales_of_article_months(sums)
        )
        return reports.monthly_sales_from_article_sums(
            sums, self.articles, self.sales_channels, products
        )

    def ranked_products(self, method: str = "dense_rank") -> DataFrame:
        return reports.ranked_products(self.monthly_sales(), method)
