"""The sales model as one lazily built graph of DataFrames.

``SalesModel`` wires the refined and gold builders to a set of landing
exports without writing anything: each property is a logical plan that
Spark optimises end to end when a report asks for it.  Jobs that must store
layers write these same frames through :class:`strata.lake.Lake`.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.lake import Lake
from strata.plans import gold, refined
from strata.sources import Exports, read_regions_lines, read_seller_lines


class SalesModel:
    def __init__(
        self,
        exports: Exports,
        calendar_start: dt.date = gold.CALENDAR_START,
        calendar_end: dt.date = gold.CALENDAR_END,
    ):
        self.exports = exports
        self.spark: SparkSession = exports.spark
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, **kw) -> "SalesModel":
        return cls(Exports(spark, source_dir), **kw)

    # raw inputs parsed from landing text files
    @cached_property
    def seller_rows(self) -> DataFrame:
        return read_seller_lines(self.exports.landing_lines)

    @cached_property
    def region_rows(self) -> DataFrame:
        return read_regions_lines(self.exports.landing_lines)

    # refined layer
    @cached_property
    def dim_products(self) -> DataFrame:
        return refined.dim_products(self.exports.product_dump)

    @cached_property
    def dim_clients(self) -> DataFrame:
        return refined.dim_clients(self.exports.crm_customers)

    @cached_property
    def dim_regions(self) -> DataFrame:
        return refined.dim_regions(self.region_rows)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return refined.dim_sellers(self.seller_rows, self.exports.sales_channels)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return refined.fact_sales(self.exports.order_items, self.exports.order_headers)

    @cached_property
    def fact_logistics(self) -> DataFrame:
        return refined.fact_logistics(self.exports.deliveries)

    @cached_property
    def fact_occurrences(self) -> DataFrame:
        return refined.fact_occurrences(self.exports.tickets)

    # gold layer
    @cached_property
    def dim_locations_gold(self) -> DataFrame:
        return gold.dim_locations(self.dim_sellers, self.dim_regions)

    @cached_property
    def dim_products_gold(self) -> DataFrame:
        return gold.dim_products(self.dim_products)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return gold.dim_calendar(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_sellers_gold(self) -> DataFrame:
        return gold.dim_sellers(self.dim_sellers)

    @cached_property
    def fct_sales_master(self) -> DataFrame:
        return gold.fct_sales_master(self.fact_sales, self.fact_logistics)

    @cached_property
    def fct_customer_experience(self) -> DataFrame:
        return gold.fct_customer_experience(self.fact_occurrences)

    @cached_property
    def analytics(self) -> DataFrame:
        return gold.analytics_view(
            self.spark,
            self.fct_sales_master,
            self.dim_calendar,
            self.dim_products_gold,
            self.dim_sellers_gold,
            self.dim_locations_gold,
        )


class StoredModel:
    """The same attributes as :class:`SalesModel`, read from a refreshed lake.

    Reports then scan stored, clustered gold tables instead of rebuilding
    them from the landing exports.
    """

    REFINED = (
        "dim_products",
        "dim_clients",
        "dim_regions",
        "dim_sellers",
        "fact_sales",
        "fact_logistics",
        "fact_occurrences",
    )
    GOLD = {
        "dim_locations_gold": "dim_locations_gold",
        "dim_products_gold": "dim_products_gold",
        "dim_calendar": "dim_calendar",
        "dim_sellers_gold": "dim_sellers",
        "fct_sales_master": "fct_sales_master",
        "fct_customer_experience": "fct_customer_experience",
        "analytics": "vw_analytics_master",
    }

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.REFINED:
            return self.lake.table("refined", name)
        if name in self.GOLD:
            return self.lake.table("gold", self.GOLD[name])
        raise AttributeError(name)
