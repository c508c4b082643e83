"""Landing exports stored as Parquet, one folder entry per source."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The landing sources of the sales pipeline, by table name.
EXPORT_TABLES = (
    "order_headers",
    "order_items",
    "deliveries",
    "tickets",
    "product_dump",
    "crm_customers",
    "sales_channels",
    "landing_lines",
)


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landing export; filters and projections reach the Parquet reader."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Exports:
    """Lazy handles on every landing export under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_export(self.spark, self.root, name)

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @cached_property
    def tickets(self) -> DataFrame:
        return self.table("tickets")

    @cached_property
    def product_dump(self) -> DataFrame:
        return self.table("product_dump")

    @cached_property
    def crm_customers(self) -> DataFrame:
        return self.table("crm_customers")

    @cached_property
    def sales_channels(self) -> DataFrame:
        return self.table("sales_channels")

    @cached_property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")
