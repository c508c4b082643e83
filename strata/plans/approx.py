"""Approximate reports with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``: both are
mergeable aggregation buffers, so each partition builds a small sketch and
only sketches cross the shuffle, however hot a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import label_missing, normalize

# Relative standard deviation of the distinct-count sketches: 1%, so the 5%
# bound sits five standard deviations out.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Items (exact) and distinct buying customers (approximate) per order month."""
    return sales.filter(F.col("order_date").isNotNull()).groupBy(
        F.trunc("order_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
    )


def approx_distinct_products_per_seller(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Items (exact) and distinct products sold (approximate) per seller."""
    return sales.filter(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("product_id", rsd).alias("products"),
    )


def approx_lead_time_percentiles(logistics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile lead time per carrier, from a quantile sketch."""
    done = logistics.filter(F.col("dispatched_at").isNotNull() & F.col("delivered_at").isNotNull())
    lead = F.datediff(F.to_date("delivered_at"), F.to_date("dispatched_at"))
    q = F.percentile_approx(lead, [0.5, 0.9, 0.99], accuracy)
    return done.groupBy(label_missing("carrier_name").alias("carrier")).agg(
        F.count(F.lit(1)).alias("delivered"), q.alias("_q")
    ).select(
        "carrier",
        "delivered",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_hitter_products(items: DataFrame, share: float = 0.01, slack: float = 0.25) -> DataFrame:
    """Products holding more than ``share`` of the item rows, with their row counts.

    Counts are combined per partition before the shuffle (one partial count per
    product and partition), so the reported counts carry no error and a hot
    product is never gathered in one task.  Products are reported from
    ``share * (1 - slack)`` up, so everything above ``share`` is included and
    nothing below half of it.
    """
    keyed = items.select(normalize("product_code").alias("product_id")).filter(
        F.col("product_id").isNotNull()
    )
    counts = keyed.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows"))
    counts = counts.checkpoint()
    n = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.filter(F.col("est_rows") > F.lit(share * (1 - slack) * n))
