"""Market-basket analysis: product pairs bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.gold import GOLD_CTES


def product_pair_cooccurrence(
    sales: DataFrame, min_orders: int = 5, products_per_task: int = 64
) -> DataFrame:
    """Pairs of products in at least ``min_orders`` orders, with support and confidence.

    Each order counts as its set of distinct products among live items.  A
    pair can only reach ``min_orders`` if both products do, so baskets are
    first cut to frequent products (the a-priori bound).  Pairs are then formed
    within each order; an order with many distinct products is salted -- its
    left-hand products spread over ``ceil(k / products_per_task)`` salts and its
    right-hand products repeated once per salt -- so one huge basket is
    enumerated by many tasks instead of one.
    """
    baskets = (
        sales.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("is_cancelled") == 0))
        .select("order_id", "product_id")
        .distinct()
        .checkpoint()
    )
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = per_product.filter(F.col("_orders") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    salts = kept.groupBy("order_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(products_per_task)).cast("int").alias("_salts")
    )
    sized = kept.join(salts, "order_id")
    a = sized.select(
        "order_id",
        F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), F.col("_salts")).cast("int").alias("_salt"),
    )
    b = sized.select(
        "order_id",
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
    )
    pairs = (
        a.join(b, ["order_id", "_salt"])
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .filter(F.col("together") >= min_orders)
    )
    n_orders = baskets.select("order_id").distinct().count()
    pa = per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("_a"))
    pb = per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("_b"))
    return pairs.join(pa, "product_a").join(pb, "product_b").select(
        "product_a",
        "product_b",
        "together",
        (F.col("together") / F.lit(n_orders)).alias("support"),
        (F.col("together") / F.col("_a")).alias("confidence_a_b"),
        (F.col("together") / F.col("_b")).alias("confidence_b_a"),
    )


PRODUCT_PAIR_COOCCURRENCE_SQL = "WITH " + GOLD_CTES + """, bk AS (
    SELECT DISTINCT order_id, product_id FROM g_sales_master
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND is_cancelled = 0
), pc AS (SELECT product_id, count(*) AS c FROM bk GROUP BY product_id),
nn AS (SELECT count(DISTINCT order_id) AS n FROM bk),
pr AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM bk a JOIN bk b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT pr.product_a, pr.product_b, pr.together, CAST(pr.together AS DOUBLE) / (SELECT n FROM nn) AS support,
       CAST(pr.together AS DOUBLE) / pa.c AS confidence_a_b, CAST(pr.together AS DOUBLE) / pb.c AS confidence_b_a
FROM pr JOIN pc pa ON pa.product_id = pr.product_a JOIN pc pb ON pb.product_id = pr.product_b
"""
