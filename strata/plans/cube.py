"""The sales cube: every combination of calendar, product, region and channel level in one table.

Orders are the only measure that does not add up over groups, as one order may hold
several products.  So the groups of an order are brought together once, and each is
marked with the combinations of levels at which an earlier group of the order already
counts it.  Equal groups with equal marks then add up over all orders, and only these
totals are spread over the combinations.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.gold import GOLD_CTES

#: Hierarchies of the cube; level 0 is the total, and each further level adds a column.
HIERARCHIES = {
    "time_level": ("year", "quarter"),
    "product_level": ("category", "subcategory"),
    "region_level": ("region_name", "state"),
    "channel_level": ("channel_name",),
}
FINEST = tuple(c for columns in HIERARCHIES.values() for c in columns)


#: Groups of one order that are compared pair by pair; larger orders are counted by a shuffle of their own.
COMPARED_GROUPS = 64


def sales_cube(analytics: DataFrame, compared_groups: int = COMPARED_GROUPS) -> DataFrame:
    """One row per combination of levels and group present in the analytics view.

    A column beyond the level of its hierarchy is NULL; a missing value is a group of
    its own.  ``orders`` counts distinct order ids, sums skip NULLs.
    """
    levels = list(product(*[range(len(columns) + 1) for columns in HIERARCHIES.values()]))
    every = (1 << len(levels)) - 1
    shown = {
        column: [combination[h] > depth for combination in levels]
        for h, columns in enumerate(HIERARCHIES.values())
        for depth, column in enumerate(columns)
    }
    at = lambda values: F.array(*[F.lit(v) for v in values])[F.col("_levels")]
    measures = ("items", "gross_value", "net_revenue")

    def shared(a: F.Column, b: F.Column) -> F.Column:
        """The combinations of levels, a bit each, at which two groups are one."""
        bits = F.lit(every)
        for column, is_shown in shown.items():
            differing = every & ~sum(1 << i for i, x in enumerate(is_shown) if x)
            bits = bits.bitwiseAND(F.when(a[column].eqNullSafe(b[column]), F.lit(every)).otherwise(F.lit(differing)))
        return bits

    def counted_before(group: F.Column, i: F.Column) -> F.Column:
        return F.aggregate(F.slice("_groups", F.lit(1), i), F.lit(0).cast("long"), lambda bits, g: bits.bitwiseOR(shared(group, g)))

    by_order = (
        analytics.groupBy("order_id", *FINEST)
        .agg(F.count(F.lit(1)).alias("items"), F.sum("total_item_value").alias("gross_value"), F.sum("net_revenue").alias("net_revenue"))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct(*FINEST, *measures)).alias("_groups"))
    )
    large = F.col("order_id").isNotNull() & (F.size("_groups") > compared_groups)
    marked = F.when(F.col("order_id").isNull() | large, F.transform("_groups", lambda g: F.struct(g.alias("g"), F.lit(every).alias("before"))))
    marked = marked.otherwise(F.transform("_groups", lambda g, i: F.struct(g.alias("g"), counted_before(g, i).alias("before"))))
    groups = by_order.select(F.when(large, F.col("order_id")).alias("_large"), F.explode(marked).alias("_m"))
    # a large order adds its values by the rows at -1, and itself by one row per combination and group
    spread = F.when(F.col("_large").isNotNull(), F.sequence(F.lit(-1), F.lit(len(levels) - 1))).otherwise(F.array(F.lit(-1)))
    groups = groups.select("_large", "_m.g.*", "_m.before", F.explode(spread).alias("_levels"))
    values = F.col("_levels") < 0
    groups = groups.select(
        F.when(~values, F.col("_large")).alias("_large"),
        *[F.when(values | F.try_element_at(F.array(*map(F.lit, shown[c])), F.greatest("_levels", F.lit(0)) + 1), F.col(c)).alias(c) for c in FINEST],
        F.when(values, F.col("before")).otherwise(F.lit(every) - F.expr("shiftleft(1L, greatest(_levels, 0))")).alias("before"),
        F.when(values, F.col("items")).otherwise(0).alias("items"),
        *[F.when(values, F.col(m)).alias(m) for m in measures[1:]],
    )
    alike = groups.groupBy("_large", *FINEST, "before").agg(F.count(F.lit(1)).alias("orders"), *[F.sum(m).alias(m) for m in measures])
    alike = alike.withColumn("orders", F.when(F.col("_large").isNotNull(), 1).otherwise(F.col("orders")))
    alike = alike.groupBy(*FINEST, "before").agg(*[F.sum(m).alias(m) for m in ("orders", *measures)])
    alike = alike.withColumn("_levels", F.explode(F.sequence(F.lit(0), F.lit(len(levels) - 1))))
    new = F.expr("shiftright(before, _levels) & 1") == 0
    alike = alike.withColumns({"orders": F.when(new, F.col("orders")).otherwise(0), **{c: F.when(at(shown[c]), F.col(c)) for c in FINEST}})
    totals = alike.groupBy("_levels", *FINEST).agg(*[F.sum(m).alias(m) for m in ("orders", *measures)]).filter("items > 0")
    return totals.select(
        *[at([combination[h] for combination in levels]).alias(name) for h, name in enumerate(HIERARCHIES)],
        *FINEST,
        "items",
        "orders",
        *[F.col(m).cast("decimal(28,2)").alias(m) for m in measures[1:]],
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every combination of levels over the analytics view.
# ---------------------------------------------------------------------------
SALES_CUBE_SQL = "WITH " + GOLD_CTES + """, spread AS (
    SELECT CAST(t AS INTEGER) AS time_level, CAST(p AS INTEGER) AS product_level,
           CAST(r AS INTEGER) AS region_level, CAST(c AS INTEGER) AS channel_level,
           CASE WHEN t >= 1 THEN year END AS year, CASE WHEN t >= 2 THEN quarter END AS quarter,
           CASE WHEN p >= 1 THEN category END AS category, CASE WHEN p >= 2 THEN subcategory END AS subcategory,
           CASE WHEN r >= 1 THEN region_name END AS region_name, CASE WHEN r >= 2 THEN state END AS state,
           CASE WHEN c >= 1 THEN channel_name END AS channel_name, order_id, total_item_value, net_revenue
    FROM g_analytics, range(3) x(t), range(3) y(p), range(3) z(r), range(2) w(c)
)
SELECT * EXCLUDE (order_id, total_item_value, net_revenue), count(*) AS items, count(DISTINCT order_id) AS orders,
       CAST(sum(total_item_value) AS DECIMAL(28,2)) AS gross_value, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM spread GROUP BY ALL
"""
