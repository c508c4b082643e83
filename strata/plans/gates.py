"""Data contracts between the layers: rules held as data, checked before the next layer is written.

A :class:`Rule` names a stored table, what a sound row looks like and whether its
failure blocks.  All rules of a gate are counted in one Spark job.  When a
blocking rule fails, the refresh stops there: every later layer, the published view
included, keeps what it held before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans.gold import GOLD_CTES
from strata.plans.refresh import LayeredRefresh

RESULTS_TABLE = "dq_contract_gates"
RESULTS_SCHEMA = "gate string, rule string, checked_rows long, failed_rows long, blocking boolean, passed boolean"

#: From the lake and the rows of the rule's table to one row ``(checked_rows, failed_rows)``.
Check = Callable[[Lake, DataFrame], DataFrame]


@dataclass(frozen=True)
class Rule:
    gate: str
    name: str
    table: str
    check: Check
    blocking: bool = False


def _totals(counted: DataFrame, failed: Column) -> DataFrame:
    """Totals of rows counted per key, with the failed keys' rows apart."""
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
    return counted.agg(total(F.col("rows")).alias("checked_rows"), total(F.when(failed, F.col("rows"))).alias("failed_rows"))


def _per_key(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))


def filled(column: str) -> Check:
    """Rows where the column is NULL or blank fail."""
    return lambda lake, df: _totals(_per_key(df, F.coalesce(F.trim(column) == "", F.lit(True))), F.col("key"))


def unique(key: str) -> Check:
    """Every row of a repeated key, a SQL expression, fails; NULL keys are not repeats."""
    return lambda lake, df: _totals(_per_key(df, F.expr(key)), F.col("key").isNotNull() & (F.col("rows") > 1))


def known(column: str, table: str, key: str) -> Check:
    """Rows whose value is NULL or no key of another table fail."""

    def check(lake: Lake, df: DataFrame) -> DataFrame:
        keys = lake.table(*table.split(".")).select(F.col(key).alias("key")).distinct().withColumn("found", F.lit(True))
        return _totals(_per_key(df, F.col(column)).join(keys, "key", "left"), F.col("found").isNull())

    return check


def same_rows(table: str) -> Check:
    """The difference in row count to another table fails."""

    def check(lake: Lake, df: DataFrame) -> DataFrame:
        sides = df.select(F.lit(1).alias("own")).unionByName(lake.table(*table.split(".")).select(F.lit(0).alias("own")))
        own, other = F.count_if(F.col("own") == 1), F.count_if(F.col("own") == 0)
        return sides.agg(own.alias("checked_rows"), F.abs(own - other).alias("failed_rows"))

    return check


SALES_CONTRACT = (
    Rule("raw_to_refined", "item_order_id", "raw.order_items", filled("order_id")),
    Rule("raw_to_refined", "delivery_unique", "raw.deliveries", unique("upper(trim(delivery_id))")),
    Rule("refined_to_gold", "product_unique", "refined.dim_products", unique("product_code")),
    Rule("refined_to_gold", "seller_unique", "refined.dim_sellers", unique("seller_id")),
    Rule("refined_to_gold", "sales_rows", "refined.fact_sales", same_rows("raw.order_items"), blocking=True),
    Rule("gold_to_view", "product_known", "gold.fct_sales_master", known("product_id", "gold.dim_products_gold", "product_id")),
    Rule("gold_to_view", "sales_rows", "gold.fct_sales_master", same_rows("raw.order_items"), blocking=True),
)


def check_rules(lake: Lake, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with the rows it checked and those that failed."""

    def result(rule: Rule) -> DataFrame:
        counts = rule.check(lake, lake.table(*rule.table.split(".")))
        return counts.select(
            F.lit(rule.gate).alias("gate"), F.lit(rule.name).alias("rule"), "checked_rows", "failed_rows",
            F.lit(rule.blocking).alias("blocking"), (F.col("failed_rows") == 0).alias("passed"),
        )

    return reduce(DataFrame.unionByName, [result(r) for r in rules])


class GatedRefresh(LayeredRefresh):
    """A full refresh that promotes a layer only through its gate."""

    def __init__(self, *args, contract: Sequence[Rule] | None = None, **options):
        super().__init__(*args, **options)
        self.contract = SALES_CONTRACT if contract is None else contract
        self.results: list[tuple] = []

    def passes(self, gate: str) -> bool:
        """Check one gate, add its results to the quality table and tell whether the next layer may be written."""
        rules = [r for r in self.contract if r.gate == gate]
        found = [tuple(r) for r in check_rules(self.lake, rules).collect()] if rules else []
        self.results += found
        self.lake.replace(self.spark.createDataFrame(self.results, RESULTS_SCHEMA).coalesce(1), "gold", RESULTS_TABLE)
        return all(passed for *_, blocking, passed in found if blocking)

    def run(self) -> DataFrame:
        """Refresh layer by layer until a blocking rule fails; return the results of all rules checked."""
        self.counts, self.results = [], []
        self.ingest_raw()
        if self.passes("raw_to_refined"):
            self.refresh_refined()
            if self.passes("refined_to_gold"):
                self.refresh_gold()
                self.refresh_quality()
                if self.passes("gold_to_view"):
                    self.publish_view()
        return self.lake.table("gold", RESULTS_TABLE)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the results of every rule of the sales contract.
# ---------------------------------------------------------------------------
CONTRACT_GATES_SQL = "WITH " + GOLD_CTES + """, results AS (
    SELECT 'raw_to_refined' AS gate, 'item_order_id' AS rule, count(*) AS checked_rows,
           count(*) FILTER (WHERE coalesce(trim(order_id, ' '), '') = '') AS failed_rows, FALSE AS blocking FROM order_items
    UNION ALL SELECT 'raw_to_refined', 'delivery_unique', count(*), count(*) FILTER (WHERE k IS NOT NULL AND n > 1), FALSE
    FROM (SELECT upper(trim(delivery_id, ' ')) AS k, count(*) OVER (PARTITION BY upper(trim(delivery_id, ' '))) AS n FROM deliveries)
    UNION ALL SELECT 'refined_to_gold', 'product_unique', count(*), count(*) FILTER (WHERE k IS NOT NULL AND n > 1), FALSE
    FROM (SELECT product_code AS k, count(*) OVER (PARTITION BY product_code) AS n FROM r_dim_products)
    UNION ALL SELECT 'refined_to_gold', 'seller_unique', count(*), count(*) FILTER (WHERE k IS NOT NULL AND n > 1), FALSE
    FROM (SELECT seller_id AS k, count(*) OVER (PARTITION BY seller_id) AS n FROM r_dim_sellers)
    UNION ALL SELECT 'refined_to_gold', 'sales_rows', count(*), abs(count(*) - (SELECT count(*) FROM order_items)), TRUE FROM r_fact_sales
    UNION ALL SELECT 'gold_to_view', 'product_known', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM g_dim_products p WHERE p.product_id = f.product_id)), FALSE
    FROM g_sales_master f
    UNION ALL SELECT 'gold_to_view', 'sales_rows', count(*), abs(count(*) - (SELECT count(*) FROM order_items)), TRUE FROM g_sales_master
)
SELECT *, failed_rows = 0 AS passed FROM results
"""
