"""Customer entity resolution: CRM ids that denote the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import normalize
from strata.operators.components import connected_components


def customer_entity_resolution(customers: DataFrame) -> DataFrame:
    """Group normalised customer ids into entities by transitive name-and-city matching.

    Two ids are linked when some rows of each share the normalised company
    name and city, both non-empty.  Output: one row per id with the smallest
    id of its entity and the entity's size.
    """
    def blank(c: str):
        return normalize(F.coalesce(F.col(c), F.lit("")))

    rows = customers.select(
        blank("customer_id").alias("node"), blank("nome_cliente").alias("_name"), blank("cidade").alias("_city")
    )
    nodes = rows.select("node").distinct()
    membership = rows.filter((F.col("_name") != "") & (F.col("_city") != "")).select(
        "node", F.struct("_name", "_city").alias("group")
    )
    comp = connected_components(nodes, membership)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("entity_id"), "entity_size"
    )


CUSTOMER_ENTITY_RESOLUTION_SQL = """
WITH RECURSIVE rows_ AS (
    SELECT upper(trim(coalesce(customer_id, ''), ' ')) AS node,
           upper(trim(coalesce(nome_cliente, ''), ' ')) AS name_, upper(trim(coalesce(cidade, ''), ' ')) AS city_
    FROM crm_customers
), edges AS (
    SELECT DISTINCT a.node AS a, b.node AS b FROM rows_ a JOIN rows_ b
    ON a.name_ = b.name_ AND a.city_ = b.city_ AND a.name_ <> '' AND a.city_ <> ''
), reach(node, reached) AS (
    SELECT DISTINCT node, node FROM rows_
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON r.reached = e.a
), comp AS (SELECT node, min(reached) AS entity_id FROM reach GROUP BY node)
SELECT node AS customer_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS entity_size FROM comp
"""
