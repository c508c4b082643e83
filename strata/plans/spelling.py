"""Likely spellings of rare names, found through an index of deleted letters.

Two names within ``max_edits`` edits of each other have a text in common that each
turns into by deleting at most so many letters.  Names therefore meet on these
texts instead of being compared with each other, and only pairs that meet are measured.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import normalize


def _without_one(texts: Column) -> Column:
    """The texts and everything that deleting one letter of them gives."""
    shorter = F.transform(
        texts,
        lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))),
        ),
    )
    return F.array_distinct(F.concat(texts, F.flatten(shorter)))


def suggest_spellings(rows: DataFrame, name: str, owner: str, min_owners: int = 2, max_edits: int = 2) -> DataFrame:
    """``(name, suggestion, edits)`` for every name that fewer than ``min_owners`` owners use.

    Names and owners are trimmed and upper-cased; NULL and blank names are left out.  The
    suggestion is the nearest name in common use, at most ``max_edits`` letters
    inserted, deleted or replaced away; among equals the one with most owners, then the
    least by code point.  Without one both are NULL.
    """
    cleaned = rows.select(normalize(name).alias("name"), normalize(owner).alias("owner")).filter("name <> ''")
    names = cleaned.groupBy("name", "owner").agg(F.lit(1).alias("_")).groupBy("name").agg(F.count("owner").alias("owners"))
    deleted = reduce(lambda texts, _: _without_one(texts), range(max_edits), F.array("name"))
    common, rare = F.col("owners") >= min_owners, F.col("owners") < min_owners
    known = names.filter(common).select(F.col("name").alias("suggestion"), "owners", F.explode(deleted).alias("part"))
    unknown = names.filter(rare).select("name")
    met = unknown.select("name", F.explode(deleted).alias("part")).join(known, "part").select("name", "suggestion", "owners").distinct()
    edits = F.levenshtein("name", "suggestion").alias("edits")
    near = met.select("name", edits, (-F.col("owners")).alias("rarity"), "suggestion").filter(F.col("edits") <= max_edits)
    best = near.groupBy("name").agg(F.min(F.struct("edits", "rarity", "suggestion")).alias("best"))
    return unknown.join(best, "name", "left").select(F.col("name").alias(name), "best.suggestion", "best.edits")


# Reference SQL (DuckDB): city names against all cities in common use.
CITY_SPELLINGS_SQL = """
WITH n AS (
    SELECT upper(trim(cidade, ' ')) AS city, count(DISTINCT upper(trim(customer_id, ' '))) AS customers
    FROM crm_customers WHERE trim(cidade, ' ') <> '' GROUP BY 1
), d AS (
    SELECT u.city, k.city AS suggestion, k.customers,
           levenshtein(translate(u.city, 'ÁÂÃÀÉÊÍÓÔÕÚÜÇ', 'abcdefghijklm'), translate(k.city, 'ÁÂÃÀÉÊÍÓÔÕÚÜÇ', 'abcdefghijklm')) AS edits
    FROM n u JOIN n k ON u.customers < 2 AND k.customers >= 2
), b AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY edits, customers DESC, suggestion) AS rn FROM d WHERE edits <= 2
)
SELECT n.city, b.suggestion, CAST(b.edits AS INTEGER) AS edits FROM n LEFT JOIN b ON n.city = b.city AND rn = 1 WHERE n.customers < 2
"""
