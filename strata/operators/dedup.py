"""Deterministic deduplication by key.

``pick_one`` keeps one whole row per key as an *aggregate* (the smallest or
largest row in a stated column order) rather than a ``row_number`` window.
An aggregate is combined map-side before the shuffle, so a key that holds a
large share of the rows never lands whole in one task, and the survivor is
the same on every run, whatever the input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    latest: bool = False,
) -> DataFrame:
    """One row per distinct ``keys``; NULL keys form one group.

    The survivor is the row that is smallest (``latest=False``) or largest
    (``latest=True``) comparing ``order_by`` first, then every other column in
    its schema order, NULL ranking below any value.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) + [c for c in rest if c not in order_by]
    pick = (F.max if latest else F.min)(F.struct(*[F.col(c) for c in order])).alias("_pick")
    return df.groupBy(*keys).agg(pick).select(
        *[F.col(c) if c in keys else F.col("_pick").getField(c).alias(c) for c in df.columns]
    )


def nulls_last(*columns: str) -> list[F.Column]:
    """Fields of a struct whose least value ranks NULL after every other value, in the order of ``columns``."""
    return [f for c in columns for f in (F.isnull(c).alias(f"_no_{c}"), F.col(c))]


def row_count(df: DataFrame) -> DataFrame:
    """A one-row frame with the number of rows, for reconciliation."""
    return df.agg(F.count(F.lit(1)).alias("rows"))
