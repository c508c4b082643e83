"""Skew-safe ranking helpers.

``top_k_with_ties`` keeps, per group, the rows whose rank (1 + rows of the
group with a strictly greater value) is at most ``k``.  It ranks first within
(group, hash bucket) and then over the few survivors per group: a row's rank
inside a bucket is never above its rank in the group, so the result is exact
while no task ever sorts a whole hot group.

``count_below`` gives, for every row, how many rows hold a strictly smaller
value, as a distributed prefix sum: distinct values are cut into ranges at
approximate quantiles, prefix-summed within each range, and offset by the
totals of the earlier ranges.  ``order_statistics`` reads exact order
statistics, such as quantiles, from the same sums.

``next_within_key`` finds each row's next larger value within its key (the
end of a validity interval) per (key, value slice), borrowing across slice
boundaries from one aggregated row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame, group_cols: Sequence[str], value_col: str, k: int, buckets: int = 32, rank_col: str = "rank"
) -> DataFrame:
    """Rows with rank at most ``k`` (ties kept) within each group, ranked by ``value_col`` descending."""
    group_cols = list(group_cols)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(value_col).desc())
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.rank().over(local))
        .filter(F.col("_local_rank") <= k)
        .drop("_bucket", "_local_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return survivors.withColumn(rank_col, F.rank().over(final)).filter(F.col(rank_col) <= k)


def _values_with_counts_below(df: DataFrame, value_col: str, out_col: str, ranges: int, descending: bool) -> DataFrame:
    """Each distinct value with the number of rows before it."""
    v = F.col(value_col)
    key = (-v.cast("double")) if descending else v.cast("double")
    hist = (
        df.filter(v.isNotNull())
        .groupBy(value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_key", key)
    )
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(hist.approxQuantile("_key", probs, 0.001))) if ranges > 1 else []
    rng = F.lit(0)
    for b in bounds:
        rng = rng + F.when(F.col("_key") > F.lit(b), 1).otherwise(0)
    ranged = hist.withColumn("_range", rng)
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    within = ranged.withColumn(
        "_within",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    # offsets has one row per range: its size is fixed by ``ranges``.
    return within.join(F.broadcast(offsets), "_range").select(
        value_col, (F.col("_offset") + F.col("_within")).cast("bigint").alias(out_col)
    )


def count_below(
    df: DataFrame, value_col: str, out_col: str, ranges: int = 64, descending: bool = False
) -> DataFrame:
    """Add ``out_col``: the number of rows with a strictly smaller value.

    ``descending=True`` counts rows with a strictly larger value instead.
    NULL values get NULL.
    """
    below = _values_with_counts_below(df, value_col, out_col, ranges, descending)
    return df.join(below, on=value_col, how="left")


def order_statistics(
    df: DataFrame, value_col: str, ranks: Sequence[int], ranges: int = 64, descending: bool = False
) -> list:
    """The exact values at ``ranks`` (from 1) when rows are sorted by ``value_col``, NULLs left out.

    A rank beyond the last row gives the last value; without rows all are None.
    """
    below = _values_with_counts_below(df, value_col, "_below", ranges, descending)
    last = F.min if descending else F.max
    found = below.agg(*[last(F.when(F.col("_below") < k, F.col(value_col))).alias(f"_{i}") for i, k in enumerate(ranks)])
    return list(found.first())


def next_within_key(
    df: DataFrame, key: str, order_col: str, out_col: str, ranges: int = 64
) -> DataFrame:
    """Add ``out_col``: the next larger ``order_col`` value of the same key (NULL for the last).

    Rows are cut into ``ranges`` slices of ``order_col`` at global quantiles.
    The next value is looked up inside (key, slice) and, for a slice's last
    row, taken from the smallest value of the key's next non-empty slice, so
    a key holding a large share of the rows is spread over many tasks.
    ``order_col`` must be unique within a key.
    """
    col = F.col(order_col)
    if dict(df.dtypes)[order_col] in ("timestamp", "date"):
        col = F.unix_micros(col.cast("timestamp"))
    keyed = df.withColumn("_ord", col.cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(keyed.approxQuantile("_ord", probs, 0.001))) if ranges > 1 else []
    rng = F.lit(0)
    for b in bounds:
        rng = rng + F.when(F.col("_ord") > F.lit(b), 1).otherwise(0)
    sliced = keyed.withColumn("_slice", rng).drop("_ord")
    inside = Window.partitionBy(key, "_slice").orderBy(order_col)
    with_local = sliced.withColumn("_next_local", F.lead(order_col).over(inside))
    firsts = sliced.groupBy(key, "_slice").agg(F.min(order_col).alias("_first"))
    following = firsts.withColumn(
        "_next_slice_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_slice"))
    ).select(key, "_slice", "_next_slice_first")
    joined = with_local.join(following, [key, "_slice"], "left")
    return joined.withColumn(out_col, F.coalesce("_next_local", "_next_slice_first")).drop(
        "_slice", "_next_local", "_next_slice_first"
    )
