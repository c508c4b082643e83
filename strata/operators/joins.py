"""Join patterns of the sales model.

All are equi-joins without strategy hints: Spark (with adaptive execution)
chooses broadcast or sort-merge from measured sizes and splits skewed
partitions, so no side is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.operators.dedup import pick_one


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def join_header_items(
    items: DataFrame,
    headers: DataFrame,
    key: str | Sequence[str] = "order_id",
    prefer: Sequence[str] = ("file_time", "source_file"),
    unique: bool = False,
) -> DataFrame:
    """Attach one header per key to each item; items without a header survive.

    Headers are cut to one row per key first (the latest by ``prefer``), unless they
    are ``unique`` already, so the join cannot multiply item rows.  The key is compared as given: callers
    that want normalised matching normalise both sides first.
    """
    one = headers
    if not unique:
        one = pick_one(headers, _keys(key), order_by=[c for c in prefer if c in headers.columns], latest=True)
    return items.join(one, on=_keys(key), how="left")


def join_no_fanout(
    fact: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``other`` cut to one row per key (the first by ``order_by``), keeping the fact's grain."""
    return fact.join(pick_one(other, _keys(key), order_by=order_by), on=_keys(key), how="left")


def lookup_join(df: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on differently named keys; the dimension is not deduplicated."""
    return df.join(dim, df[left_key] == dim[right_key], "left")


def find_orphans(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key matches no dimension key; a NULL key is an orphan."""
    dim_key = dim_key or key
    d = dim.select(dim[dim_key].alias("_dim_key"))
    return fact.join(d, fact[key] == d["_dim_key"], "left_anti")


def drop_orphans(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key matches some dimension key, each kept exactly once."""
    dim_key = dim_key or key
    d = dim.select(dim[dim_key].alias("_dim_key"))
    return fact.join(d, fact[key] == d["_dim_key"], "left_semi")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
