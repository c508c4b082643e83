"""Relational operators over whole DataFrames: deduplication, joins, sets."""

from strata.operators.dedup import nulls_last, pick_one, row_count
from strata.operators.joins import (
    drop_orphans,
    find_orphans,
    join_header_items,
    join_no_fanout,
    lookup_join,
    union_all,
)

__all__ = [
    "drop_orphans",
    "find_orphans",
    "join_header_items",
    "join_no_fanout",
    "lookup_join",
    "nulls_last",
    "pick_one",
    "row_count",
    "union_all",
]
