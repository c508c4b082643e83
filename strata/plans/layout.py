"""Clustered storage: rows near in several filter columns at once share files.

Sorting by one column helps filters on that column alone.  Here every clustered
column is cut into ranges of about equally many rows, the bits of the range numbers
are interleaved into one place on a space-filling curve (Z-order), and files take
consecutive stretches of it.  Each file then spans a small range of every column, and
Parquet's minima and maxima let a filter on any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that sales reports filter by.
SALES_FILTERS = ("order_date", "seller_id", "product_id")
RANGE_BITS = 6
#: Rows from which the ranges are estimated; only the speed of later reads depends on them.
SAMPLE_ROWS = 20_000
ROWS_PER_FILE = 1_000_000
#: So many files at least, so that three columns are each cut into four ranges.
LEAST_FILES = 64


def range_bounds(df: DataFrame, columns: Sequence[str], rows: int) -> dict[str, list]:
    """Values that cut each column into ``2 ** RANGE_BITS`` ranges of about equally many rows.

    A frequent value is listed once for every range it fills.
    """
    drawn = df.select(*columns).sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=7).limit(2 * SAMPLE_ROWS).collect()
    bounds = {}
    for c in columns:
        values = sorted(r[c] for r in drawn if r[c] is not None)
        bounds[c] = [values[len(values) * i >> RANGE_BITS] for i in range(1, 1 << RANGE_BITS)] if values else []
    return bounds


def _matching(cuts: list, holds: Callable[[Column], Column]) -> Column:
    """How many of ``cuts`` the row's condition holds for."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: holds(cut))) if cuts else F.lit(0)


def curve_place(bounds: dict[str, list]) -> Column:
    """Place of a row on the curve through the ranges of all columns; NULL lies in the first range."""
    bits = []
    for k, (column, cuts) in enumerate(bounds.items()):
        number = _matching(cuts, F.col(column).__ge__).cast("long")
        bits += [F.shiftleft(F.shiftright(number, i).bitwiseAND(F.lit(1)), i * len(bounds) + k) for i in range(RANGE_BITS)]
    return reduce(lambda a, b: a + b, bits)


def clustered(df: DataFrame, columns: Sequence[str], rows: int, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The same rows, dealt to one write task per file along the curve.

    A hash of the row splits places that hold more than one file of rows.
    """
    files = max(LEAST_FILES, -(-rows // rows_per_file))
    placed = df.withColumns({"_place": curve_place(range_bounds(df, columns, rows)), "_tie": F.xxhash64(*df.columns)})
    return placed.repartitionByRange(files, "_place", "_tie").sortWithinPartitions("_place", *columns).drop("_place", "_tie")


def files_per_filter(stored: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """How many files a filter on one value of each column has to read, on average over the rows.

    ``(column_name, files, files_read, share_read)``, judged by each file's least and
    greatest value at values that are spread evenly over the rows.
    """
    spans = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("most", F.max))]
    )
    counts = []
    for c, cuts in range_bounds(stored, columns, rows).items():
        least, most = F.col(f"least_{c}"), F.col(f"most_{c}")
        read = _matching(cuts, lambda value, a=least, b=most: value.between(a, b))
        counts.append(F.struct(F.lit(c).alias("column_name"), (read / F.lit(max(len(cuts), 1))).alias("read")))
    each = spans.select(F.explode(F.array(*counts)).alias("c")).select("c.*")
    totals = each.groupBy("column_name").agg(F.count(F.lit(1)).alias("files"), F.sum("read").alias("files_read"))
    return totals.withColumn("share_read", F.col("files_read") / F.col("files"))
