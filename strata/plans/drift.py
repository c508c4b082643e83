"""Where the columns of landing files appeared, vanished or changed their type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import parse_date_multi
from strata.functions.parse import ORDER_DATE_LAYOUTS

# Type marks, united over all values of a file: only the marks that are set decide, so files may be read in any pieces.
INT, DECIMAL, DATE, TEXT = 1, 2, 4, 8


def _mark(value: Column) -> Column:
    """The type mark of one value; NULL for a missing or blank one."""
    text = F.trim(value)
    return (
        F.when(text == "", None)
        .when(text.rlike("^-?[0-9]+$"), INT)
        .when(text.rlike("^-?[0-9]+[.][0-9]+$"), DECIMAL)
        .when(parse_date_multi(text, ORDER_DATE_LAYOUTS).isNotNull(), DATE)
        .when(text.isNotNull(), TEXT)
    )


def column_types_by_file(table_name: str, rows: DataFrame) -> DataFrame:
    """``(table_name, column_name, source_file, file_time, type)`` of every text column of every file.

    One pass over the rows; ``file_time`` is the file's earliest.
    """
    columns = [c for c, t in rows.dtypes if t == "string" and c != "source_file"]
    marks = [F.bit_or(_mark(F.col(c))).alias(c) for c in columns]
    files = rows.groupBy("source_file").agg(F.min("file_time").alias("file_time"), *marks)
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("mark")) for c in columns])).alias("c")
    mark = F.col("c.mark")
    type_ = (
        F.when(mark.isNull(), "absent")
        .when(mark == INT, "int")
        .when(mark.isin(DECIMAL, INT | DECIMAL), "decimal")
        .when(mark == DATE, "date")
        .otherwise("text")
    )
    return files.select("source_file", "file_time", each).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "source_file", "file_time", type_.alias("type")
    )


def schema_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, column and file whose type differs from that in the file before; nothing comes before the first."""
    types = reduce(DataFrame.unionByName, [column_types_by_file(name, rows) for name, rows in tables.items()])
    earlier = Window.partitionBy("table_name", "column_name").orderBy("file_time", "source_file")  # one row per file
    before = F.coalesce(F.lag("type").over(earlier), F.lit("absent"))
    return types.withColumn("old_type", before).filter("old_type <> type").select(
        "table_name", "column_name", "source_file", "file_time", "old_type", F.col("type").alias("new_type")
    )


def _file_types_sql(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, source_file, file_time, trim({c}, ' ') AS v FROM {table}" for c in columns
    )


# Reference SQL (DuckDB) over the order exports.
ORDER_SCHEMA_DRIFT_SQL = (
    "WITH v AS ("
    + _file_types_sql("order_headers", ("order_id", "order_date", "customer_code", "seller_id"))
    + " UNION ALL "
    + _file_types_sql("order_items", ("order_id", "product_code", "quantity", "unit_price", "total_item", "item_status"))
    + """), t AS (
    SELECT table_name, column_name, source_file, timezone('UTC', file_time) AS file_time,
           CASE WHEN v IS NULL OR v = '' THEN NULL
                WHEN regexp_full_match(v, '-?[0-9]+') THEN 'int' WHEN regexp_full_match(v, '-?[0-9]+[.][0-9]+') THEN 'decimal'
                WHEN regexp_full_match(v, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(v, '%Y/%m/%d') IS NOT NULL
                  OR regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL
                  OR regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(v, '%d/%m/%Y') IS NOT NULL THEN 'date'
                ELSE 'text' END AS type
    FROM v
), f AS (
    SELECT table_name, column_name, source_file, min(file_time) AS file_time,
           CASE WHEN count(type) = 0 THEN 'absent' WHEN count(DISTINCT type) = 1 THEN min(type)
                WHEN bool_and(type IN ('int', 'decimal')) THEN 'decimal' ELSE 'text' END AS new_type
    FROM t GROUP BY ALL
), l AS (
    SELECT *, coalesce(lag(new_type) OVER (PARTITION BY table_name, column_name ORDER BY file_time, source_file), 'absent') AS old_type FROM f
)
SELECT * FROM l WHERE old_type <> new_type
"""
)
