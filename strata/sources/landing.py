"""Delimited landing files that arrive as text lines.

The seller registry comes as CSV files whose delimiter differs per file and
the legacy regions table as a pipe-separated file.  Both are parsed from a
``(source_file, line_no, line)`` frame with JVM-side string functions, so the
work is spread over executors line by line; only the first line of each file
decides its delimiter and names its columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SELLER_FILES = ("landing/vendedores_export.csv", "landing/vendedores_novos.csv")
SELLER_COLUMNS = ("seller_id", "seller_name", "canal_id", "regional_code", "hire_date", "status")
REGIONS_FILE = "landing/cadastro_regionais.txt"
REGION_COLUMNS = ("regional_code", "regional_name", "state", "manager_name", "active_flag")


def _count_char(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def detect_delimiters(lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    """``(source_file, delimiter)`` for every file ending in ``suffix``.

    ``;`` when the first line holds strictly more ``;`` than ``,``; otherwise
    ``,`` (ties, an empty or a missing first line included).  Quotes are not
    considered.
    """
    files = lines.filter(F.col("source_file").endswith(suffix))
    first = files.groupBy("source_file").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_first")
    )
    first_line = F.coalesce(F.col("_first"), F.lit(""))
    semi = _count_char(first_line, ";") > _count_char(first_line, ",")
    return first.select(
        "source_file", F.when(semi, F.lit(";")).otherwise(F.lit(",")).alias("delimiter")
    )


def _split_pattern(delimiter: str, quoted: bool) -> str:
    d = re.escape(delimiter)
    # Outside double quotes: an even number of quotes follows the delimiter.
    return d + '(?=(?:[^"]*"[^"]*")*[^"]*$)' if quoted else d


def _unquote(field: Column) -> Column:
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike('^".*"$') & (F.length(field) >= 2), inner).otherwise(field)


def _split(line: Column, delimiter: Column, delimiters: Sequence[str], quoted: bool) -> Column:
    expr = None
    for d in delimiters:
        parts = F.split(line, _split_pattern(d, quoted), -1)
        expr = F.when(delimiter == d, parts) if expr is None else expr.when(delimiter == d, parts)
    fields = expr
    return F.transform(fields, _unquote) if quoted else fields


def split_delimited_lines(
    lines: DataFrame,
    files: Sequence[str],
    columns: Sequence[str],
    delimiter: str | None = None,
    quoted: bool = True,
) -> DataFrame:
    """Parse headered delimited files given as text lines into text columns.

    ``delimiter=None`` detects it per file.  Line 1 names the columns, each
    later non-empty line is one row; a quoted field may hold the delimiter and
    loses its quotes; an empty field is NULL.  Values keep case and spaces.
    Output: ``columns`` plus ``source_file`` and ``line_no``.
    """
    sel = lines.filter(F.col("source_file").isin(*files))
    if delimiter is None:
        delims = detect_delimiters(sel, suffix="")
        choices = (";", ",")
    else:
        delims = sel.select("source_file").distinct().withColumn("delimiter", F.lit(delimiter))
        choices = (delimiter,)
    header = sel.filter(F.col("line_no") == 1).select(
        "source_file", F.col("line").alias("_header")
    )
    meta = header.join(delims, "source_file").select(
        "source_file",
        "delimiter",
        _split(F.col("_header"), F.col("delimiter"), choices, quoted).alias("_names"),
    )
    body = sel.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    rows = body.join(meta, "source_file").withColumn(
        "_fields", _split(F.col("line"), F.col("delimiter"), choices, quoted)
    )
    out = []
    for name in columns:
        idx = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        value = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx))
        out.append(F.nullif(value, F.lit("")).alias(name))
    return rows.select(*out, "source_file", F.col("line_no").cast("int").alias("line_no"))


def read_seller_lines(lines: DataFrame, files: Sequence[str] = SELLER_FILES) -> DataFrame:
    """Seller registry rows from every seller CSV file, each with its own delimiter."""
    return split_delimited_lines(lines, files, SELLER_COLUMNS)


def read_regions_lines(lines: DataFrame, file: str = REGIONS_FILE) -> DataFrame:
    """Rows of the legacy pipe-separated regions file, with their line numbers."""
    rows = split_delimited_lines(lines, [file], REGION_COLUMNS, delimiter="|", quoted=False)
    return rows.drop("source_file")


# Reference SQL (DuckDB) over ``landing_lines``.
DETECT_DELIMITERS_SQL = """
SELECT source_file,
       CASE WHEN length(l0) - length(replace(l0, ';', '')) > length(l0) - length(replace(l0, ',', ''))
            THEN ';' ELSE ',' END AS delimiter
FROM (SELECT source_file, coalesce(max(CASE WHEN line_no = 1 THEN line END), '') AS l0
      FROM landing_lines WHERE source_file LIKE '%.csv' GROUP BY source_file)
"""
