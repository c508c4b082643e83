"""Audits of the raw exports and the refined tables.

Profiles, integrity matrices, duplicate and late-arrival reports, a
quarantine of unreadable values and volume alerts.  All are aggregations
that combine map-side; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import (
    normalize,
    parse_comma_decimal,
    parse_date_multi,
    parse_decimal,
    parse_int,
    parse_timestamp_multi,
    state_to_name,
)
from strata.functions.kpi import CANCELLED
from strata.operators import drop_orphans, union_all
from strata.plans import refined
from strata.plans.gold import GOLD_CTES

SUM_MONEY = "decimal(28,2)"


def drop_orphan_sales(sales: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales items whose seller and product both exist in their dimensions.

    Semi joins keep each item exactly once however many dimension rows match.
    """
    return drop_orphans(drop_orphans(sales, sellers, "seller_id"), products, "product_id")


def reconcile_items_by_file(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Per item export file: raw rows, rows with a header, with a total, cancelled, net value."""
    s = refined.fact_sales(items, headers, carry=("source_file", "has_header"))
    live = F.col("status_item") != F.lit(CANCELLED)
    return s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("has_header").alias("with_header"),
        F.count("total_item_value").alias("with_total"),
        F.count(F.when(~live, 1)).alias("cancelled"),
        F.coalesce(F.sum(F.when(live, F.col("total_item_value"))), F.lit(0)).cast(SUM_MONEY).alias("net_revenue"),
    )


def late_arrival_report(headers: DataFrame, deliveries: DataFrame, tickets: DataFrame) -> DataFrame:
    """How many days raw rows land after their business date, bucketed per source table."""
    dated = union_all(
        headers.select(
            F.lit("order_headers").alias("table_name"),
            parse_date_multi("order_date").alias("business_date"),
            F.to_date("file_time").alias("file_date"),
        ),
        deliveries.select(
            F.lit("deliveries").alias("table_name"),
            F.to_date(parse_timestamp_multi("timestamps.shipped_at")).alias("business_date"),
            F.to_date("file_time").alias("file_date"),
        ),
        tickets.select(
            F.lit("tickets").alias("table_name"),
            F.to_date(parse_timestamp_multi("created_at")).alias("business_date"),
            F.to_date("file_time").alias("file_date"),
        ),
    )
    lag = F.datediff("file_date", "business_date")
    bucket = (
        F.when(F.col("business_date").isNull(), "unknown")
        .when(lag < 0, "early")
        .when(lag <= 2, "0-2")
        .when(lag <= 7, "3-7")
        .when(lag <= 30, "8-30")
        .otherwise("31+")
    )
    return dated.groupBy("table_name", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag")
    )


def state_spelling_map(customers: DataFrame) -> DataFrame:
    """Each raw CRM state spelling, the state it is normalised to, and its row count."""
    counts = customers.groupBy(F.col("estado").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "raw_value", state_to_name(F.coalesce(F.col("raw_value"), F.lit(""))).alias("cleaned"), "rows"
    )


def duplicate_item_rows_report(items: DataFrame) -> DataFrame:
    """Item rows that occur more than once, NULL equal to NULL, case and spaces significant."""
    # few rows have copies, so they are counted after the shuffle, where a task holds few rows
    groups = items.repartition(*items.columns).groupBy(*items.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select(
        "order_id", "line_no", "product_code", "source_file", "copies"
    )


def header_duplicate_report(headers: DataFrame) -> DataFrame:
    """Orders whose header appears more than once and whether the copies disagree once cleaned."""
    cleaned = F.struct(
        parse_date_multi("order_date").alias("d"),
        normalize("customer_code").alias("c"),
        normalize("seller_id").alias("s"),
    )
    # few rows share an order and a file, so they are combined after the shuffle, where a task holds few orders
    by_file = (
        headers.select("order_id", "source_file", cleaned.alias("_row"))
        .repartition("order_id", "source_file")
        .groupBy("order_id", "source_file")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_least"), F.max("_row").alias("_greatest"))
    )
    return (
        by_file.groupBy("order_id")
        .agg(
            F.sum("_rows").alias("header_rows"),
            F.count("source_file").alias("files"),
            (~F.min("_least").eqNullSafe(F.max("_greatest"))).alias("conflicting"),
        )
        .filter(F.col("header_rows") >= 2)
    )


PRODUCT_ATTRIBUTES = (
    "product_code",
    "product_name",
    "category",
    "subcategory",
    "product_status",
    "price_reference",
    "currency",
    "last_api_update",
)


def product_completeness_report(products: DataFrame) -> DataFrame:
    """Missing values per product attribute, every gap counted (not only a row's first)."""
    types = dict(products.dtypes)

    def missing(c: str) -> Column:
        col = F.col(c)
        if types[c] == "string":
            return F.count(F.when(col.isNull() | (F.trim(col) == ""), 1))
        return F.count(F.when(col.isNull(), 1))

    wide = products.agg(
        F.count(F.lit(1)).alias("total_rows"), *[missing(c).alias(c) for c in PRODUCT_ATTRIBUTES]
    )
    long = wide.unpivot("total_rows", list(PRODUCT_ATTRIBUTES), "attribute", "missing_rows")
    return long.select(
        "attribute",
        F.col("missing_rows").cast("bigint").alias("missing_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        (F.col("missing_rows") / F.col("total_rows")).alias("missing_share"),
    )


def integrity(relation: str, child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """Child rows, NULL/blank keys and orphans of one child-to-parent relation, on normalised keys.

    One pass over the child: its keys meet the distinct parent keys in a
    left join, so counting rows, blanks and misses is a single aggregate.
    """
    c = child.select(child_key.alias("_raw")).withColumn("_k", normalize("_raw"))
    p = (
        parent.select(normalize(parent_key).alias("_pk"))
        .filter(F.col("_pk").isNotNull())
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    blank = F.col("_raw").isNull() | (F.trim("_raw") == "")
    joined = c.join(p, c["_k"] == p["_pk"], "left")
    return joined.agg(
        F.lit(relation).alias("relation"),
        F.count(F.lit(1)).alias("child_rows"),
        F.count(F.when(blank, 1)).alias("null_key_rows"),
        F.count(F.when(~blank & F.col("_found").isNull(), 1)).alias("orphan_rows"),
    )


def referential_integrity_matrix(
    items: DataFrame,
    headers: DataFrame,
    deliveries: DataFrame,
    tickets: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Orphan references between the raw sources, one row per relation."""
    return union_all(
        integrity("items_to_headers", items, F.col("order_id"), headers, F.col("order_id")),
        integrity("items_to_products", items, F.col("product_code"), products, F.col("product.product_id")),
        integrity("headers_to_customers", headers, F.col("customer_code"), customers, F.col("customer_id")),
        integrity("headers_to_sellers", headers, F.col("seller_id"), sellers, F.col("seller_id")),
        integrity("deliveries_to_headers", deliveries, F.col("order_ref"), headers, F.col("order_id")),
        integrity("tickets_to_headers", tickets, F.col("order_id"), headers, F.col("order_id")),
        integrity("tickets_to_customers", tickets, F.col("customer_code"), customers, F.col("customer_id")),
    )


def _leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    out = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaves(f.dataType, name + "."))
        else:
            out.append((name, f.dataType))
    return out


def column_profile_raw(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest text of every column of the given tables.

    Struct leaves count as columns named ``parent.leaf``.  Equal values of a
    column are counted together first, so each value is shuffled once per
    task at most and every figure follows from those counts.
    """
    columns, values = [], []
    for table, df in tables.items():
        leaves = _leaves(df.schema)
        columns += [(table, i, name, isinstance(t, T.StringType)) for i, (name, t) in enumerate(leaves)]
        texts = F.array(*[F.col(name).cast("string") for name, _ in leaves])
        values.append(df.select(F.lit(table).alias("table_name"), F.posexplode(texts).alias("_position", "_value")))
    value = F.col("_value")
    counts = union_all(*values).groupBy("table_name", "_position", "_value").agg(F.count(F.lit(1)).alias("_n"))
    profile = counts.groupBy("table_name", "_position").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(value.isNull(), F.col("_n"))).alias("_nulls"),
        F.sum(F.when(F.trim(value) == "", F.col("_n"))).alias("_blanks"),
        F.count(value).alias("_distinct"),
        F.max(F.length(value)).alias("_longest"),
    )
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame(columns, "table_name string, _position int, column_name string, _is_text boolean")

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return names.join(profile, ["table_name", "_position"], "left").select(
        "table_name",
        "column_name",
        count("_rows").alias("rows"),
        count("_nulls").alias("null_count"),
        F.when(F.col("_is_text"), count("_blanks")).otherwise(0).alias("blank_count"),
        count("_distinct").alias("distinct_count"),
        F.when(F.col("_is_text"), F.col("_longest")).alias("max_length"),
    )


QUARANTINE_FIELDS = {
    "quantity": parse_int,
    "unit_price": parse_comma_decimal,
    "total_item": parse_decimal,
}


def quarantine_flags(items: DataFrame) -> DataFrame:
    """Item rows with an array of the fields present but unreadable by refinement."""
    failing = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(f).isNotNull() & (F.trim(F.col(f)) != "") & parse(F.col(f)).isNull(),
                    F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")),
                )
                for f, parse in QUARANTINE_FIELDS.items()
            ]
        )
    )
    return items.withColumn("_failing", failing)


def quarantined_values(items: DataFrame) -> DataFrame:
    """One row per (item row, unreadable field) with the raw value untouched."""
    return quarantine_flags(items).select(
        "order_id", "line_no", "source_file", F.explode("_failing").alias("f")
    ).select("order_id", "line_no", "source_file", "f.field", "f.raw_value")


def clean_items(items: DataFrame) -> DataFrame:
    """Item rows with no unreadable field."""
    return quarantine_flags(items).filter(F.size("_failing") == 0).drop("_failing")


VOLUME_TABLES = ("order_headers", "order_items", "deliveries", "tickets")


def daily_volumes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows landed per (table, file date)."""
    return union_all(
        *[
            df.groupBy(F.to_date("file_time").alias("file_date"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        ]
    )


def volume_anomaly_alerts(
    tables: Mapping[str, DataFrame], low: float = 0.5, high: float = 1.5, lookback_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Days whose landed volume departs from the mean of the table's previous landed days.

    The baseline averages the days with rows among the ``lookback_days``
    calendar days before, and needs at least ``min_days`` of them.  The
    window runs over one aggregated row per (table, day).
    """
    daily = daily_volumes(tables).withColumn("_day", F.datediff("file_date", F.lit("1970-01-01")))
    w = Window.partitionBy("table_name").orderBy("_day").rangeBetween(-lookback_days, -1)
    with_base = daily.withColumn("baseline", F.avg("rows").over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
    direction = (
        F.when(F.col("rows") < F.lit(low) * F.col("baseline"), "LOW")
        .when(F.col("rows") > F.lit(high) * F.col("baseline"), "HIGH")
    )
    return (
        with_base.filter(F.col("_n") >= min_days)
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
        .select("table_name", "file_date", F.col("rows").cast("bigint").alias("rows"), "baseline", "direction")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

DROP_ORPHAN_SALES_SQL = "WITH " + GOLD_CTES + """
SELECT f.* FROM g_sales_master f
WHERE EXISTS (SELECT 1 FROM r_dim_sellers s WHERE s.seller_id = f.seller_id)
  AND EXISTS (SELECT 1 FROM g_dim_products p WHERE p.product_id = f.product_id)
"""

RECONCILE_ITEMS_BY_FILE_SQL = "WITH " + GOLD_CTES + """, s AS (
    SELECT i.source_file, h.order_id IS NOT NULL AS has_header,
           CASE WHEN regexp_full_match(trim(i.total_item, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN try_cast(trim(i.total_item, ' ') AS DECIMAL(18,2)) END AS total_item_value,
           coalesce(upper(trim(i.item_status, ' ')), 'NÃO INFORMADO') AS status_item
    FROM order_items i LEFT JOIN r_headers_one h ON i.order_id = h.order_id
)
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE has_header) AS with_header,
       count(total_item_value) AS with_total, count(*) FILTER (WHERE status_item = 'CANCELADO') AS cancelled,
       CAST(coalesce(sum(total_item_value) FILTER (WHERE status_item <> 'CANCELADO'), 0) AS DECIMAL(28,2)) AS net_revenue
FROM s GROUP BY source_file
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + GOLD_CTES + """, d AS (
    SELECT 'order_headers' AS table_name,
           coalesce(
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END
           ) AS business_date,
           CAST(timezone('UTC', file_time) AS DATE) AS file_date
    FROM order_headers
    UNION ALL
    SELECT 'deliveries', CAST(coalesce(
               CASE WHEN regexp_full_match(timestamps.shipped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(timestamps.shipped_at, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(timestamps.shipped_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(timestamps.shipped_at, '%d/%m/%Y %H:%M') END,
               CASE WHEN regexp_full_match(timestamps.shipped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(timestamps.shipped_at, '%Y-%m-%d') END) AS DATE), CAST(timezone('UTC', file_time) AS DATE)
    FROM deliveries
    UNION ALL
    SELECT 'tickets', CAST(coalesce(
               CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END,
               CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_at, '%Y-%m-%d') END) AS DATE), CAST(timezone('UTC', file_time) AS DATE)
    FROM tickets
), b AS (
    SELECT table_name, CAST(date_diff('day', business_date, file_date) AS INTEGER) AS lag,
           CASE WHEN business_date IS NULL THEN 'unknown'
                WHEN date_diff('day', business_date, file_date) < 0 THEN 'early'
                WHEN date_diff('day', business_date, file_date) <= 2 THEN '0-2'
                WHEN date_diff('day', business_date, file_date) <= 7 THEN '3-7'
                WHEN date_diff('day', business_date, file_date) <= 30 THEN '8-30'
                ELSE '31+' END AS bucket
    FROM d
)
SELECT table_name, bucket, count(*) AS rows, max(lag) AS max_lag FROM b GROUP BY table_name, bucket
"""

STATE_SPELLING_MAP_SQL = """
SELECT estado AS raw_value,
       CASE WHEN upper(coalesce(estado, '')) IN ('SC', 'S. CATARINA', 'STA CATARINA', 'SANTA CATARINA') THEN 'SANTA CATARINA'
            WHEN upper(coalesce(estado, '')) IN ('PR', 'PARANÁ', 'PARANA') THEN 'PARANA'
            WHEN upper(coalesce(estado, '')) IN ('RJ', 'RIO DE JANEIRO') THEN 'RIO DE JANEIRO'
            WHEN upper(coalesce(estado, '')) IN ('MG', 'MINAS GERAIS') THEN 'MINAS GERAIS'
            WHEN upper(coalesce(estado, '')) IN ('SP', 'SÃO PAULO', 'SAO PAULO') THEN 'SAO PAULO'
            ELSE upper(trim(coalesce(estado, ''), ' ')) END AS cleaned,
       count(*) AS rows
FROM crm_customers GROUP BY estado
"""

DUPLICATE_ITEM_ROWS_REPORT_SQL = """
SELECT order_id, line_no, product_code, source_file, count(*) AS copies
FROM order_items
GROUP BY order_id, line_no, product_code, quantity, unit_price, total_item, item_status, source_file, file_time
HAVING count(*) >= 2
"""

HEADER_DUPLICATE_REPORT_SQL = """
SELECT order_id, count(*) AS header_rows, count(DISTINCT source_file) AS files,
       count(DISTINCT struct_pack(
           d := coalesce(
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END),
           c := upper(trim(customer_code, ' ')), s := upper(trim(seller_id, ' ')))) > 1 AS conflicting
FROM order_headers GROUP BY order_id HAVING count(*) >= 2
"""

PRODUCT_COMPLETENESS_REPORT_SQL = "WITH " + GOLD_CTES + """, p AS (SELECT * FROM r_dim_products)
SELECT attribute, missing_rows, total_rows, CAST(missing_rows AS DOUBLE) / total_rows AS missing_share FROM (
    SELECT 'product_code' AS attribute, count(*) FILTER (WHERE product_code IS NULL OR trim(product_code, ' ') = '') AS missing_rows, count(*) AS total_rows FROM p
    UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL OR trim(product_name, ' ') = ''), count(*) FROM p
    UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL OR trim(category, ' ') = ''), count(*) FROM p
    UNION ALL SELECT 'subcategory', count(*) FILTER (WHERE subcategory IS NULL OR trim(subcategory, ' ') = ''), count(*) FROM p
    UNION ALL SELECT 'product_status', count(*) FILTER (WHERE product_status IS NULL OR trim(product_status, ' ') = ''), count(*) FROM p
    UNION ALL SELECT 'price_reference', count(*) FILTER (WHERE price_reference IS NULL), count(*) FROM p
    UNION ALL SELECT 'currency', count(*) FILTER (WHERE currency IS NULL OR trim(currency, ' ') = ''), count(*) FROM p
    UNION ALL SELECT 'last_api_update', count(*) FILTER (WHERE last_api_update IS NULL), count(*) FROM p
)
"""

_RI_TEMPLATE = """
SELECT '{rel}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE k IS NULL OR trim(k, ' ') = '') AS null_key_rows,
       count(*) FILTER (WHERE NOT (k IS NULL OR trim(k, ' ') = '')
                        AND upper(trim(k, ' ')) NOT IN (SELECT upper(trim(pk, ' ')) FROM (SELECT {pk} AS pk FROM {parent}) WHERE pk IS NOT NULL)) AS orphan_rows
FROM (SELECT {ck} AS k FROM {child})
"""

REFERENTIAL_INTEGRITY_MATRIX_SQL = "WITH " + GOLD_CTES + " " + " UNION ALL ".join(
    _RI_TEMPLATE.format(rel=rel, ck=ck, child=child, pk=pk, parent=parent)
    for rel, child, ck, parent, pk in [
        ("items_to_headers", "order_items", "order_id", "order_headers", "order_id"),
        ("items_to_products", "order_items", "product_code", "product_dump", "product.product_id"),
        ("headers_to_customers", "order_headers", "customer_code", "crm_customers", "customer_id"),
        ("headers_to_sellers", "order_headers", "seller_id", "r_sellers_raw", "seller_id"),
        ("deliveries_to_headers", "deliveries", "order_ref", "order_headers", "order_id"),
        ("tickets_to_headers", "tickets", "order_id", "order_headers", "order_id"),
        ("tickets_to_customers", "tickets", "customer_code", "crm_customers", "customer_id"),
    ]
)

QUARANTINE_SQL = """
SELECT order_id, line_no, source_file, field, raw_value FROM (
    SELECT order_id, line_no, source_file, 'quantity' AS field, quantity AS raw_value,
           NOT regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+') OR try_cast(trim(quantity, ' ') AS INTEGER) IS NULL AS bad
    FROM order_items WHERE quantity IS NOT NULL AND trim(quantity, ' ') <> ''
    UNION ALL
    SELECT order_id, line_no, source_file, 'unit_price', unit_price,
           NOT regexp_full_match(trim(replace(unit_price, ',', '.'), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
           OR try_cast(trim(replace(unit_price, ',', '.'), ' ') AS DECIMAL(18,2)) IS NULL
    FROM order_items WHERE unit_price IS NOT NULL AND trim(unit_price, ' ') <> ''
    UNION ALL
    SELECT order_id, line_no, source_file, 'total_item', total_item,
           NOT regexp_full_match(trim(total_item, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
           OR try_cast(trim(total_item, ' ') AS DECIMAL(18,2)) IS NULL
    FROM order_items WHERE total_item IS NOT NULL AND trim(total_item, ' ') <> ''
) WHERE bad
"""

VOLUME_ANOMALY_ALERTS_SQL = """
WITH d AS (
    SELECT 'order_headers' AS table_name, CAST(timezone('UTC', file_time) AS DATE) AS file_date, count(*) AS rows FROM order_headers GROUP BY 2
    UNION ALL SELECT 'order_items', CAST(timezone('UTC', file_time) AS DATE), count(*) FROM order_items GROUP BY 2
    UNION ALL SELECT 'deliveries', CAST(timezone('UTC', file_time) AS DATE), count(*) FROM deliveries GROUP BY 2
    UNION ALL SELECT 'tickets', CAST(timezone('UTC', file_time) AS DATE), count(*) FROM tickets GROUP BY 2
), b AS (
    SELECT a.table_name, a.file_date, a.rows, avg(p.rows) AS baseline, count(p.rows) AS n
    FROM d a LEFT JOIN d p ON p.table_name = a.table_name
         AND p.file_date BETWEEN a.file_date - INTERVAL 7 DAY AND a.file_date - INTERVAL 1 DAY
    GROUP BY a.table_name, a.file_date, a.rows
)
SELECT table_name, file_date, rows, baseline,
       CASE WHEN rows < 0.5 * baseline THEN 'LOW' ELSE 'HIGH' END AS direction
FROM b WHERE n >= 3 AND (rows < 0.5 * baseline OR rows > 1.5 * baseline)
"""


def append_new_alerts(lake, alerts: DataFrame, layer: str = "gold", table: str = "volume_alerts") -> DataFrame:
    """Append alerts whose (table, file date) is not yet stored; rerunning adds nothing."""
    if lake.exists(layer, table):
        stored = lake.table(layer, table)
        fresh = alerts.join(stored.select("table_name", "file_date"), ["table_name", "file_date"], "left_anti")
        fresh = fresh.checkpoint()
        return lake.append(fresh, layer, table)
    return lake.replace(alerts, layer, table)[0]


# Columns of the landing exports as profiled (struct leaves as parent.leaf),
# with whether each is text.
RAW_PROFILE_COLUMNS = {
    "order_headers": ["order_id", "order_date", "customer_code", "seller_id", "source_file", ("file_time", False)],
    "order_items": [
        "order_id", ("line_no", False), "product_code", "quantity", "unit_price", "total_item",
        "item_status", "source_file", ("file_time", False),
    ],
    "deliveries": [
        "delivery_id", "order_ref", "carrier.mode", "carrier.name", "cost", "delivery_status",
        "timestamps.shipped_at", "timestamps.delivered_at", "source_file", ("file_time", False),
    ],
    "tickets": [
        "ticket_id", "order_id", "customer_code", "event_type", "severity", "status", "created_at",
        "notes", "source_file", ("file_time", False),
    ],
    "product_dump": [
        "product.product_id", "product.name", "product.category", "product.subcategory", "product.status",
        "pricing.list_price", "pricing.currency", "updated_at", "attributes",
    ],
    "crm_customers": ["customer_id", "nome_cliente", "segmento", "porte", "cidade", "estado"],
    "sales_channels": ["id_canal", "nome_canal"],
    "landing_lines": ["source_file", ("line_no", False), "line"],
}


def _profile_sql(table: str, column: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE trim({column}, ' ') = '')" if text else "0"
    longest = f"CAST(max(length({column})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS null_count, {blank} AS blank_count, "
        f"count(DISTINCT {column}) AS distinct_count, {longest} AS max_length FROM {table}"
    )


COLUMN_PROFILE_RAW_SQL = "\nUNION ALL\n".join(
    _profile_sql(table, *(c if isinstance(c, tuple) else (c, True)))
    for table, columns in RAW_PROFILE_COLUMNS.items()
    for c in columns
)


def seller_region_orphans(sellers: DataFrame, regions: DataFrame, sales: DataFrame) -> DataFrame:
    """Sellers whose region code matches no region row, with the sales that lose their region.

    One row per refined seller id whose every row has an unknown or missing
    region code: the codes seen, its items and net revenue in the sales master.
    Such sellers appear in the analytics view with a labelled, not a real, region.
    """
    known = regions.select("regional_code").filter(F.col("regional_code").isNotNull()).distinct()
    matched = sellers.join(known, "regional_code", "left_semi").select("seller_id").distinct()
    orphans = (
        sellers.join(matched, "seller_id", "left_anti")
        .groupBy("seller_id")
        .agg(F.array_sort(F.collect_set(F.coalesce("regional_code", F.lit("")))).alias("regional_codes"))
    )
    per_seller = sales.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("net_revenue").cast(SUM_MONEY).alias("net_revenue")
    )
    return orphans.join(per_seller, "seller_id", "left").select(
        "seller_id",
        F.array_join("regional_codes", ",").alias("regional_codes"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        "net_revenue",
    )


SELLER_REGION_ORPHANS_SQL = "WITH " + GOLD_CTES + """, known AS (
    SELECT DISTINCT regional_code FROM r_dim_regions WHERE regional_code IS NOT NULL
), matched AS (
    SELECT DISTINCT seller_id FROM r_dim_sellers WHERE regional_code IN (SELECT regional_code FROM known)
), orphans AS (
    SELECT seller_id, array_to_string(list_sort(list_distinct(list(coalesce(regional_code, '')))), ',') AS regional_codes
    FROM r_dim_sellers s WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.seller_id IS NOT DISTINCT FROM s.seller_id)
    GROUP BY seller_id
), ps AS (
    SELECT seller_id, count(*) AS items, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue
    FROM g_sales_master GROUP BY seller_id
)
SELECT o.seller_id, o.regional_codes, coalesce(ps.items, 0) AS items, ps.net_revenue
FROM orphans o LEFT JOIN ps ON ps.seller_id = o.seller_id
"""
