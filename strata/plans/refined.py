"""Refined layer: typed, renamed and normalised tables built from raw sources.

Four dimensions (products, clients, regions, sellers) and three facts (sales,
logistics, occurrences).  Every builder is a pure ``DataFrame -> DataFrame``
function: it only declares projections, filters, one join at most and an
aggregate-based deduplication, so Catalyst prunes every unused source column
and nested field at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    MISSING_CARRIER_LABEL,
    MISSING_LABEL,
    canonicalize_contains,
    fill_null,
    normalize,
    parse_comma_decimal,
    parse_date_multi,
    parse_decimal,
    parse_int,
    parse_iso_timestamp,
    parse_timestamp_multi,
    region_to_code,
    state_to_code,
    state_to_name,
    trim_spaces,
)
from strata.functions.parse import HIRE_DATE_LAYOUTS, ORDER_DATE_LAYOUTS
from strata.operators import join_header_items, pick_one


def dim_products(products: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """One row per product dump row (repeats and versions stay), flattened and cleaned.

    The product code keeps its case unless ``normalize_keys=True``, in which
    case it is upper-cased like the sales fact's product ids.
    """
    code = normalize if normalize_keys else trim_spaces
    return products.select(
        code("product.product_id").alias("product_code"),
        normalize("product.name").alias("product_name"),
        normalize("product.category").alias("category"),
        normalize("product.subcategory").alias("subcategory"),
        normalize("product.status").alias("product_status"),
        parse_decimal("pricing.list_price").alias("price_reference"),
        normalize("pricing.currency").alias("currency"),
        parse_iso_timestamp("updated_at").alias("last_api_update"),
    )


def clean_clients(customers: DataFrame) -> DataFrame:
    """CRM rows cleaned column by column, blanks read as ``''``; repeats kept."""
    def blank(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    return customers.select(
        normalize(blank("customer_id")).alias("customer_id"),
        normalize(blank("nome_cliente")).alias("customer_name"),
        normalize(blank("segmento")).alias("segment"),
        normalize(blank("porte")).alias("company_size"),
        normalize(blank("cidade")).alias("city"),
        state_to_name(blank("estado")).alias("state"),
    )


def dim_clients(customers: DataFrame) -> DataFrame:
    """One row per normalised customer id, with state spellings unified."""
    return pick_one(clean_clients(customers), ["customer_id"])


def dim_regions(regions: DataFrame) -> DataFrame:
    """One row per (region code, state), placeholder ``XX`` and NULL codes dropped."""
    cleaned = regions.select(
        region_to_code("regional_code").alias("regional_code"),
        normalize("active_flag").alias("active_flag"),
        canonicalize_contains("regional_name", "SUL", "SUL").alias("regional_name"),
        normalize("manager_name").alias("regional_manager"),
        state_to_code("state").alias("state"),
    ).filter(F.col("regional_code") != F.lit("XX"))
    return pick_one(cleaned, ["regional_code", "state"])


def _least_first(c: str) -> F.Column:
    """Text whose greatest value stands for the least of ``c`` by code point, NULL staying last."""
    return F.concat(F.translate(F.hex(c), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def current_headers(headers: DataFrame, normalize_keys: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """The header in force of every raw order id text, cleaned, with the file it came in.

    The latest file wins, by ``file_time`` and then by name.  Among rows of one file
    the least cleaned order date wins, then the least customer and the least seller,
    NULL last, so how tied rows are spelt changes nothing.  ``normalize_keys=True``
    trims and upper-cases the order id first, so ``' o1'`` and ``'O1'`` are one order.
    ``within`` names columns that follow from the order id, such as a range of orders.
    They are kept, and headers that are partitioned by them already are not moved again.
    """
    cleaned = headers.select(
        normalize("order_id").alias("order_id") if normalize_keys else "order_id",
        parse_date_multi("order_date", ORDER_DATE_LAYOUTS).alias("order_date"),
        normalize("customer_code").alias("customer_id"),
        normalize("seller_id").alias("seller_id"),
        "source_file",
        "file_time",
        *within,
    )
    values = ("order_date", "customer_id", "seller_id")
    ties = [(-F.unix_date("order_date")).alias("_date"), *[_least_first(c).alias(f"_{c}") for c in values[1:]]]
    best = F.max(F.struct("file_time", "source_file", *ties, *values)).alias("_best")
    return cleaned.groupBy(*within, "order_id").agg(best).select(
        *within, "order_id", *[F.col("_best").getField(c).alias(c) for c in (*values, "source_file", "file_time")]
    )


def fact_sales(
    items: DataFrame,
    headers: DataFrame,
    carry: tuple[str, ...] = (),
    normalize_keys: bool = False,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """One row per item row, with its order header attached and every field typed.

    Items meet the header in force (:func:`current_headers`) on the raw order id
    text, so a padded or re-cased id finds no header.  ``carry`` names raw item
    columns to keep (lineage such as ``source_file``); ``has_header`` may be
    carried to flag items that found a header.  ``normalize_keys=True`` trims and
    upper-cases the order id on both sides first, so ``' o1'`` finds the header of
    ``'O1'``.  ``within``: as in :func:`current_headers`, for both sides.
    """
    if normalize_keys:
        items = items.withColumn("order_id", normalize("order_id"))
    current = current_headers(headers, normalize_keys, within).drop("source_file", "file_time")
    joined = join_header_items(items, current.withColumn("has_header", F.lit(True)), (*within, "order_id"), unique=True)
    return joined.select(
        normalize("order_id").alias("order_id"),
        "order_date",
        "customer_id",
        "seller_id",
        normalize("product_code").alias("product_id"),
        parse_int("quantity").alias("quantity"),
        parse_comma_decimal("unit_price").alias("unit_price"),
        parse_decimal("total_item").alias("total_item_value"),
        fill_null(normalize("item_status"), MISSING_LABEL).alias("status_item"),
        *[F.col(c) for c in carry],
    )


def fact_logistics(deliveries: DataFrame) -> DataFrame:
    """One row per delivery record, flattened and typed."""
    return deliveries.select(
        normalize("delivery_id").alias("delivery_id"),
        normalize("order_ref").alias("order_id"),
        normalize("carrier.mode").alias("shipping_mode"),
        normalize(fill_null("carrier.name", MISSING_CARRIER_LABEL)).alias("carrier_name"),
        parse_decimal("cost").alias("shipping_cost"),
        normalize("delivery_status").alias("delivery_status"),
        parse_timestamp_multi("timestamps.shipped_at").alias("dispatched_at"),
        parse_timestamp_multi("timestamps.delivered_at").alias("delivered_at"),
    )


def fact_occurrences(tickets: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ticket record (re-exports kept); notes are not carried.

    ``carry`` names raw columns to keep, such as ``file_time``.
    """
    return tickets.select(
        normalize("ticket_id").alias("ticket_id"),
        normalize("order_id").alias("order_id"),
        normalize("customer_code").alias("customer_id"),
        normalize("event_type").alias("occurrence_type"),
        normalize("severity").alias("severity"),
        normalize("status").alias("ticket_status"),
        parse_timestamp_multi("created_at").alias("created_at"),
        *[F.col(c) for c in carry],
    )


def dim_sellers(sellers: DataFrame, channels: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """One row per seller row and matching channel row; unmatched sellers kept once.

    Sellers meet channels on the raw id text, so a padded channel id misses;
    ``normalize_keys=True`` compares trimmed, upper-cased ids instead.
    """
    if normalize_keys:
        cond = normalize(sellers["canal_id"]) == normalize(channels["id_canal"])
    else:
        cond = sellers["canal_id"] == channels["id_canal"]
    joined = sellers.join(channels, cond, "left")
    return joined.select(
        normalize(sellers["seller_id"]).alias("seller_id"),
        normalize("seller_name").alias("seller_name"),
        normalize("id_canal").alias("canal_id"),
        normalize("nome_canal").alias("canal_name"),
        normalize("status").alias("seller_status"),
        region_to_code("regional_code").alias("regional_code"),
        parse_date_multi("hire_date", HIRE_DATE_LAYOUTS).alias("hire_date"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the refined layer, over the landing exports
# registered as views under their table names.  Each builder is one CTE; the
# per-table constants below select from them.
# ---------------------------------------------------------------------------

REFINED_CTES = r"""
r_seller_lines AS (
    SELECT * FROM landing_lines
    WHERE source_file IN ('landing/vendedores_export.csv', 'landing/vendedores_novos.csv')
),
r_seller_meta AS (
    SELECT source_file, delim,
           list_transform(regexp_extract_all(l0 || delim,
               CASE WHEN delim = ';' THEN '("(?:[^"]|"")*"|[^;]*);' ELSE '("(?:[^"]|"")*"|[^,]*),' END, 1),
               lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS names
    FROM (
        SELECT source_file, l0,
               CASE WHEN length(l0) - length(replace(l0, ';', '')) > length(l0) - length(replace(l0, ',', ''))
                    THEN ';' ELSE ',' END AS delim
        FROM (SELECT source_file, coalesce(max(CASE WHEN line_no = 1 THEN line END), '') AS l0
              FROM r_seller_lines GROUP BY source_file)
    )
),
r_seller_rows AS (
    SELECT l.source_file, CAST(l.line_no AS INTEGER) AS line_no, m.names,
           list_transform(regexp_extract_all(l.line || m.delim,
               CASE WHEN m.delim = ';' THEN '("(?:[^"]|"")*"|[^;]*);' ELSE '("(?:[^"]|"")*"|[^,]*),' END, 1),
               lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
    FROM r_seller_lines l JOIN r_seller_meta m USING (source_file)
    WHERE l.line_no > 1 AND l.line <> ''
),
r_sellers_raw AS (
    SELECT nullif(fields[list_position(names, 'seller_id')], '') AS seller_id,
           nullif(fields[list_position(names, 'seller_name')], '') AS seller_name,
           nullif(fields[list_position(names, 'canal_id')], '') AS canal_id,
           nullif(fields[list_position(names, 'regional_code')], '') AS regional_code,
           nullif(fields[list_position(names, 'hire_date')], '') AS hire_date,
           nullif(fields[list_position(names, 'status')], '') AS status,
           source_file, line_no
    FROM r_seller_rows
),
r_regions_raw AS (
    SELECT nullif(p[1], '') AS regional_code, nullif(p[2], '') AS regional_name,
           nullif(p[3], '') AS state, nullif(p[4], '') AS manager_name,
           nullif(p[5], '') AS active_flag, CAST(line_no AS INTEGER) AS line_no
    FROM (SELECT line_no, string_split(line, '|') AS p FROM landing_lines
          WHERE source_file = 'landing/cadastro_regionais.txt' AND line_no > 1 AND line <> '')
),
r_dim_products AS (
    SELECT trim(product.product_id, ' ') AS product_code,
           upper(trim(product.name, ' ')) AS product_name,
           upper(trim(product.category, ' ')) AS category,
           upper(trim(product.subcategory, ' ')) AS subcategory,
           upper(trim(product.status, ' ')) AS product_status,
           CASE WHEN regexp_full_match(trim(pricing.list_price, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN try_cast(trim(pricing.list_price, ' ') AS DECIMAL(18,2)) END AS price_reference,
           upper(trim(pricing.currency, ' ')) AS currency,
           CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(updated_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN updated_at
                                                    ELSE updated_at || '+00:00' END AS TIMESTAMPTZ)) END AS last_api_update
    FROM product_dump
),
r_clients_clean AS (
    SELECT upper(trim(coalesce(customer_id, ''), ' ')) AS customer_id,
           upper(trim(coalesce(nome_cliente, ''), ' ')) AS customer_name,
           upper(trim(coalesce(segmento, ''), ' ')) AS segment,
           upper(trim(coalesce(porte, ''), ' ')) AS company_size,
           upper(trim(coalesce(cidade, ''), ' ')) AS city,
           CASE WHEN upper(coalesce(estado, '')) IN ('SC', 'S. CATARINA', 'STA CATARINA', 'SANTA CATARINA') THEN 'SANTA CATARINA'
                WHEN upper(coalesce(estado, '')) IN ('PR', 'PARANÁ', 'PARANA') THEN 'PARANA'
                WHEN upper(coalesce(estado, '')) IN ('RJ', 'RIO DE JANEIRO') THEN 'RIO DE JANEIRO'
                WHEN upper(coalesce(estado, '')) IN ('MG', 'MINAS GERAIS') THEN 'MINAS GERAIS'
                WHEN upper(coalesce(estado, '')) IN ('SP', 'SÃO PAULO', 'SAO PAULO') THEN 'SAO PAULO'
                ELSE upper(trim(coalesce(estado, ''), ' ')) END AS state
    FROM crm_customers
),
r_dim_clients AS (
    SELECT customer_id, customer_name, segment, company_size, city, state FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS FIRST, segment NULLS FIRST,
               company_size NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS rn
        FROM r_clients_clean) WHERE rn = 1
),
r_regions_clean AS (
    SELECT CASE WHEN upper(regional_code) IN ('SUL', 'S') THEN 'S'
                WHEN upper(regional_code) IN ('NORTE', 'N') THEN 'N'
                WHEN upper(regional_code) IN ('NORDESTE', 'NE') THEN 'NE'
                WHEN upper(regional_code) IN ('SUDESTE', 'SE') THEN 'SE'
                WHEN upper(regional_code) IN ('CENTRO-OESTE', 'CO') THEN 'CO'
                ELSE upper(trim(regional_code, ' ')) END AS regional_code,
           upper(trim(active_flag, ' ')) AS active_flag,
           CASE WHEN contains(upper(regional_name), 'SUL') THEN 'SUL' ELSE upper(trim(regional_name, ' ')) END AS regional_name,
           upper(trim(manager_name, ' ')) AS regional_manager,
           CASE WHEN upper(state) IN ('SANTA CATARINA', 'STA CATARINA', 'S. CATARINA', 'SC') THEN 'SC'
                WHEN upper(state) IN ('SAO PAULO', 'SÃO PAULO', 'SP') THEN 'SP'
                WHEN upper(state) IN ('RIO DE JANEIRO', 'RJ') THEN 'RJ'
                WHEN upper(state) IN ('MINAS GERAIS', 'MG') THEN 'MG'
                WHEN upper(state) IN ('PARANÁ', 'PARANA', 'PR') THEN 'PR'
                ELSE upper(trim(state, ' ')) END AS state
    FROM r_regions_raw
),
r_dim_regions AS (
    SELECT regional_code, active_flag, regional_name, regional_manager, state FROM (
        SELECT *, row_number() OVER (PARTITION BY regional_code, state ORDER BY active_flag NULLS FIRST,
               regional_name NULLS FIRST, regional_manager NULLS FIRST) AS rn
        FROM r_regions_clean WHERE regional_code <> 'XX') WHERE rn = 1
),
r_headers_clean AS (
    SELECT order_id, source_file, file_time,
           coalesce(
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END
           ) AS order_date,
           upper(trim(customer_code, ' ')) AS customer_id,
           upper(trim(seller_id, ' ')) AS seller_id
    FROM order_headers
),
r_headers_one AS (
    SELECT order_id, order_date, customer_id, seller_id, source_file, timezone('UTC', file_time) AS file_time FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_time DESC NULLS LAST, source_file DESC NULLS LAST,
               order_date ASC NULLS LAST, customer_id ASC NULLS LAST, seller_id ASC NULLS LAST) AS rn
        FROM r_headers_clean) WHERE rn = 1
),
r_fact_sales AS (
    SELECT upper(trim(i.order_id, ' ')) AS order_id, h.order_date, h.customer_id, h.seller_id,
           upper(trim(i.product_code, ' ')) AS product_id,
           CASE WHEN regexp_full_match(trim(i.quantity, ' '), '[+-]?[0-9]+') THEN try_cast(trim(i.quantity, ' ') AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(trim(replace(i.unit_price, ',', '.'), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN try_cast(trim(replace(i.unit_price, ',', '.'), ' ') AS DECIMAL(18,2)) END AS unit_price,
           CASE WHEN regexp_full_match(trim(i.total_item, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN try_cast(trim(i.total_item, ' ') AS DECIMAL(18,2)) END AS total_item_value,
           coalesce(upper(trim(i.item_status, ' ')), 'NÃO INFORMADO') AS status_item
    FROM order_items i LEFT JOIN r_headers_one h ON i.order_id = h.order_id
),
r_fact_logistics AS (
    SELECT upper(trim(delivery_id, ' ')) AS delivery_id,
           upper(trim(order_ref, ' ')) AS order_id,
           upper(trim(carrier.mode, ' ')) AS shipping_mode,
           upper(trim(coalesce(carrier.name, 'NAO INFORMADO'), ' ')) AS carrier_name,
           CASE WHEN regexp_full_match(trim(cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN try_cast(trim(cost, ' ') AS DECIMAL(18,2)) END AS shipping_cost,
           upper(trim(delivery_status, ' ')) AS delivery_status,
           coalesce(
               CASE WHEN regexp_full_match(timestamps.shipped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(timestamps.shipped_at, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(timestamps.shipped_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(timestamps.shipped_at, '%d/%m/%Y %H:%M') END,
               CASE WHEN regexp_full_match(timestamps.shipped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(timestamps.shipped_at, '%Y-%m-%d') END
           ) AS dispatched_at,
           coalesce(
               CASE WHEN regexp_full_match(timestamps.delivered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(timestamps.delivered_at, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(timestamps.delivered_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(timestamps.delivered_at, '%d/%m/%Y %H:%M') END,
               CASE WHEN regexp_full_match(timestamps.delivered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(timestamps.delivered_at, '%Y-%m-%d') END
           ) AS delivered_at
    FROM deliveries
),
r_occurrences_lineage AS (
    SELECT upper(trim(ticket_id, ' ')) AS ticket_id,
           upper(trim(order_id, ' ')) AS order_id,
           upper(trim(customer_code, ' ')) AS customer_id,
           upper(trim(event_type, ' ')) AS occurrence_type,
           upper(trim(severity, ' ')) AS severity,
           upper(trim(status, ' ')) AS ticket_status,
           coalesce(
               CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END,
               CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_at, '%Y-%m-%d') END
           ) AS created_at,
           timezone('UTC', file_time) AS file_time
    FROM tickets
),
r_fact_occurrences AS (SELECT * EXCLUDE (file_time) FROM r_occurrences_lineage),
r_dim_sellers AS (
    SELECT upper(trim(s.seller_id, ' ')) AS seller_id,
           upper(trim(s.seller_name, ' ')) AS seller_name,
           upper(trim(c.id_canal, ' ')) AS canal_id,
           upper(trim(c.nome_canal, ' ')) AS canal_name,
           upper(trim(s.status, ' ')) AS seller_status,
           CASE WHEN upper(s.regional_code) IN ('SUL', 'S') THEN 'S'
                WHEN upper(s.regional_code) IN ('NORTE', 'N') THEN 'N'
                WHEN upper(s.regional_code) IN ('NORDESTE', 'NE') THEN 'NE'
                WHEN upper(s.regional_code) IN ('SUDESTE', 'SE') THEN 'SE'
                WHEN upper(s.regional_code) IN ('CENTRO-OESTE', 'CO') THEN 'CO'
                ELSE upper(trim(s.regional_code, ' ')) END AS regional_code,
           coalesce(
               CASE WHEN regexp_full_match(s.hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.hire_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(s.hire_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(s.hire_date, '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(s.hire_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(s.hire_date, '%Y/%m/%d') AS DATE) END
           ) AS hire_date
    FROM r_sellers_raw s LEFT JOIN sales_channels c ON s.canal_id = c.id_canal
)
"""

DIM_PRODUCTS_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_dim_products"
DIM_CLIENTS_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_dim_clients"
DIM_REGIONS_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_dim_regions"
FACT_SALES_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_fact_sales"
CURRENT_HEADERS_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_headers_one"
FACT_LOGISTICS_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_fact_logistics"
FACT_OCCURRENCES_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_fact_occurrences"
DIM_SELLERS_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_dim_sellers"
SELLER_ROWS_SQL = "WITH " + REFINED_CTES + " SELECT * FROM r_sellers_raw"
REGION_ROWS_SQL = (
    "WITH " + REFINED_CTES + " SELECT regional_code, regional_name, state, manager_name, "
    "active_flag, line_no FROM r_regions_raw"
)
