"""Incremental loads: upserts keyed by business id, type-2 history, restartable file batches.

A merge is expressed as "stored rows union new rows, then keep the winner
per key" with an aggregate (:func:`strata.operators.pick_one`), so merging
the same batch twice changes nothing and the result does not depend on how
the input was cut into batches.  Each merged result is checkpointed before it
replaces the stored table it was read from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import normalize, parse_date_multi
from strata.lake import Lake
from strata.operators import pick_one
from strata.operators.ranking import next_within_key
from strata.plans import refined
from strata.plans.gold import GOLD_CTES

PRODUCT_COLUMNS = (
    "product_code",
    "product_name",
    "category",
    "subcategory",
    "product_status",
    "price_reference",
    "currency",
    "last_api_update",
)


# --- product snapshot ------------------------------------------------------

def latest_products(rows: DataFrame) -> DataFrame:
    """One row per product code: the latest update wins, then the higher price, then the larger row."""
    return pick_one(
        rows.select(*PRODUCT_COLUMNS).filter(F.col("product_code").isNotNull()),
        ["product_code"],
        order_by=["last_api_update", "price_reference"],
        latest=True,
    )


def merge_product_snapshot(snapshot: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of refined product rows into the snapshot."""
    rows = batch if snapshot is None else snapshot.unionByName(batch.select(*PRODUCT_COLUMNS))
    return latest_products(rows)


# --- product type-2 history ------------------------------------------------

def product_versions(products: DataFrame) -> DataFrame:
    """Distinct (product_code, valid_from) versions with their status and price."""
    v = products.filter(F.col("product_code").isNotNull() & F.col("last_api_update").isNotNull()).select(
        "product_code",
        F.col("last_api_update").alias("valid_from"),
        "product_status",
        "price_reference",
    )
    return pick_one(v, ["product_code", "valid_from"])


def scd2_history(versions: DataFrame) -> DataFrame:
    """Validity intervals: each version is valid until the product's next version.

    The next version is found per (product, time slice) rather than over one
    window per product, so a product with very many versions is still spread
    over many tasks.
    """
    with_next = next_within_key(versions, "product_code", "valid_from", "valid_to")
    return with_next.select(
        "product_code",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "product_status",
        "price_reference",
    )


def merge_scd2(history: DataFrame | None, products: DataFrame) -> DataFrame:
    """Merge new product versions into a stored history, closing the previous current rows.

    Known versions keep their stored attributes; only the products that gain a
    version have their intervals recomputed.
    """
    new = product_versions(products)
    if history is None:
        return scd2_history(new)
    known = history.select("product_code", "valid_from", "product_status", "price_reference")
    added = new.join(known, ["product_code", "valid_from"], "left_anti")
    touched = added.select("product_code").distinct()
    untouched = history.join(touched, "product_code", "left_anti")
    rebuilt = scd2_history(known.join(touched, "product_code", "left_semi").unionByName(added))
    return untouched.unionByName(rebuilt)


# --- restartable merges over landing files ---------------------------------

def merge_pending_files(
    lake: Lake,
    layer: str,
    table: str,
    source: DataFrame,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame:
    """Merge the landing files that ``table`` does not hold yet, exactly once per file.

    The stored table carries ``_through``, the number of the last merge in it,
    and a progress table maps every file to the merge that took it.  Progress is
    stored before the table; on a restart only files of merges up to
    ``_through`` count as done.  Both tables keep their last committed version
    until the next one is complete, so a stop at any point neither loses a
    file nor merges one twice.
    """
    progress = f"{table}_files"
    stored = lake.table(layer, table) if lake.exists(layer, table) else None
    through = (stored.agg(F.max("_through")).first()[0] or 0) if stored is not None else 0
    files = source.select("source_file").distinct()
    pending = source
    if through and lake.exists(layer, progress):
        done = lake.table(layer, progress).filter(F.col("batch_no") <= through)
        files = files.join(done, "source_file", "left_anti")
        pending = source.join(done, "source_file", "left_anti")
        if files.isEmpty():
            return stored.drop("_through")
        files = files.withColumn("batch_no", F.lit(through + 1)).unionByName(done)
    else:
        files = files.withColumn("batch_no", F.lit(through + 1))
    lake.replace(files, layer, progress)
    merged = merge(stored.drop("_through") if stored is not None else None, pending)
    return lake.replace(merged.withColumn("_through", F.lit(through + 1)), layer, table)[0].drop("_through")


HEADER_STATE = ("order_id", "order_date", "customer_id", "seller_id", "source_file", "file_time")


def clean_headers(headers: DataFrame) -> DataFrame:
    """Header rows keyed by normalised order id, values cleaned as in the sales fact."""
    return headers.select(
        normalize("order_id").alias("order_id"),
        parse_date_multi("order_date").alias("order_date"),
        normalize("customer_code").alias("customer_id"),
        normalize("seller_id").alias("seller_id"),
        "source_file",
        "file_time",
    )


def merge_headers(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep per order id the header from the latest file."""
    rows = clean_headers(batch)
    if current is not None:
        rows = current.select(*HEADER_STATE).unionByName(rows)
    return pick_one(rows, ["order_id"], order_by=["file_time", "source_file"], latest=True)


TICKET_STATE = (
    "ticket_id",
    "order_id",
    "customer_id",
    "occurrence_type",
    "severity",
    "ticket_status",
    "created_at",
    "exports",
    "file_time",
)


def merge_tickets(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep per ticket the row of its latest export, counting exports across batches."""
    occ = refined.fact_occurrences(batch, carry=("file_time",)).withColumn("exports", F.lit(1).cast("bigint"))
    rows = occ.select(*TICKET_STATE)
    if current is not None:
        rows = current.select(*TICKET_STATE).unionByName(rows)
    rest = [c for c in TICKET_STATE if c not in ("ticket_id", "file_time", "exports")]
    agg = rows.groupBy("ticket_id").agg(
        F.max(F.struct("file_time", *rest)).alias("_w"), F.sum("exports").alias("exports")
    )
    return agg.select(
        "ticket_id", *[F.col("_w").getField(c).alias(c) for c in rest], "exports", F.col("_w.file_time").alias("file_time")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the final state after every batch has been merged.
# ---------------------------------------------------------------------------
PRODUCT_LATEST_SNAPSHOT_SQL = "WITH " + GOLD_CTES + """
SELECT product_code, product_name, category, subcategory, product_status, price_reference, currency, last_api_update
FROM (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY last_api_update DESC NULLS LAST,
             price_reference DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
             subcategory DESC NULLS LAST, product_status DESC NULLS LAST, currency DESC NULLS LAST) AS rn
      FROM r_dim_products WHERE product_code IS NOT NULL) WHERE rn = 1
"""

PRODUCT_SCD2_HISTORY_SQL = "WITH " + GOLD_CTES + """, v AS (
    SELECT product_code, last_api_update AS valid_from, product_status, price_reference FROM (
        SELECT *, row_number() OVER (PARTITION BY product_code, last_api_update
               ORDER BY product_status NULLS FIRST, price_reference NULLS FIRST) AS rn
        FROM r_dim_products WHERE product_code IS NOT NULL AND last_api_update IS NOT NULL) WHERE rn = 1
)
SELECT product_code, valid_from, lead(valid_from) OVER (PARTITION BY product_code ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY product_code ORDER BY valid_from) IS NULL AS is_current,
       product_status, price_reference
FROM v
"""

INCREMENTAL_HEADERS_MERGE_SQL = """
WITH c AS (
    SELECT upper(trim(order_id, ' ')) AS order_id,
           coalesce(
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END
           ) AS order_date,
           upper(trim(customer_code, ' ')) AS customer_id, upper(trim(seller_id, ' ')) AS seller_id,
           source_file, timezone('UTC', file_time) AS file_time
    FROM order_headers
)
SELECT order_id, order_date, customer_id, seller_id, source_file, file_time FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_time DESC NULLS LAST, source_file DESC NULLS LAST,
           order_date DESC NULLS LAST, customer_id DESC NULLS LAST, seller_id DESC NULLS LAST) AS rn FROM c
) WHERE rn = 1
"""

TICKET_LATEST_STATUS_UPSERT_SQL = "WITH " + GOLD_CTES + """, t AS (
    SELECT * FROM r_occurrences_lineage
)
SELECT ticket_id, order_id, customer_id, occurrence_type, severity, ticket_status, created_at, exports, file_time FROM (
    SELECT *, count(*) OVER (PARTITION BY ticket_id) AS exports,
           row_number() OVER (PARTITION BY ticket_id ORDER BY file_time DESC NULLS LAST, order_id DESC NULLS LAST,
               customer_id DESC NULLS LAST, occurrence_type DESC NULLS LAST, severity DESC NULLS LAST,
               ticket_status DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM t
) WHERE rn = 1
"""
