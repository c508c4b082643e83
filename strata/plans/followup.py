"""Figures that follow sales and tickets through late files, corrections and later versions.

Freight per item, the catalogue version of a sale's date, month-end figures as
they became known month by month, the daily ticket backlog and the sales that
depend on each landing file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fill_null, net_amount, normalize, parse_date_multi, parse_decimal
from strata.functions.kpi import CANCELLED
from strata.functions.text import MISSING_LABEL
from strata.operators import union_all
from strata.plans import refined
from strata.plans.refined import REFINED_CTES

SUM_MONEY = "decimal(28,2)"
TICKET_CLOSED = "FECHADO"


def _net_revenue() -> F.Column:
    """Net revenue of a raw item row, as in the sales fact."""
    return net_amount(parse_decimal("total_item"), fill_null(normalize("item_status"), MISSING_LABEL), CANCELLED)


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)


def freight_allocated_to_items(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each item's part of its order's freight, in proportion to its value.

    Parts are whole cents and add up to the freight of the order: each is the
    difference of two running shares cut to cents.  Missing and negative values
    weigh nothing; an order without any weight is shared equally.
    """
    freight = (
        refined.fact_logistics(deliveries)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg((F.sum("shipping_cost") * 100).cast("decimal(18,0)").alias("_cents"))
        .filter(F.col("_cents") != 0)
    )
    rows = items.select(
        normalize("order_id").alias("order_id"),
        F.col("line_no").cast("int").alias("line_no"),
        normalize("product_code").alias("product_id"),
        parse_decimal("total_item").alias("total_item_value"),
    ).join(freight, "order_id", "left")
    value = F.greatest(F.coalesce(F.col("total_item_value"), F.lit(0)) * 100, F.lit(0)).cast("decimal(18,0)")
    # Rows without freight stand apart, so that a frequent order id without deliveries fills no window.
    apart = F.when(F.col("_cents").isNull(), F.xxhash64("line_no", "product_id", "total_item_value"))
    # One order for all sums, so that rows are sorted once.
    order = Window.partitionBy("order_id", "_apart").orderBy("line_no")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighed = (
        rows.withColumns({"_value": value, "_apart": apart})
        .withColumn("_weight", F.when(F.sum("_value").over(whole) == 0, 1).otherwise(F.col("_value")).cast("decimal(18,0)"))
        .withColumn("_total", F.sum("_weight").over(whole).cast("decimal(19,0)"))
        .withColumn("_upto", F.sum("_weight").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(19,0)"))
    )
    cents = F.expr("(_cents * _upto) div _total - (_cents * (_upto - _weight)) div _total")
    freight = F.coalesce(cents.cast("decimal(26,0)") / 100, F.lit(0)).cast(SUM_MONEY).alias("freight")
    return weighed.select("order_id", "line_no", "product_id", "total_item_value", freight)


def sales_with_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with the status and list price that the catalogue had on its order date.

    Versions become date ranges that do not overlap, so a sale meets one at most.
    """
    versions = (
        products.filter(F.col("product_code").isNotNull() & F.col("last_api_update").isNotNull())
        .groupBy("product_code", F.to_date("last_api_update").alias("_from"))
        .agg(F.max(F.struct("last_api_update", "price_reference", "product_status")).alias("_version"))
        .withColumn("_until", F.lead("_from").over(Window.partitionBy("product_code").orderBy("_from")))
    )
    in_force = (
        (F.col("product_id") == F.col("product_code"))
        & (F.col("order_date") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("order_date") < F.col("_until")))
    )
    return sales.join(versions, in_force, "left").select(
        "order_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        F.col("_version.last_api_update").alias("version_from"),
        F.col("_version.product_status").alias("product_status"),
        F.col("_version.price_reference").alias("list_price"),
    )


def month_close_restatement(items: DataFrame, headers: DataFrame) -> DataFrame:
    """How each order month's net revenue grew as late items and headers landed.

    An item counts from the month in which both it and the first header that
    dates its order had landed.
    """
    dated = (
        headers.select("order_id", "file_time", parse_date_multi("order_date").alias("_date"))
        .filter(F.col("_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("file_time", "_date")).alias("_header"))
    )
    known = F.trunc(F.greatest("file_time", "_header.file_time"), "month")
    month = F.trunc("_header._date", "month")
    steps = (
        items.select("order_id", "file_time", _net_revenue().alias("_net"))
        .join(dated, "order_id")
        .groupBy(month.alias("month"), F.greatest(F.months_between(known, month), F.lit(0)).cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("items_added"), _sum_or_zero("_net").alias("_added"))
    )
    # one row per month and delay: short series
    whole = Window.partitionBy("month")
    so_far = whole.orderBy("months_after").rowsBetween(Window.unboundedPreceding, 0)
    final = F.col("final_net_revenue")
    return steps.select(
        "month",
        "months_after",
        "items_added",
        F.sum("_added").over(so_far).cast("decimal(38,2)").alias("known_net_revenue"),
        F.sum("_added").over(whole).cast(SUM_MONEY).alias("final_net_revenue"),
    ).withColumn("known_share", F.when(final != 0, F.col("known_net_revenue").cast("double") / final.cast("double")))


def open_ticket_backlog_daily(tickets: DataFrame, closed_status: str = TICKET_CLOSED) -> DataFrame:
    """Tickets opened, closed, reopened and open at the end of each day.

    A ticket's state at the end of a day is that of its latest file so far: it
    is closed when one of the file's rows says so.
    """
    exports = refined.fact_occurrences(tickets, carry=("file_time",))
    is_closed = F.coalesce(F.col("ticket_status") == closed_status, F.lit(False))
    states = (
        exports.groupBy("ticket_id", "file_time")
        .agg(F.max(is_closed).alias("_closed"))
        .groupBy("ticket_id", F.to_date("file_time").alias("day"))
        .agg(F.max_by("_closed", "file_time").alias("_closed"))
        .withColumn("_before", F.lag("_closed").over(Window.partitionBy("ticket_id").orderBy("day")))
    )
    first, was_closed = F.col("_before").isNull(), F.coalesce(F.col("_before"), F.lit(False))
    changes = states.groupBy("day").agg(
        F.count_if(first).alias("opened"),
        F.count_if(F.col("_closed") & ~was_closed).alias("closed"),
        F.count_if(~F.col("_closed") & was_closed).alias("reopened"),
    )
    days = changes.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    # one row per calendar day: a short series
    balance = F.col("opened") + F.col("reopened") - F.col("closed")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "day", "left").fillna(0).withColumn("open_tickets", F.sum(balance).over(upto))


def _file_impact(table: str, rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Impact of the files in ``rows (source_file, _key)`` on ``sales`` counted per ``_key``."""
    links = rows.filter(F.col("_key").isNotNull()).distinct()
    files = links.groupBy("_key").agg(F.count(F.lit(1)).alias("_files"))
    reached = links.join(sales.join(files, "_key"), "_key").groupBy("source_file").agg(
        F.sum("_sales").alias("sales"),
        F.sum(F.when(F.col("_files") == 1, F.col("_sales")).otherwise(0)).alias("sole_sales"),
        F.count_distinct("_order").alias("orders"),
        _sum_or_zero("_net").alias("net_revenue"),
    )
    sizes = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_rows"))
    return sizes.join(reached, "source_file", "left").fillna(0).select(
        F.lit(table).alias("table_name"), "source_file", "file_rows", "sales", "sole_sales", "orders", "net_revenue"
    )


def landing_file_impact(items: DataFrame, headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per landing file, the sales that depend on it and those that depend on no other file of its table.

    A sale depends on the file of its own row, on the files with a header of
    its order id as given, and on those with a delivery of its cleaned order id.
    """
    rows = items.select("source_file", "order_id", normalize("order_id").alias("_order"), _net_revenue().alias("_net"))

    def per_order(key: str) -> DataFrame:
        return rows.groupBy(F.col(key).alias("_key"), "_order").agg(
            F.count(F.lit(1)).alias("_sales"), F.sum("_net").alias("_net")
        )

    own = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.count(F.lit(1)).alias("sales"),
        F.count(F.lit(1)).alias("sole_sales"),
        F.count_distinct("_order").alias("orders"),
        _sum_or_zero("_net").alias("net_revenue"),
    )
    return union_all(
        own.select(F.lit("order_items").alias("table_name"), "*"),
        _file_impact("order_headers", headers.select("source_file", F.col("order_id").alias("_key")), per_order("order_id")),
        _file_impact(
            "deliveries", deliveries.select("source_file", normalize("order_ref").alias("_key")), per_order("_order")
        ),
    )


# Reference SQL (DuckDB).
SALES_WITH_PRODUCT_VERSION_SQL = "WITH " + REFINED_CTES + """, v AS (
    SELECT product_code, last_api_update, product_status, price_reference FROM r_dim_products
    WHERE product_code IS NOT NULL AND last_api_update IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_code, last_api_update
                               ORDER BY price_reference DESC NULLS LAST, product_status DESC NULLS LAST) = 1
)
SELECT s.order_id, s.order_date, s.product_id, s.quantity, s.unit_price,
       v.last_api_update AS version_from, v.product_status, v.price_reference AS list_price
FROM r_fact_sales s ASOF LEFT JOIN v
  ON s.product_id = v.product_code AND CAST(s.order_date + 1 AS TIMESTAMP) > CAST(v.last_api_update AS TIMESTAMP)
"""

_RAW_SALES_SQL = """
    SELECT order_id, source_file, file_time, upper(trim(order_id, ' ')) AS clean_id,
           CASE WHEN coalesce(upper(trim(item_status, ' ')), '') = 'CANCELADO' THEN 0
                WHEN regexp_full_match(trim(total_item, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN CAST(trim(total_item, ' ') AS DECIMAL(18,2)) END AS net
    FROM order_items
"""

LANDING_FILE_IMPACT_SQL = "WITH s AS (SELECT row_number() OVER () AS id, * FROM (" + _RAW_SALES_SQL + """)), links AS (
    SELECT 'order_items' AS table_name, source_file, id FROM s
    UNION SELECT 'order_headers', h.source_file, s.id FROM s JOIN order_headers h USING (order_id)
    UNION SELECT 'deliveries', d.source_file, s.id FROM s JOIN deliveries d ON upper(trim(d.order_ref, ' ')) = s.clean_id
), counted AS (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS files FROM links), sizes AS (
    SELECT 'order_items' AS table_name, source_file, count(*) AS file_rows FROM order_items GROUP BY source_file
    UNION ALL SELECT 'order_headers', source_file, count(*) FROM order_headers GROUP BY source_file
    UNION ALL SELECT 'deliveries', source_file, count(*) FROM deliveries GROUP BY source_file
)
SELECT table_name, sizes.source_file, any_value(file_rows) AS file_rows, count(s.id) AS sales,
       count(*) FILTER (WHERE files = 1) AS sole_sales, count(DISTINCT clean_id) AS orders,
       CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net_revenue
FROM sizes LEFT JOIN counted USING (table_name, source_file) LEFT JOIN s USING (id)
GROUP BY table_name, sizes.source_file
"""
