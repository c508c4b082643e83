"""BI reports over the gold layer.

Each report is a pure function of gold frames (the sales master, the
analytics view, the experience fact, ...).  Aggregations combine map-side
before shuffling, so a hot key (one product, seller or customer holding a
large share of rows) is reduced per partition first; windows only run over
already aggregated, bounded series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import label_missing
from strata.operators import nulls_last, pick_one
from strata.operators.ranking import order_statistics, top_k_with_ties
from strata.plans.gold import GOLD_CTES

SUM_MONEY = "decimal(28,2)"


def net_revenue_by_year_category(view: DataFrame) -> DataFrame:
    """Net revenue and item count per (calendar year, product category)."""
    return view.groupBy("year", "category").agg(
        F.sum("net_revenue").cast(SUM_MONEY).alias("net_revenue"),
        F.count(F.lit(1)).alias("items"),
    )


NET_REVENUE_BY_YEAR_CATEGORY_SQL = "WITH " + GOLD_CTES + """
SELECT year, category, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue, count(*) AS items
FROM g_analytics GROUP BY year, category
"""


# ---------------------------------------------------------------------------
# Helpers shared by the reports
# ---------------------------------------------------------------------------

def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(SUM_MONEY)


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def seller_regions(sellers: DataFrame, locations: DataFrame) -> DataFrame:
    """``(seller_id, region_name)`` exactly as the analytics view assigns regions.

    One seller row per seller id (the smallest), then the location row with the
    lowest state, then region name, for that seller's region code.
    """
    s = sellers.groupBy("seller_id").agg(
        F.min(F.struct(*nulls_last("seller_name", "canal_id", "canal_name", "seller_status", "regional_code", "hire_date"))).alias("v")
    )
    g = locations.groupBy("regional_code").agg(
        F.min(F.struct("uf", "regional_name", "seller_id", "seller_name", "canal_id", "regional_manager")).alias("w")
    )
    return s.join(g, F.col("v.regional_code") == g["regional_code"], "left").select(
        s["seller_id"], F.col("w.regional_name").alias("region_name")
    )


# ---------------------------------------------------------------------------
# Over the analytics view
# ---------------------------------------------------------------------------

def cancellation_rate_by_category(view: DataFrame) -> DataFrame:
    """Share and value of cancelled items per product category."""
    cancelled = F.col("is_cancelled") == 1
    return view.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(cancelled, 1)).alias("cancelled_items"),
        (F.count(F.when(cancelled, 1)) / F.count(F.lit(1))).alias("cancel_rate"),
        F.sum(F.when(cancelled, F.col("total_item_value"))).cast(SUM_MONEY).alias("cancelled_value"),
    )


def revenue_by_region_state(view: DataFrame) -> DataFrame:
    """Net revenue, items and cancellations per (sales region, state)."""
    return view.groupBy("region_name", "state").agg(
        _sum_money("net_revenue").alias("net_revenue"),
        F.count(F.lit(1)).alias("items"),
        F.sum("is_cancelled").cast("bigint").alias("cancelled_items"),
    )


def year_over_year_category_growth(view: DataFrame) -> DataFrame:
    """Net revenue per (category, year) with the previous year's value and the growth."""
    cur = view.filter(F.col("year").isNotNull()).groupBy("category", "year").agg(
        _sum_or_zero("net_revenue").alias("net_revenue")
    )
    prev = cur.select(
        F.col("category").alias("_p_category"),
        (F.col("year") + 1).alias("_p_year"),
        F.col("net_revenue").alias("prev_net_revenue"),
    )
    joined = cur.join(
        prev,
        cur["category"].eqNullSafe(prev["_p_category"]) & (cur["year"] == prev["_p_year"]),
        "left",
    )
    p = F.col("prev_net_revenue")
    return joined.select(
        "category",
        "year",
        "net_revenue",
        "prev_net_revenue",
        F.when(p.isNotNull() & (p != 0), (F.col("net_revenue") - p).cast("double") / p.cast("double")).alias("growth"),
    )


# ---------------------------------------------------------------------------
# Over the sales master
# ---------------------------------------------------------------------------

def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Gross and net value, cancellations, items and distinct orders per order month."""
    return sales.groupBy(_month("order_date").alias("month")).agg(
        _sum_money("total_item_value").alias("gross_value"),
        _sum_money("net_revenue").alias("net_revenue"),
        F.sum("is_cancelled").cast("bigint").alias("cancelled_items"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def cumulative_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Monthly net revenue and its running total within each calendar year.

    The window runs over at most twelve aggregated rows per year.
    """
    monthly = sales.filter(F.col("order_date").isNotNull()).groupBy(
        _month("order_date").alias("month")
    ).agg(_sum_or_zero("net_revenue").alias("net_revenue"))
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_net_revenue", F.sum("net_revenue").over(w))


def customer_first_order_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by first order month, with activity and revenue in each later month.

    The fact is reduced once to one row per customer, month and order, from
    which both the first months and the activity are taken.
    """
    orders = (
        sales.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", _month("order_date").alias("month"), "order_id")
        .agg(F.sum("net_revenue").alias("net_revenue"))
        .checkpoint()
    )
    first = orders.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int")
    return orders.join(first, "customer_id").groupBy("cohort_month", months.alias("months_since")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("order_id").alias("orders"),
        _sum_money("net_revenue").alias("net_revenue"),
    )


def _month_of(c: F.Column) -> F.Column:
    return F.trunc(c, "month")


def repeat_purchase_rate_by_month(sales: DataFrame) -> DataFrame:
    """Customers ordering each month, and the share who had ordered in an earlier month."""
    cm = (
        sales.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", _month("order_date").alias("month"))
        .distinct()
    )
    first = cm.groupBy("customer_id").agg(F.min("month").alias("_first"))
    joined = cm.join(first, "customer_id")
    repeat = F.count(F.when(F.col("month") > F.col("_first"), 1))
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        repeat.alias("repeat_customers"),
        (repeat / F.count(F.lit(1))).alias("repeat_rate"),
    )


def rolling_7day_net_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily net revenue for every calendar day and its trailing seven-day sum.

    Each day's total is spread to itself and the six following days and summed
    back, a distributed alternative to an unpartitioned window.
    """
    days = calendar.select(F.col("date_key").alias("day"))
    daily = sales.groupBy(F.col("order_date").alias("day")).agg(F.sum("net_revenue").alias("_net"))
    on_calendar = days.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("_net"), F.lit(0)).cast(SUM_MONEY).alias("net_revenue")
    )
    spread = on_calendar.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_offset"), "day", "net_revenue"
    ).select(F.date_add("day", F.col("_offset")).alias("day"), "net_revenue")
    rolling = spread.groupBy("day").agg(F.sum("net_revenue").alias("rolling_7d"))
    return on_calendar.join(rolling, "day", "left").select("day", "net_revenue", "rolling_7d")


def seller_performance_scorecard(sales: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Per seller: orders, items, units, values, cancellations and tickets on its orders.

    Totals and ticket counts come from one aggregate per (seller, order)
    joined to the ticket count per order, so the item side is scanned and
    shuffled once and the distinct-order count needs no distinct aggregation.
    """
    per_order = (
        sales.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.sum("quantity").alias("_units"),
            F.sum("total_item_value").alias("_gross"),
            F.sum("net_revenue").alias("_net"),
            F.sum("is_cancelled").alias("_cancelled"),
        )
    )
    per_ticket_order = occurrences.groupBy("order_id").agg(F.count(F.lit(1)).alias("_t"))
    return per_order.join(per_ticket_order, "order_id", "left").groupBy("seller_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("_items").cast("bigint").alias("items"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_gross").cast(SUM_MONEY).alias("gross_value"),
        F.sum("_net").cast(SUM_MONEY).alias("net_revenue"),
        F.sum("_cancelled").cast("bigint").alias("cancelled_items"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("tickets"),
    )


def revenue_by_channel(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Net revenue, items and orders by the selling seller's channel."""
    channel = sellers.groupBy("seller_id").agg(F.min("canal_name").alias("channel_name"))
    joined = sales.join(channel, "seller_id", "left")
    return joined.groupBy("channel_name").agg(
        _sum_money("net_revenue").alias("net_revenue"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def seller_tenure_performance(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales of sellers grouped by the year they were hired."""
    hired = sellers.groupBy("seller_id").agg(F.year(F.min("hire_date")).alias("hire_year"))
    joined = sales.join(hired, "seller_id")
    return joined.groupBy("hire_year").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.count(F.lit(1)).alias("items"),
        _sum_money("net_revenue").alias("net_revenue"),
    )


def customer_revenue_by_segment(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Customers, orders, items and net revenue by CRM segment and company size."""
    c = clients.select("customer_id", "segment", "company_size")
    joined = sales.join(c, "customer_id", "left")
    return joined.groupBy("segment", "company_size").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _sum_money("net_revenue").alias("net_revenue"),
    )


def average_ticket_by_product(sales: DataFrame) -> DataFrame:
    """Average value per unit sold for each product, over valid (live, priced) items."""
    valid = (F.col("is_cancelled") == 0) & (F.col("quantity") > 0) & F.col("total_item_value").isNotNull()
    units = F.sum(F.when(valid, F.col("quantity"))).cast("bigint")
    value = F.sum(F.when(valid, F.col("total_item_value")))
    return sales.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(valid, 1)).alias("valid_items"),
        units.alias("units"),
        (value.cast("double") / units.cast("double")).alias("avg_unit_value"),
    )


def top_products_by_net_revenue(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue in each category, ties kept."""
    category = products.groupBy("product_id").agg(
        F.min(F.struct("product_name", "category", "subcategory", "product_status")).alias("v")
    ).select("product_id", F.col("v.category").alias("category"))
    per_product = (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_sum_or_zero("net_revenue").alias("net_revenue"))
        .join(category, "product_id", "left")
    )
    return top_k_with_ties(per_product, ["category"], "net_revenue", k).select(
        "category", "product_id", "net_revenue", F.col("rank").cast("int").alias("rank")
    )


def top_sellers_per_region(sales: DataFrame, regions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sellers with the highest net revenue in each sales region, ties kept."""
    per_seller = (
        sales.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(_sum_or_zero("net_revenue").alias("net_revenue"), F.count(F.lit(1)).alias("items"))
        .join(regions, "seller_id", "left")
    )
    return top_k_with_ties(per_seller, ["region_name"], "net_revenue", k).select(
        "region_name", "seller_id", "net_revenue", "items", F.col("rank").cast("int").alias("rank")
    )


def freight_share_by_region(sales: DataFrame, regions: DataFrame, logistics: DataFrame) -> DataFrame:
    """Freight relative to net revenue per sales region, each order's freight counted once.

    Items are reduced to one row per (region, order) first; each such row
    carries its order's freight, so one aggregation per region gives orders,
    net revenue and freight from a single pass over the items.
    """
    per_region_order = (
        sales.filter(F.col("order_id").isNotNull())
        .join(regions, "seller_id", "left")
        .groupBy("region_name", "order_id")
        .agg(F.sum("net_revenue").alias("_net"))
    )
    freight_per_order = logistics.groupBy("order_id").agg(F.sum("shipping_cost").alias("_freight"))
    per_region = per_region_order.join(freight_per_order, "order_id", "left").groupBy("region_name").agg(
        F.count(F.lit(1)).alias("orders"),
        _sum_or_zero("_net").alias("net_revenue"),
        _sum_or_zero("_freight").alias("freight"),
    )
    net = F.col("net_revenue")
    return per_region.select(
        "region_name",
        "orders",
        "net_revenue",
        "freight",
        F.when(net != 0, F.col("freight").cast("double") / net.cast("double")).alias("freight_share"),
    )


def order_level_summary(sales: DataFrame, logistics: DataFrame, occurrences: DataFrame) -> DataFrame:
    """One row per order: item totals, freight, delivery dates and ticket count."""
    items = sales.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("units"),
        _sum_money("total_item_value").alias("gross_value"),
        _sum_money("net_revenue").alias("net_revenue"),
        F.sum("is_cancelled").cast("bigint").alias("cancelled_items"),
    )
    deliveries = logistics.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.sum("shipping_cost").alias("_freight"),
        F.min("dispatched_at").alias("first_dispatched_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    tickets = occurrences.groupBy("order_id").agg(F.count(F.lit(1)).alias("_tickets"))
    joined = items.join(deliveries, "order_id", "left").join(tickets, "order_id", "left")
    return joined.select(
        "order_id",
        "items",
        "units",
        "gross_value",
        "net_revenue",
        "cancelled_items",
        F.coalesce(F.col("_deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce(F.col("_freight"), F.lit(0)).cast(SUM_MONEY).alias("freight"),
        "first_dispatched_at",
        "last_delivered_at",
        F.coalesce(F.col("_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
    )


def rfm_customer_scores(sales: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5 by quintile.

    ``as_of`` defaults to the latest order date of the scored rows.  A score is
    1 plus the number of quintile thresholds that a value passes, and the four
    thresholds of each measure are exact order statistics.
    """
    rows = sales.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("is_cancelled") == 0)
    )
    if as_of is None:
        as_of = rows.agg(F.max("order_date")).first()[0]
    per = rows.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        _sum_or_zero("net_revenue").alias("monetary"),
    )
    per = per.checkpoint()
    n = per.count()
    ranks = [-(-n * fifth // 5) for fifth in range(1, 5)]  # rounded up

    def score(c: str, descending: bool = False) -> F.Column:
        out = F.lit(1)
        for bound in order_statistics(per, c, ranks, descending=descending):
            passed = F.col(c) < F.lit(bound) if descending else F.col(c) > F.lit(bound)
            out = out + F.when(passed, 1).otherwise(0)
        return out.cast("int")

    return per.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("recency_days", descending=True).alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )


def tickets_revenue_impact(experience: DataFrame, sales: DataFrame) -> DataFrame:
    """Net revenue of orders that received tickets, per occurrence type."""
    order_revenue = sales.groupBy("order_id").agg(_sum_or_zero("net_revenue").alias("_rev"))
    type_orders = experience.groupBy("occurrence_type", "order_id").agg(
        F.max("is_critical").alias("_critical")
    )
    matched = type_orders.join(order_revenue, "order_id").groupBy("occurrence_type").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("_critical").alias("_critical_orders"),
        F.sum("_rev").cast(SUM_MONEY).alias("net_revenue_at_stake"),
    )
    tickets = experience.groupBy("occurrence_type").agg(F.count_distinct("ticket_id").alias("tickets"))
    joined = tickets.join(matched, "occurrence_type", "left")
    return joined.select(
        "occurrence_type",
        "tickets",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_critical_orders"), F.lit(0)).cast("bigint").alias("critical_orders"),
        "net_revenue_at_stake",
    )


# ---------------------------------------------------------------------------
# Over the customer-experience fact
# ---------------------------------------------------------------------------

def critical_tickets_by_customer(experience: DataFrame) -> DataFrame:
    """Per customer: tickets, critical tickets, their share and the latest ticket time."""
    crit = F.count_distinct(F.when(F.col("is_critical") == 1, F.col("ticket_id")))
    total = F.count_distinct("ticket_id")
    return experience.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        total.alias("tickets"),
        crit.alias("critical_tickets"),
        (crit / total).alias("critical_share"),
        F.max("created_at").alias("last_ticket_at"),
    )


def customer_experience_by_severity(experience: DataFrame) -> DataFrame:
    """Ticket rows, tickets and critical tickets per (type, severity, status)."""
    return experience.groupBy("occurrence_type", "severity", "ticket_status").agg(
        F.count(F.lit(1)).alias("ticket_rows"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.count_distinct(F.when(F.col("is_critical") == 1, F.col("ticket_id"))).alias("critical_tickets"),
    )


# ---------------------------------------------------------------------------
# Over the logistics fact
# ---------------------------------------------------------------------------

def _lead(logistics: DataFrame) -> F.Column:
    return F.datediff(F.to_date("delivered_at"), F.to_date("dispatched_at"))


def delivery_lead_time_by_carrier(logistics: DataFrame) -> DataFrame:
    """Lead time and delay share per carrier over every delivery record."""
    lead = _lead(logistics)
    done = F.col("dispatched_at").isNotNull() & F.col("delivered_at").isNotNull()
    delivered = F.count(F.when(done, 1))
    delayed = F.count(F.when(done & (lead > 3), 1))
    return logistics.groupBy(label_missing("carrier_name").alias("carrier")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        delivered.alias("delivered"),
        F.avg(F.when(done, lead)).alias("avg_lead_days"),
        F.max(lead).alias("max_lead_days"),
        delayed.alias("delayed"),
        F.when(delivered > 0, delayed / delivered).alias("delayed_share"),
    )


def delayed_share_by_mode_month(logistics: DataFrame) -> DataFrame:
    """Monthly share of delayed deliveries per shipping mode (undelivered count as on time)."""
    lead = _lead(logistics)
    delayed = F.count(F.when(lead > 3, 1))
    return logistics.filter(F.col("dispatched_at").isNotNull()).groupBy(
        label_missing("shipping_mode").alias("mode"),
        F.trunc(F.to_date("dispatched_at"), "month").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("delivered_at").isNotNull(), 1)).alias("delivered"),
        delayed.alias("delayed"),
        (delayed / F.count(F.lit(1))).alias("delayed_share"),
    )


AGING_BUCKETS = ("0-3", "4-7", "8-15", "16-30", "31+")


def undelivered_orders_aging(logistics: DataFrame, as_of=None) -> DataFrame:
    """Age buckets of shipments dispatched but not delivered, every bucket present."""
    if as_of is None:
        as_of = logistics.agg(F.max(F.to_date("dispatched_at"))).first()[0]
    open_ = logistics.filter(F.col("dispatched_at").isNotNull() & F.col("delivered_at").isNull())
    days = F.datediff(F.lit(as_of), F.to_date("dispatched_at"))
    bucket = (
        F.when(days <= 3, "0-3").when(days <= 7, "4-7").when(days <= 15, "8-15").when(days <= 30, "16-30").otherwise("31+")
    )
    agg = open_.withColumn("_days", days).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("_shipments"),
        F.count_distinct("order_id").alias("_orders"),
        F.max("_days").alias("oldest_days"),
    )
    spark = logistics.sparkSession
    buckets = spark.createDataFrame([(b,) for b in AGING_BUCKETS], "bucket string")
    return buckets.join(agg, "bucket", "left").select(
        "bucket",
        F.coalesce(F.col("_shipments"), F.lit(0)).cast("bigint").alias("shipments"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.col("oldest_days").cast("int").alias("oldest_days"),
    )


# ---------------------------------------------------------------------------
# Over refined sales and products
# ---------------------------------------------------------------------------

def list_prices(products: DataFrame) -> DataFrame:
    """One list price per product code: the latest update wins, then the higher price."""
    return pick_one(
        products.select("product_code", "last_api_update", "price_reference"),
        ["product_code"],
        order_by=["last_api_update", "price_reference"],
        latest=True,
    ).select("product_code", F.col("price_reference").alias("list_price"))


def price_deviation_vs_list(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Selling unit price against the catalogue list price, per product.

    Items are counted per product and price before they meet the catalogue.
    """
    lp = list_prices(products).filter(F.col("list_price") > 0)
    priced = (
        sales.filter(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("_items"))
    )
    matched = priced.join(lp, priced["product_id"] == lp["product_code"])
    over = F.abs(F.col("unit_price") - F.col("list_price")) * 10 > F.col("list_price")
    dev = (F.col("unit_price").cast("double") - F.col("list_price").cast("double")) / F.col("list_price").cast("double")
    return matched.withColumn("_dev", dev).groupBy("product_id").agg(
        F.sum("_items").alias("items"),
        (F.sum(F.col("_dev") * F.col("_items")) / F.sum("_items")).alias("avg_deviation"),
        F.max(F.abs("_dev")).alias("max_abs_deviation"),
        F.sum(F.when(over, F.col("_items")).otherwise(0)).alias("items_over_10pct"),
    )


def item_total_mismatch_check(sales: DataFrame) -> DataFrame:
    """Items whose total differs from quantity times unit price by more than 0.01."""
    rows = sales.filter(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_item_value").isNotNull()
    )
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(29,2)")
    return (
        rows.withColumn("expected_value", expected)
        .withColumn("difference", (F.col("total_item_value") - F.col("expected_value")).cast("decimal(30,2)"))
        .filter(F.abs("difference") > F.lit(0.01))
        .select("order_id", "product_id", "quantity", "unit_price", "total_item_value", "expected_value", "difference")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, over the gold CTEs.
# ---------------------------------------------------------------------------

_REGIONS_CTE = """, rep_seller_region AS (
    SELECT s.seller_id, g.regional_name AS region_name
    FROM g_sellers_one s LEFT JOIN g_locations_one g ON s.regional_code = g.regional_code
)"""

CANCELLATION_RATE_BY_CATEGORY_SQL = "WITH " + GOLD_CTES + """
SELECT category, count(*) AS items, count(*) FILTER (WHERE is_cancelled = 1) AS cancelled_items,
       CAST(count(*) FILTER (WHERE is_cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate,
       CAST(sum(CASE WHEN is_cancelled = 1 THEN total_item_value END) AS DECIMAL(28,2)) AS cancelled_value
FROM g_analytics GROUP BY category
"""

REVENUE_BY_REGION_STATE_SQL = "WITH " + GOLD_CTES + """
SELECT region_name, state, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue, count(*) AS items,
       CAST(sum(is_cancelled) AS BIGINT) AS cancelled_items
FROM g_analytics GROUP BY region_name, state
"""

YEAR_OVER_YEAR_CATEGORY_GROWTH_SQL = "WITH " + GOLD_CTES + """, cy AS (
    SELECT category, year, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS net_revenue
    FROM g_analytics WHERE year IS NOT NULL GROUP BY category, year
)
SELECT a.category, a.year, a.net_revenue, b.net_revenue AS prev_net_revenue,
       CASE WHEN b.net_revenue IS NOT NULL AND b.net_revenue <> 0
            THEN (CAST(a.net_revenue AS DOUBLE) - CAST(b.net_revenue AS DOUBLE)) / CAST(b.net_revenue AS DOUBLE) END AS growth
FROM cy a LEFT JOIN cy b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
"""

MONTHLY_REVENUE_TREND_SQL = "WITH " + GOLD_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(total_item_value) AS DECIMAL(28,2)) AS gross_value,
       CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(sum(is_cancelled) AS BIGINT) AS cancelled_items, count(*) AS items,
       count(DISTINCT order_id) AS orders
FROM g_sales_master GROUP BY 1
"""

CUMULATIVE_REVENUE_BY_MONTH_SQL = "WITH " + GOLD_CTES + """, m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS net_revenue
    FROM g_sales_master WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT month, net_revenue,
       CAST(sum(net_revenue) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(38,2)) AS cumulative_net_revenue
FROM m
"""

CUSTOMER_FIRST_ORDER_COHORTS_SQL = "WITH " + GOLD_CTES + """, r AS (
    SELECT * FROM g_sales_master WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM r GROUP BY customer_id
)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', r.order_date) AS DATE)) AS INTEGER) AS months_since,
       count(DISTINCT r.customer_id) AS active_customers, count(DISTINCT r.order_id) AS orders,
       CAST(sum(r.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM r JOIN c USING (customer_id) GROUP BY 1, 2
"""

REPEAT_PURCHASE_RATE_BY_MONTH_SQL = "WITH " + GOLD_CTES + """, cm AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM g_sales_master WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT customer_id, min(month) AS first_month FROM cm GROUP BY customer_id)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE month > first_month) AS repeat_customers,
       CAST(count(*) FILTER (WHERE month > first_month) AS DOUBLE) / count(*) AS repeat_rate
FROM cm JOIN f USING (customer_id) GROUP BY month
"""

ROLLING_7DAY_NET_REVENUE_SQL = "WITH " + GOLD_CTES + """, d AS (
    SELECT c.date_key AS day, CAST(coalesce(sum(f.net_revenue), 0) AS DECIMAL(28,2)) AS net_revenue
    FROM g_dim_calendar c LEFT JOIN g_sales_master f ON f.order_date = c.date_key GROUP BY c.date_key
)
SELECT day, net_revenue,
       CAST(sum(net_revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS rolling_7d
FROM d
"""

SELLER_PERFORMANCE_SCORECARD_SQL = "WITH " + GOLD_CTES + """, r AS (
    SELECT * FROM g_sales_master WHERE seller_id IS NOT NULL
), t AS (
    SELECT so.seller_id, count(*) AS tickets
    FROM (SELECT DISTINCT seller_id, order_id FROM r) so JOIN r_fact_occurrences o ON o.order_id = so.order_id
    GROUP BY so.seller_id
)
SELECT r.seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_item_value) AS DECIMAL(28,2)) AS gross_value,
       CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(sum(is_cancelled) AS BIGINT) AS cancelled_items,
       CAST(coalesce(any_value(t.tickets), 0) AS BIGINT) AS tickets
FROM r LEFT JOIN t USING (seller_id) GROUP BY r.seller_id
"""

REVENUE_BY_CHANNEL_SQL = "WITH " + GOLD_CTES + """, ch AS (
    SELECT seller_id, min(canal_name) AS channel_name FROM r_dim_sellers GROUP BY seller_id
)
SELECT ch.channel_name, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue, count(*) AS items,
       count(DISTINCT f.order_id) AS orders
FROM g_sales_master f LEFT JOIN ch USING (seller_id) GROUP BY ch.channel_name
"""

SELLER_TENURE_PERFORMANCE_SQL = "WITH " + GOLD_CTES + """, h AS (
    SELECT seller_id, CAST(year(min(hire_date)) AS INTEGER) AS hire_year FROM r_dim_sellers GROUP BY seller_id
)
SELECT h.hire_year, count(DISTINCT f.seller_id) AS sellers, count(*) AS items,
       CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM g_sales_master f JOIN h USING (seller_id) GROUP BY h.hire_year
"""

CUSTOMER_REVENUE_BY_SEGMENT_SQL = "WITH " + GOLD_CTES + """
SELECT c.segment, c.company_size, count(DISTINCT f.customer_id) AS customers,
       count(DISTINCT f.order_id) AS orders, count(*) AS items,
       CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM g_sales_master f LEFT JOIN r_dim_clients c USING (customer_id) GROUP BY c.segment, c.company_size
"""

AVERAGE_TICKET_BY_PRODUCT_SQL = "WITH " + GOLD_CTES + """, v AS (
    SELECT *, (is_cancelled = 0 AND quantity > 0 AND total_item_value IS NOT NULL) AS ok
    FROM g_sales_master WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) AS items, count(*) FILTER (WHERE ok) AS valid_items,
       CAST(sum(quantity) FILTER (WHERE ok) AS BIGINT) AS units,
       CAST(sum(total_item_value) FILTER (WHERE ok) AS DOUBLE) / CAST(sum(quantity) FILTER (WHERE ok) AS DOUBLE) AS avg_unit_value
FROM v GROUP BY product_id
"""

TOP_PRODUCTS_BY_NET_REVENUE_SQL = "WITH " + GOLD_CTES + """, pp AS (
    SELECT p.category, f.product_id, CAST(coalesce(sum(f.net_revenue), 0) AS DECIMAL(28,2)) AS net_revenue
    FROM g_sales_master f LEFT JOIN g_products_one p USING (product_id)
    WHERE f.product_id IS NOT NULL GROUP BY p.category, f.product_id
)
SELECT * FROM (
    SELECT category, product_id, net_revenue,
           CAST(rank() OVER (PARTITION BY category ORDER BY net_revenue DESC) AS INTEGER) AS rank FROM pp
) WHERE rank <= 10
"""

TOP_SELLERS_PER_REGION_SQL = "WITH " + GOLD_CTES + _REGIONS_CTE + """, ps AS (
    SELECT r.region_name, f.seller_id, CAST(coalesce(sum(f.net_revenue), 0) AS DECIMAL(28,2)) AS net_revenue,
           count(*) AS items
    FROM g_sales_master f LEFT JOIN rep_seller_region r USING (seller_id)
    WHERE f.seller_id IS NOT NULL GROUP BY r.region_name, f.seller_id
)
SELECT * FROM (
    SELECT region_name, seller_id, net_revenue, items,
           CAST(rank() OVER (PARTITION BY region_name ORDER BY net_revenue DESC) AS INTEGER) AS rank FROM ps
) WHERE rank <= 5
"""

FREIGHT_SHARE_BY_REGION_SQL = "WITH " + GOLD_CTES + _REGIONS_CTE + """, i AS (
    SELECT r.region_name, f.* FROM g_sales_master f LEFT JOIN rep_seller_region r USING (seller_id)
    WHERE f.order_id IS NOT NULL
), fo AS (
    SELECT order_id, sum(shipping_cost) AS freight FROM r_fact_logistics GROUP BY order_id
), rf AS (
    SELECT ro.region_name, CAST(coalesce(sum(fo.freight), 0) AS DECIMAL(28,2)) AS freight
    FROM (SELECT DISTINCT region_name, order_id FROM i) ro LEFT JOIN fo USING (order_id) GROUP BY ro.region_name
), rv AS (
    SELECT region_name, count(DISTINCT order_id) AS orders,
           CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS net_revenue
    FROM i GROUP BY region_name
)
SELECT rv.region_name, rv.orders, rv.net_revenue, rf.freight,
       CASE WHEN rv.net_revenue <> 0 THEN CAST(rf.freight AS DOUBLE) / CAST(rv.net_revenue AS DOUBLE) END AS freight_share
FROM rv LEFT JOIN rf ON rv.region_name IS NOT DISTINCT FROM rf.region_name
"""

ORDER_LEVEL_SUMMARY_SQL = "WITH " + GOLD_CTES + """, it AS (
    SELECT order_id, count(*) AS items, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(total_item_value) AS DECIMAL(28,2)) AS gross_value,
           CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue,
           CAST(sum(is_cancelled) AS BIGINT) AS cancelled_items
    FROM g_sales_master WHERE order_id IS NOT NULL GROUP BY order_id
), dl AS (
    SELECT order_id, count(*) AS deliveries, sum(shipping_cost) AS freight,
           min(dispatched_at) AS first_dispatched_at, max(delivered_at) AS last_delivered_at
    FROM r_fact_logistics GROUP BY order_id
), tk AS (SELECT order_id, count(*) AS tickets FROM r_fact_occurrences GROUP BY order_id)
SELECT it.*, coalesce(dl.deliveries, 0) AS deliveries,
       CAST(coalesce(dl.freight, 0) AS DECIMAL(28,2)) AS freight,
       dl.first_dispatched_at, dl.last_delivered_at, coalesce(tk.tickets, 0) AS tickets
FROM it LEFT JOIN dl USING (order_id) LEFT JOIN tk USING (order_id)
"""

RFM_CUSTOMER_SCORES_SQL = "WITH " + GOLD_CTES + """, r AS (
    SELECT * FROM g_sales_master WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND is_cancelled = 0
), p AS (
    SELECT customer_id,
           CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM r)) AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS frequency,
           CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS monetary
    FROM r GROUP BY customer_id
), n AS (SELECT count(*) AS n FROM p)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM p
"""

TICKETS_REVENUE_IMPACT_SQL = "WITH " + GOLD_CTES + """, orev AS (
    SELECT order_id, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS rev FROM g_sales_master GROUP BY order_id
), to_ AS (
    SELECT occurrence_type, order_id, max(is_critical) AS crit FROM g_customer_experience GROUP BY occurrence_type, order_id
), m AS (
    SELECT occurrence_type, count(*) AS orders, CAST(sum(crit) AS BIGINT) AS critical_orders,
           CAST(sum(rev) AS DECIMAL(28,2)) AS net_revenue_at_stake
    FROM to_ JOIN orev USING (order_id) GROUP BY occurrence_type
), t AS (SELECT occurrence_type, count(DISTINCT ticket_id) AS tickets FROM g_customer_experience GROUP BY occurrence_type)
SELECT t.occurrence_type, t.tickets, coalesce(m.orders, 0) AS orders,
       coalesce(m.critical_orders, 0) AS critical_orders, m.net_revenue_at_stake
FROM t LEFT JOIN m USING (occurrence_type)
"""

CRITICAL_TICKETS_BY_CUSTOMER_SQL = "WITH " + GOLD_CTES + """
SELECT customer_id, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT CASE WHEN is_critical = 1 THEN ticket_id END) AS critical_tickets,
       CAST(count(DISTINCT CASE WHEN is_critical = 1 THEN ticket_id END) AS DOUBLE) / count(DISTINCT ticket_id) AS critical_share,
       max(created_at) AS last_ticket_at
FROM g_customer_experience WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_EXPERIENCE_BY_SEVERITY_SQL = "WITH " + GOLD_CTES + """
SELECT occurrence_type, severity, ticket_status, count(*) AS ticket_rows, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT CASE WHEN is_critical = 1 THEN ticket_id END) AS critical_tickets
FROM g_customer_experience GROUP BY occurrence_type, severity, ticket_status
"""

DELIVERY_LEAD_TIME_BY_CARRIER_SQL = "WITH " + GOLD_CTES + """, l AS (
    SELECT coalesce(nullif(trim(carrier_name, ' '), ''), 'NÃO INFORMADO') AS carrier,
           dispatched_at IS NOT NULL AND delivered_at IS NOT NULL AS done,
           CAST(date_diff('day', CAST(dispatched_at AS DATE), CAST(delivered_at AS DATE)) AS INTEGER) AS lead
    FROM r_fact_logistics
)
SELECT carrier, count(*) AS deliveries, count(*) FILTER (WHERE done) AS delivered,
       avg(lead) FILTER (WHERE done) AS avg_lead_days, max(lead) AS max_lead_days,
       count(*) FILTER (WHERE done AND lead > 3) AS delayed,
       CASE WHEN count(*) FILTER (WHERE done) > 0
            THEN CAST(count(*) FILTER (WHERE done AND lead > 3) AS DOUBLE) / count(*) FILTER (WHERE done) END AS delayed_share
FROM l GROUP BY carrier
"""

DELAYED_SHARE_BY_MODE_MONTH_SQL = "WITH " + GOLD_CTES + """, l AS (
    SELECT coalesce(nullif(trim(shipping_mode, ' '), ''), 'NÃO INFORMADO') AS mode,
           CAST(date_trunc('month', CAST(dispatched_at AS DATE)) AS DATE) AS month, delivered_at,
           date_diff('day', CAST(dispatched_at AS DATE), CAST(delivered_at AS DATE)) AS lead
    FROM r_fact_logistics WHERE dispatched_at IS NOT NULL
)
SELECT mode, month, count(*) AS deliveries, count(delivered_at) AS delivered,
       count(*) FILTER (WHERE lead > 3) AS delayed,
       CAST(count(*) FILTER (WHERE lead > 3) AS DOUBLE) / count(*) AS delayed_share
FROM l GROUP BY mode, month
"""

UNDELIVERED_ORDERS_AGING_SQL = "WITH " + GOLD_CTES + """, o AS (
    SELECT order_id,
           CAST(date_diff('day', CAST(dispatched_at AS DATE),
                (SELECT max(CAST(dispatched_at AS DATE)) FROM r_fact_logistics)) AS INTEGER) AS d
    FROM r_fact_logistics WHERE dispatched_at IS NOT NULL AND delivered_at IS NULL
), b AS (
    SELECT CASE WHEN d <= 3 THEN '0-3' WHEN d <= 7 THEN '4-7' WHEN d <= 15 THEN '8-15'
                WHEN d <= 30 THEN '16-30' ELSE '31+' END AS bucket, order_id, d FROM o
), k AS (SELECT * FROM (VALUES ('0-3'), ('4-7'), ('8-15'), ('16-30'), ('31+')) t(bucket))
SELECT k.bucket, count(b.bucket) AS shipments, count(DISTINCT b.order_id) AS orders, max(b.d) AS oldest_days
FROM k LEFT JOIN b USING (bucket) GROUP BY k.bucket
"""

PRICE_DEVIATION_VS_LIST_SQL = "WITH " + GOLD_CTES + """, lp AS (
    SELECT product_code, price_reference AS list_price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY last_api_update DESC NULLS LAST,
               price_reference DESC NULLS LAST) AS rn FROM r_dim_products) WHERE rn = 1
), m AS (
    SELECT s.product_id, (CAST(s.unit_price AS DOUBLE) - CAST(lp.list_price AS DOUBLE)) / CAST(lp.list_price AS DOUBLE) AS dev,
           abs(s.unit_price - lp.list_price) * 10 > lp.list_price AS far
    FROM r_fact_sales s JOIN lp ON s.product_id = lp.product_code
    WHERE lp.list_price > 0 AND s.unit_price IS NOT NULL
)
SELECT product_id, count(*) AS items, avg(dev) AS avg_deviation, max(abs(dev)) AS max_abs_deviation,
       count(*) FILTER (WHERE far) AS items_over_10pct
FROM m GROUP BY product_id
"""

ITEM_TOTAL_MISMATCH_CHECK_SQL = "WITH " + GOLD_CTES + """, e AS (
    SELECT order_id, product_id, quantity, unit_price, total_item_value,
           CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(29,2)) AS expected_value
    FROM r_fact_sales WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_item_value IS NOT NULL
)
SELECT *, CAST(total_item_value - expected_value AS DECIMAL(30,2)) AS difference FROM e
WHERE abs(total_item_value - expected_value) > 0.01
"""


def carrier_cost_by_month(logistics: DataFrame) -> DataFrame:
    """Freight per carrier and dispatch month: deliveries, priced deliveries, total and mean cost.

    Deliveries without a readable cost (blank, ``gratis``, comma decimals)
    are counted but not priced, so the mean is over priced deliveries only.
    """
    return logistics.filter(F.col("dispatched_at").isNotNull()).groupBy(
        label_missing("carrier_name").alias("carrier"),
        F.trunc(F.to_date("dispatched_at"), "month").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("shipping_cost").alias("priced"),
        _sum_money("shipping_cost").alias("freight"),
        F.avg(F.col("shipping_cost").cast("double")).alias("avg_cost"),
    )


CARRIER_COST_BY_MONTH_SQL = "WITH " + GOLD_CTES + """
SELECT coalesce(nullif(trim(carrier_name, ' '), ''), 'NÃO INFORMADO') AS carrier,
       CAST(date_trunc('month', CAST(dispatched_at AS DATE)) AS DATE) AS month,
       count(*) AS deliveries, count(shipping_cost) AS priced,
       CAST(sum(shipping_cost) AS DECIMAL(28,2)) AS freight, avg(CAST(shipping_cost AS DOUBLE)) AS avg_cost
FROM r_fact_logistics WHERE dispatched_at IS NOT NULL GROUP BY 1, 2
"""
