"""Runnable jobs: each takes a Spark session and the folder of landing exports.

Builder jobs write their table into the lake (``Lake.for_sources``: a folder
below the cluster's shared ``spark.checkpoint.dir``) and return the stored
table.  Report jobs compose the model lazily and return the report frame;
point the same report functions at stored gold tables to run them on a
refreshed lake instead.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from strata.lake import Lake
from strata.plans import approx, audits, basket, cube, drift, entities, followup, gold, incremental, keys, layout, ml, quality, recommend, refined, reports, spelling
from strata.plans.by_load import IncrementalRefresh, landed_on_weekday
from strata.plans.gates import GatedRefresh
from strata.plans.model import SalesModel
from strata.plans.refresh import CLUSTER_BY, LayeredRefresh
from strata.session import checkpoint_root, ensure_utc
from strata.sources import EXPORT_TABLES, Exports, LandingFiles, detect_delimiters

MONDAY = 2  # as Spark counts the days of a week, from Sunday


def _model(spark: SparkSession, source_dir: str) -> SalesModel:
    ensure_utc(spark)
    return SalesModel.from_sources(spark, source_dir)


def _store(spark: SparkSession, source_dir: str, df: DataFrame, layer: str, table: str) -> DataFrame:
    lake = Lake.for_sources(spark, source_dir)
    stored, _ = lake.replace(df, layer, table, CLUSTER_BY.get(table, ()))
    return stored


# --- landing files ---------------------------------------------------------

def publish_landing_files(
    spark: SparkSession, source_dir: str, prefix: str = "strata", root: str | None = None
) -> DataFrame:
    """Load a folder of CSV, workbook, JSON and text files through all layers and publish the view.

    BI tools find the result as ``<prefix>_gold.vw_analytics_master``.  Tables
    are stored below ``root``, by default where :meth:`Lake.for_sources` keeps them.
    """
    ensure_utc(spark)
    lake = Lake(spark, root or Lake.for_sources(spark, source_dir).root, prefix)
    LayeredRefresh(spark, lake, LandingFiles(spark, source_dir)).run()
    return spark.table(lake.name("gold", "vw_analytics_master"))


# --- sources ---------------------------------------------------------------

def detect_csv_delimiters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landing CSV file's delimiter, from its first line."""
    return detect_delimiters(Exports(spark, source_dir).landing_lines)


def read_seller_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller registry rows from both seller CSV files."""
    return _model(spark, source_dir).seller_rows


def read_regions_pipe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the legacy regions pipe file."""
    return _model(spark, source_dir).region_rows


def ingest_landing_to_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landing source into its raw table and list the row counts."""
    ensure_utc(spark)
    lake = Lake.for_sources(spark, source_dir)
    return LayeredRefresh(spark, lake, Exports(spark, source_dir)).ingest_raw()


def full_refresh_to_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh raw, refined, gold, quality tables and the view; report row counts."""
    ensure_utc(spark)
    lake = Lake.for_sources(spark, source_dir)
    return LayeredRefresh(spark, lake, Exports(spark, source_dir)).run()


def incremental_refresh_to_view(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2026, 12, 1)
) -> DataFrame:
    """Load the files that landed before ``cutoff``, then the later ones, and report the orders these changed."""
    ensure_utc(spark)
    full = Lake.for_sources(spark, source_dir)
    lake = Lake(spark, f"{full.root}_by_load", f"{full.prefix}_by_load")
    refresh = IncrementalRefresh(spark, lake, Exports(spark, source_dir))
    before = refresh.load(until=cutoff)
    return refresh.order_changes(before, refresh.load())


def withdraw_landing_files(spark: SparkSession, source_dir: str, weekday: int = MONDAY) -> DataFrame:
    """Load all files, then take out those that landed on ``weekday``; the sales fact that is left."""
    ensure_utc(spark)
    full = Lake.for_sources(spark, source_dir)
    lake, exports = Lake(spark, f"{full.root}_withdrawn", f"{full.prefix}_withdrawn"), Exports(spark, source_dir)
    refresh = IncrementalRefresh(spark, lake, exports)
    refresh.load()
    refresh.withdraw(landed_on_weekday(exports, weekday))
    return lake.table("gold", "fct_sales_master")


def layer_contract_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers through the gates of the sales contract and return the result of every rule."""
    ensure_utc(spark)
    return GatedRefresh(spark, Lake.for_sources(spark, source_dir), Exports(spark, source_dir)).run()


# --- refined ---------------------------------------------------------------

def refined_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, _model(spark, source_dir).dim_products, "refined", "dim_products")


def refined_dim_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, _model(spark, source_dir).dim_clients, "refined", "dim_clients")


def refined_dim_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, _model(spark, source_dir).dim_regions, "refined", "dim_regions")


def refined_dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, _model(spark, source_dir).dim_sellers, "refined", "dim_sellers")


def refined_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, _model(spark, source_dir).fact_sales, "refined", "fact_sales")


def current_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one header of each order that all sales facts use."""
    ensure_utc(spark)
    return refined.current_headers(Exports(spark, source_dir).order_headers)


def refined_fact_logistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, _model(spark, source_dir).fact_logistics, "refined", "fact_logistics")


def refined_fact_occurrences(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, _model(spark, source_dir).fact_occurrences, "refined", "fact_occurrences")


# --- gold ------------------------------------------------------------------

def _gold_from_stored_refined(spark: SparkSession, source_dir: str, needs: tuple[str, ...]):
    """Write the refined tables a gold builder needs (concurrently) and return them as stored tables."""
    m = _model(spark, source_dir)
    lake = Lake.for_sources(spark, source_dir)
    with ThreadPoolExecutor(max_workers=max(1, len(needs))) as pool:
        futures = {t: pool.submit(lake.replace, getattr(m, t), "refined", t, CLUSTER_BY.get(t, ())) for t in needs}
        return lake, {t: f.result()[0] for t, f in futures.items()}


def gold_dim_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, r = _gold_from_stored_refined(spark, source_dir, ("dim_sellers", "dim_regions"))
    return lake.replace(gold.dim_locations(r["dim_sellers"], r["dim_regions"]), "gold", "dim_locations_gold")[0]


def gold_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, r = _gold_from_stored_refined(spark, source_dir, ("dim_products",))
    return lake.replace(gold.dim_products(r["dim_products"]), "gold", "dim_products_gold")[0]


def gold_dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, r = _gold_from_stored_refined(spark, source_dir, ("dim_sellers",))
    return lake.replace(gold.dim_sellers(r["dim_sellers"]), "gold", "dim_sellers")[0]


def gold_fct_sales_master(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, r = _gold_from_stored_refined(spark, source_dir, ("fact_sales", "fact_logistics"))
    fact = gold.fct_sales_master(r["fact_sales"], r["fact_logistics"])
    return lake.replace(fact, "gold", "fct_sales_master", CLUSTER_BY["fct_sales_master"])[0]


def gold_fct_customer_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, r = _gold_from_stored_refined(spark, source_dir, ("fact_occurrences",))
    return lake.replace(
        gold.fct_customer_experience(r["fact_occurrences"]),
        "gold",
        "fct_customer_experience",
        CLUSTER_BY["fct_customer_experience"],
    )[0]


def analytics_master_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake and publish the analytics view over the stored gold tables."""
    ensure_utc(spark)
    lake = Lake.for_sources(spark, source_dir)
    p = LayeredRefresh(spark, lake, Exports(spark, source_dir))
    p.ingest_raw()
    p.refresh_refined()
    p.refresh_gold()
    return p.publish_view()


# --- quality ---------------------------------------------------------------

def dq_detailed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    gaps = quality.detailed_gaps(m.dim_products, m.fact_occurrences, m.fact_sales, m.dim_sellers)
    return _store(spark, source_dir, gaps, "gold", "dq_detailed_gaps")


def dq_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    verdict = quality.reconcile(m.exports.order_items, m.fct_sales_master)
    return _store(spark, source_dir, verdict, "gold", "dq_conciliacao_vendas")


# --- reports ---------------------------------------------------------------

def net_revenue_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.net_revenue_by_year_category(_model(spark, source_dir).analytics)


def cancellation_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cancellation_rate_by_category(_model(spark, source_dir).analytics)


def revenue_by_region_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_region_state(_model(spark, source_dir).analytics)


def year_over_year_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.year_over_year_category_growth(_model(spark, source_dir).analytics)


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue_trend(_model(spark, source_dir).fct_sales_master)


def cumulative_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cumulative_revenue_by_month(_model(spark, source_dir).fct_sales_master)


def customer_first_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_first_order_cohorts(_model(spark, source_dir).fct_sales_master)


def repeat_purchase_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate_by_month(_model(spark, source_dir).fct_sales_master)


def rolling_7day_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.rolling_7day_net_revenue(m.fct_sales_master, m.dim_calendar)


def seller_performance_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.seller_performance_scorecard(m.fct_sales_master, m.fact_occurrences)


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.revenue_by_channel(m.fct_sales_master, m.dim_sellers)


def seller_tenure_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.seller_tenure_performance(m.fct_sales_master, m.dim_sellers)


def customer_revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.customer_revenue_by_segment(m.fct_sales_master, m.dim_clients)


def average_ticket_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.average_ticket_by_product(_model(spark, source_dir).fct_sales_master)


def top_products_by_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.top_products_by_net_revenue(m.fct_sales_master, m.dim_products_gold)


def _seller_regions(m: SalesModel) -> DataFrame:
    return reports.seller_regions(m.dim_sellers_gold, m.dim_locations_gold)


def top_sellers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.top_sellers_per_region(m.fct_sales_master, _seller_regions(m))


def freight_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.freight_share_by_region(m.fct_sales_master, _seller_regions(m), m.fact_logistics)


def order_level_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.order_level_summary(m.fct_sales_master, m.fact_logistics, m.fact_occurrences)


def rfm_customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_customer_scores(_model(spark, source_dir).fct_sales_master)


def tickets_revenue_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.tickets_revenue_impact(m.fct_customer_experience, m.fct_sales_master)


def critical_tickets_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.critical_tickets_by_customer(_model(spark, source_dir).fct_customer_experience)


def customer_experience_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_experience_by_severity(_model(spark, source_dir).fct_customer_experience)


def delivery_lead_time_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_lead_time_by_carrier(_model(spark, source_dir).fact_logistics)


def delayed_share_by_mode_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delayed_share_by_mode_month(_model(spark, source_dir).fact_logistics)


def undelivered_orders_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.undelivered_orders_aging(_model(spark, source_dir).fact_logistics)


def price_deviation_vs_list(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.price_deviation_vs_list(m.fact_sales, m.dim_products)


def item_total_mismatch_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.item_total_mismatch_check(_model(spark, source_dir).fact_sales)


# --- audits ----------------------------------------------------------------

def drop_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return audits.drop_orphan_sales(m.fct_sales_master, m.dim_sellers, m.dim_products_gold)


def reconcile_items_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _model(spark, source_dir).exports
    return audits.reconcile_items_by_file(e.order_items, e.order_headers)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _model(spark, source_dir).exports
    return audits.late_arrival_report(e.order_headers, e.deliveries, e.tickets)


def state_spelling_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.state_spelling_map(_model(spark, source_dir).exports.crm_customers)


def duplicate_item_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_item_rows_report(_model(spark, source_dir).exports.order_items)


def header_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.header_duplicate_report(_model(spark, source_dir).exports.order_headers)


def product_completeness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.product_completeness_report(_model(spark, source_dir).dim_products)


def referential_integrity_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    e = m.exports
    return audits.referential_integrity_matrix(
        e.order_items, e.order_headers, e.deliveries, e.tickets, e.product_dump, e.crm_customers, m.seller_rows
    )


def column_profile_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _model(spark, source_dir).exports
    return audits.column_profile_raw({t: e.table(t) for t in EXPORT_TABLES})


def unparseable_values_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean item rows to refined and unreadable values to a quarantine table."""
    e = _model(spark, source_dir).exports
    lake = Lake.for_sources(spark, source_dir)
    lake.replace(audits.clean_items(e.order_items), "refined", "order_items_clean")
    return lake.replace(audits.quarantined_values(e.order_items), "refined", "order_items_quarantine")[0]


def volume_anomaly_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute volume alerts and append the ones not yet recorded to the alert table."""
    e = _model(spark, source_dir).exports
    alerts = audits.volume_anomaly_alerts({t: e.table(t) for t in audits.VOLUME_TABLES})
    return audits.append_new_alerts(Lake.for_sources(spark, source_dir), alerts)


# --- approximate reports ---------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(_model(spark, source_dir).fct_sales_master)


def approx_distinct_products_per_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_products_per_seller(_model(spark, source_dir).fct_sales_master)


def approx_lead_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_lead_time_percentiles(_model(spark, source_dir).fact_logistics)


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(_model(spark, source_dir).exports.order_items)


# --- entities and baskets --------------------------------------------------

def customer_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return entities.customer_entity_resolution(_model(spark, source_dir).exports.crm_customers)


def product_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket.product_pair_cooccurrence(_model(spark, source_dir).fct_sales_master)


# --- incremental merges ----------------------------------------------------

def product_latest_snapshot_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the product dump into the stored latest-version snapshot."""
    m = _model(spark, source_dir)
    lake = Lake.for_sources(spark, source_dir)
    current = lake.table("gold", "product_snapshot") if lake.exists("gold", "product_snapshot") else None
    merged = incremental.merge_product_snapshot(current, m.dim_products).checkpoint()
    return lake.replace(merged, "gold", "product_snapshot")[0]


def product_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge new product versions into the stored type-2 history."""
    m = _model(spark, source_dir)
    lake = Lake.for_sources(spark, source_dir)
    current = lake.table("gold", "product_history") if lake.exists("gold", "product_history") else None
    merged = incremental.merge_scd2(current, m.dim_products).checkpoint()
    return lake.replace(merged, "gold", "product_history")[0]


def incremental_headers_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load header files in arrival order into the current-header table, restartably."""
    e = _model(spark, source_dir).exports
    lake = Lake.for_sources(spark, source_dir)
    return incremental.merge_pending_files(
        lake, "refined", "current_headers", e.order_headers, incremental.merge_headers
    )


def ticket_latest_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert ticket exports in arrival order into the current-ticket table, restartably."""
    e = _model(spark, source_dir).exports
    lake = Lake.for_sources(spark, source_dir)
    return incremental.merge_pending_files(
        lake, "refined", "current_tickets", e.tickets, incremental.merge_tickets
    )


# --- models ----------------------------------------------------------------

def delivery_delay_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    feats = ml.delay_features(m.fct_sales_master, _seller_regions(m), m.dim_products_gold).checkpoint()
    return ml.delivery_delay_classifier(feats)[1]


def customer_segmentation_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    feats = ml.customer_features(m.fct_sales_master, m.fact_occurrences).checkpoint()
    return ml.customer_segmentation_clusters(feats)[1]


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    history = ml.monthly_category_history(m.fct_sales_master, m.dim_products_gold).checkpoint()
    return ml.category_demand_forecast(history)


def ticket_severity_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    feats = ml.ticket_features(m.exports.tickets, m.fct_sales_master).checkpoint()
    return ml.ticket_severity_classifier(feats)[1]


# --- further audits and reports ---------------------------------------------

def seller_region_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return audits.seller_region_orphans(m.dim_sellers, m.dim_regions, m.fct_sales_master)


def carrier_cost_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.carrier_cost_by_month(_model(spark, source_dir).fact_logistics)


# --- late files, versions and allocation --------------------------------------

def freight_allocated_to_items(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _model(spark, source_dir).exports
    return followup.freight_allocated_to_items(e.order_items, e.deliveries)


def sales_with_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return followup.sales_with_product_version(m.fact_sales, m.dim_products)


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _model(spark, source_dir).exports
    return followup.month_close_restatement(e.order_items, e.order_headers)


def open_ticket_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return followup.open_ticket_backlog_daily(_model(spark, source_dir).exports.tickets)


def landing_file_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _model(spark, source_dir).exports
    return followup.landing_file_impact(e.order_items, e.order_headers, e.deliveries)


def sales_cube_with_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales at every combination of calendar, product, region and channel level."""
    return cube.sales_cube(_model(spark, source_dir).analytics)


def sales_fact_clustered_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold sales fact clustered by date, seller and product; report the files that filters still read."""
    fact = gold_fct_sales_master(spark, source_dir)
    rows = fact.count()
    stored = Lake.for_sources(spark, source_dir).replace(layout.clustered(fact, layout.SALES_FILTERS, rows), "gold", "fct_sales_master")[0]
    return layout.files_per_filter(stored, layout.SALES_FILTERS, rows)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet."""
    return recommend.recommend(recommend.purchases(_model(spark, source_dir).fct_sales_master))


def city_spelling_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The common city name that each city name of a single customer most likely stands for."""
    found = spelling.suggest_spellings(Exports(spark, source_dir).crm_customers, "cidade", "customer_id")
    return found.withColumnRenamed("cidade", "city")


def order_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order export files in which a column appeared, vanished or changed its type."""
    exports = Exports(spark, source_dir)
    return drift.schema_drift({t: exports.table(t) for t in ("order_headers", "order_items")})


def raw_keys_and_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns that identify a row, and columns that determine others, in each raw table."""
    ensure_utc(spark)
    checkpoint_root(spark)
    e = Exports(spark, source_dir)
    names = ("order_headers", "order_items", "tickets", "crm_customers", "sales_channels", "landing_lines")
    return keys.profile_keys({name: e.table(name) for name in names})
