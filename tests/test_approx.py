"""Approximate reports stay within their stated bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from strata.functions import label_missing, normalize
from strata.plans import approx
from strata.plans.model import SalesModel


@pytest.fixture(scope="module")
def model(spark, data_root):
    return SalesModel.from_sources(spark, f"{data_root}/sf0.01")


def test_distinct_customers_within_5_percent(model):
    sm = model.fct_sales_master
    got = {r.month: (r.items, r.customers) for r in approx.approx_distinct_customers_monthly(sm).collect()}
    exact = sm.filter("order_date IS NOT NULL").groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("i"), F.count_distinct("customer_id").alias("c")
    )
    for r in exact.collect():
        items, customers = got[r.m]
        assert items == r.i and abs(customers - r.c) <= 0.05 * r.c


def test_distinct_products_per_seller(model):
    sm = model.fct_sales_master
    got = {r.seller_id: r.products for r in approx.approx_distinct_products_per_seller(sm).collect()}
    exact = sm.filter("seller_id IS NOT NULL").groupBy("seller_id").agg(F.count_distinct("product_id").alias("p"))
    for r in exact.collect():
        assert abs(got[r.seller_id] - r.p) <= (2 if r.p < 40 else 0.05 * r.p)


def test_heavy_hitters(model):
    items = model.exports.order_items
    keyed = items.select(normalize("product_code").alias("p")).filter("p IS NOT NULL")
    n = keyed.count()
    exact = {r.p: r["count"] for r in keyed.groupBy("p").count().collect()}
    got = {r.product_id: r.est_rows for r in approx.approx_heavy_hitter_products(items).collect()}
    for p, c in exact.items():
        if c > 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n


def test_lead_time_percentiles_are_actual_values_near_rank(model):
    lg = model.fact_logistics.filter("dispatched_at IS NOT NULL AND delivered_at IS NOT NULL")
    leads = {}
    for r in lg.select(label_missing("carrier_name").alias("c"), F.datediff(F.to_date("delivered_at"), F.to_date("dispatched_at")).alias("l")).collect():
        leads.setdefault(r.c, []).append(r.l)
    for r in approx.approx_lead_time_percentiles(model.fact_logistics).collect():
        values = sorted(leads[r.carrier])
        n = len(values)
        assert r.delivered == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
