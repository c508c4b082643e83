"""Reports over late files, versions and allocation: laws, reference SQL and small cases by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import oracle
from strata.plans import followup
from strata.plans.model import SalesModel


@pytest.fixture(scope="module")
def model(spark, data_root):
    return SalesModel.from_sources(spark, f"{data_root}/odd")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_freight_adds_up_and_is_within_a_cent_of_the_exact_share(model):
    items, deliveries = model.exports.order_items, model.exports.deliveries
    parts = followup.freight_allocated_to_items(items, deliveries).toPandas()
    assert len(parts) == items.count()
    paid = {
        r.order_id: r.f
        for r in model.fact_logistics.groupBy("order_id").agg(F.sum("shipping_cost").alias("f")).collect()
        if r.order_id is not None and r.f is not None
    }
    for order, group in parts.groupby("order_id"):
        freight = paid.get(order, D(0))
        assert sum(group.freight) == freight
        weights = [max(v, D(0)) if v is not None else D(0) for v in group.total_item_value]
        weights = weights if sum(weights) else [D(1)] * len(weights)
        for got, w in zip(group.freight, weights):
            assert abs(got - freight * w / sum(weights)) < D("0.01")


def test_reference_sql(model, data_root):
    con = oracle.duck(f"{data_root}/odd")
    e = model.exports
    versions = followup.sales_with_product_version(model.fact_sales, model.dim_products)
    oracle.assert_same(versions, con, followup.SALES_WITH_PRODUCT_VERSION_SQL)
    impact = followup.landing_file_impact(e.order_items, e.order_headers, e.deliveries)
    oracle.assert_same(impact, con, followup.LANDING_FILE_IMPACT_SQL)


def test_month_close(spark):
    t = dt.datetime
    items = spark.createDataFrame(
        [
            ("O1", t(2025, 1, 31, 5), "10.00", "Faturado"),
            ("O1", t(2025, 3, 1, 5), "30.00", "Faturado"),  # a late item
            ("O2", t(2025, 1, 5), "40.00", " cancelado"),
            ("O2", t(2025, 1, 5), "60.00", None),  # its header lands in February
            ("O3", t(2025, 1, 5), "9.00", None),  # no header with a date
        ],
        "order_id string, file_time timestamp, total_item string, item_status string",
    )
    headers = spark.createDataFrame(
        [("O1", t(2025, 1, 31), "2025-01-31"), ("O1", t(2025, 2, 9), "2025-02-01"), ("O2", t(2025, 2, 2), "05/01/2025"), ("O3", t(2025, 1, 5), "n/a")],
        "order_id string, file_time timestamp, order_date string",
    )
    jan = dt.date(2025, 1, 1)
    assert rows(followup.month_close_restatement(items, headers)) == {
        (jan, 0, 1, D("10.00"), D("100.00"), 0.1),
        (jan, 1, 2, D("70.00"), D("100.00"), 0.7),
        (jan, 2, 1, D("100.00"), D("100.00"), 1.0),
    }


def test_ticket_backlog(spark):
    t = dt.datetime
    data = [
        ("T1", "Aberto", t(2025, 1, 1, 8)),
        ("t1 ", "Fechado", t(2025, 1, 1, 9)),  # opened and closed on one day
        ("T1", None, t(2025, 1, 3, 9)),  # open again
        ("T2", "Aberto", t(2025, 1, 1, 8)),
        ("T2", "Aberto", t(2025, 1, 4, 8)),
        ("T2", "Fechado", t(2025, 1, 4, 8)),  # one of two rows of the file closes it
    ]
    tickets = spark.createDataFrame(data, "ticket_id string, status string, file_time timestamp").withColumns(
        {c: F.lit(None).cast("string") for c in ("order_id", "customer_code", "event_type", "severity", "created_at")}
    )
    day = lambda n: dt.date(2025, 1, n)
    assert rows(followup.open_ticket_backlog_daily(tickets)) == {
        (day(1), 2, 1, 0, 1), (day(2), 0, 0, 0, 1), (day(3), 0, 0, 1, 2), (day(4), 0, 1, 0, 1),
    }
