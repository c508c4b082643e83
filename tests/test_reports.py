"""Reports over a few rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from strata.operators.ranking import order_statistics
from strata.plans import audits, ml, reports

SALES = (
    "order_id string, order_date date, customer_id string, seller_id string, product_id string, "
    "unit_price decimal(18,2), net_revenue decimal(18,2), is_cancelled int"
)
JAN, FEB, APR = dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 4, 10)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("O1", JAN, "C1", "V1", "P1", D("1.10"), D("10.00"), 0),
        ("O1", JAN, "C1", "V1", "P1", D("1.10"), D("10.00"), 0),  # a repeated row counts again
        ("O2", APR, "C1", "V2", "P2", D("1.20"), D("0.00"), 1),
        ("O3", FEB, "C2", "V2", "P2", D("2.00"), D("20.00"), 0),
        ("O4", FEB, None, None, None, None, D("5.00"), 0),
        ("O5", None, "C2", "V3", "P3", D("1.00"), None, 0),
    ]
    return spark.createDataFrame(rows, SALES)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_cohorts(sales):
    assert rows(reports.customer_first_order_cohorts(sales)) == {
        (dt.date(2025, 1, 1), 0, 1, 1, D("20.00")),
        (dt.date(2025, 1, 1), 3, 1, 1, D("0.00")),
        (dt.date(2025, 2, 1), 0, 1, 1, D("20.00")),
    }


def test_top_products_keep_ties_and_unknown_categories(spark, sales):
    products = spark.createDataFrame(
        [("P1", "a", "X", None, None), ("P2", "b", "X", None, None), ("P2", "b", "X", None, None)],
        "product_id string, product_name string, category string, subcategory string, product_status string",
    )
    assert rows(reports.top_products_by_net_revenue(sales, products, k=1)) == {
        ("X", "P1", D("20.00"), 1),
        ("X", "P2", D("20.00"), 1),
        (None, "P3", D("0.00"), 1),
    }


def test_top_sellers(spark, sales):
    regions = spark.createDataFrame([("V1", "SUL"), ("V2", "SUL")], "seller_id string, region_name string")
    assert rows(reports.top_sellers_per_region(sales, regions, k=1)) == {
        ("SUL", "V1", D("20.00"), 2, 1),
        ("SUL", "V2", D("20.00"), 2, 1),
        (None, "V3", D("0.00"), 1, 1),
    }


def test_price_deviation_of_exactly_ten_percent_is_not_over(spark, sales):
    products = spark.createDataFrame(
        [("P1", dt.datetime(2025, 1, 1), D("1.00")), ("P2", None, D("9.00")), ("P2", dt.datetime(2025, 1, 1), D("1.00"))],
        "product_code string, last_api_update timestamp, price_reference decimal(18,2)",
    )
    got = {r.product_id: r for r in reports.price_deviation_vs_list(sales, products).collect()}
    assert set(got) == {"P1", "P2"}
    assert (got["P1"].items, got["P1"].items_over_10pct) == (2, 0)
    assert (got["P2"].items, got["P2"].items_over_10pct) == (2, 2)
    assert got["P2"].avg_deviation == pytest.approx(0.6) and got["P2"].max_abs_deviation == pytest.approx(1.0)


def test_rfm_scores_with_ties(spark):
    # customer i last ordered i days before the newest order and spent 10 * i; all ordered once
    day = dt.date(2025, 6, 30)
    data = [(f"O{i}", day - dt.timedelta(days=i), f"C{i}", "V", "P", None, D(10 * i), 0) for i in range(5)]
    data.append(("O9", day, "C9", "V", "P", None, D(40), 0))
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in reports.rfm_customer_scores(spark.createDataFrame(data, SALES)).collect()}
    assert got == {
        "C0": (4, 1, 1), "C1": (3, 1, 1), "C2": (2, 1, 2), "C3": (1, 1, 3), "C4": (1, 1, 4), "C9": (4, 1, 4),
    }


@pytest.mark.parametrize("descending", [False, True])
def test_order_statistics(spark, descending):
    values = [(7 * i) % 50 for i in range(200)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    want = sorted((v for v in values if v is not None), reverse=descending)
    assert order_statistics(df, "v", [1, 40, 41, 200], ranges=7, descending=descending) == [want[k - 1] for k in (1, 40, 41, 200)]


def test_column_profile(spark):
    texts = spark.createDataFrame([(" ", 1), ("ab", 1), ("ab", None), (None, 2)], "t string, n int").selectExpr("struct(t) AS s", "n")
    empty = spark.createDataFrame([], "x string")
    assert rows(audits.column_profile_raw({"a": texts, "b": empty})) == {
        ("a", "s.t", 4, 1, 1, 2, 2),
        ("a", "n", 4, 1, 0, 2, None),
        ("b", "x", 0, 0, 0, 0, None),
    }


def test_forecast_counts_months_without_sales_as_zero(spark):
    history = spark.createDataFrame(
        [("A", dt.date(2025, 1, 1), 6.0, 6.0), ("A", dt.date(2025, 3, 1), 6.0, 6.0), ("B", dt.date(2025, 2, 1), 4.0, 4.0)],
        "category string, month date, units double, net_revenue double",
    )
    got = {(r.category, r.month): r.units_forecast for r in ml.category_demand_forecast(history, horizon=1).collect()}
    # A: 6, 0, 6 has a flat trend at 4; B: 4, 0 falls to -4, floored at 0
    assert got == {("A", dt.date(2025, 4, 1)): pytest.approx(4.0), ("B", dt.date(2025, 4, 1)): 0.0}
