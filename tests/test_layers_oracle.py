"""Refined, gold, report and audit builders equal their reference SQL at sf0.01."""

import pytest

import oracle
from strata.plans import  reports
from strata.plans.model import SalesModel


@pytest.fixture(scope="module")
def model(spark, data_root):
    return SalesModel.from_sources(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def con(data_root):
    return oracle.duck(f"{data_root}/sf0.01")


def regions(m):
    return reports.seller_regions(m.dim_sellers, m.dim_locations_gold)


def test_row_count_law(model):
    items = model.exports.order_items.count()
    assert model.fact_sales.count() == items
    assert model.fct_sales_master.count() == items
    assert model.analytics.count() == items
