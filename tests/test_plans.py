"""Physical plans stay JVM-side, prune unused joins and read only needed columns."""

import contextlib
import io

import pytest

from strata.plans import audits, followup, reports
from strata.plans.model import SalesModel


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def model(spark, data_root):
    return SalesModel.from_sources(spark, f"{data_root}/sf0.01")


def test_no_python_in_sql_plans(model):
    frames = [
        model.analytics,
        reports.monthly_revenue_trend(model.fct_sales_master),
        reports.seller_performance_scorecard(model.fct_sales_master, model.fact_occurrences),
        reports.freight_share_by_region(
            model.fct_sales_master, reports.seller_regions(model.dim_sellers, model.dim_locations_gold), model.fact_logistics
        ),
        model.dim_clients,
        model.seller_rows,
    ]
    for df in frames:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_prunes_unused_dimensions(model):
    plan = plan_of(reports.net_revenue_by_year_category(model.analytics))
    # the grain-preserving dimensions are unique per key, so unused outer joins vanish
    assert "deliveries.parquet" not in plan
    assert "landing_lines.parquet" not in plan
    items_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "total_item" in line]
    assert items_scan and "quantity" not in items_scan[0] and "unit_price" not in items_scan[0]


def test_file_batch_filters_reach_the_scan(model):
    from pyspark.sql import functions as F

    from strata.plans import incremental

    batch = model.exports.order_headers.filter(F.col("source_file").isin("a.csv", "b.csv"))
    plan = plan_of(incremental.merge_headers(None, batch))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "source_file" in pushed[0]


def test_clustered_fact_skips_row_groups(spark, data_root, tmp_path):
    from strata.lake import Lake
    from strata.plans.model import SalesModel

    m = SalesModel.from_sources(spark, f"{data_root}/sf0.01")
    lake = Lake(spark, str(tmp_path / "lake"), "t_cluster")
    stored, n = lake.replace(m.fct_sales_master.coalesce(1), "gold", "fct", ("order_date",))
    dates = [r.order_date for r in spark.read.parquet(lake.current("gold", "fct")).select("order_date").collect()]
    present = [d for d in dates if d is not None]
    assert n == m.exports.order_items.count() and present == sorted(present)
    plan = plan_of(stored.filter("order_date = DATE'2025-03-05'"))
    assert "PushedFilters" in plan and "order_date" in plan


def test_header_report_combines_rows_after_the_shuffle(model):
    """Few headers share an order and a file, so combining them where they are read would fill a task's memory."""
    operators = plan_of(audits.header_duplicate_report(model.exports.order_headers)).split("\n\n")[0]
    assert "Expand" not in operators
    assert "Aggregate" not in operators.rsplit("Exchange", 1)[1]


def test_item_report_counts_copies_after_the_shuffle(model):
    """Few item rows have copies, so counting them where they are read would fill a task's memory."""
    operators = plan_of(audits.duplicate_item_rows_report(model.exports.order_items)).split("\n\n")[0]
    assert "Aggregate" not in operators.rsplit("Exchange", 1)[1]


def test_freight_is_shared_in_one_pass_over_the_items(model):
    """Separate passes for items with and without freight would sort all items twice in one task."""
    operators = plan_of(followup.freight_allocated_to_items(model.exports.order_items, model.exports.deliveries)).split("\n\n")[0]
    assert operators.count("Scan parquet") == 2  # items and deliveries
