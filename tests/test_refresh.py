"""Full refresh: every layer written from the one below, and a rerun changes nothing."""

from strata.lake import Lake
from strata.plans.refresh import GOLD_TABLES, RAW_TABLES, REFINED_TABLES, LayeredRefresh
from strata.sources import Exports


def test_full_refresh_and_rerun(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    lake = Lake(spark, str(tmp_path / "lake"), "t_full")
    first = {(r.layer, r.table_name): r.row_count for r in LayeredRefresh(spark, lake, Exports(spark, src)).run().collect()}
    assert {t for l, t in first if l == "raw"} == set(RAW_TABLES)
    assert {t for l, t in first if l == "refined"} == set(REFINED_TABLES)
    assert {t for l, t in first if l == "gold"} == set(GOLD_TABLES)
    items = spark.read.parquet(f"{src}/order_items.parquet").count()
    assert first[("raw", "order_items")] == items
    assert first[("refined", "fact_sales")] == items
    assert first[("gold", "fct_sales_master")] == items
    assert first[("gold", "vw_analytics_master")] == items
    assert first[("gold", "dq_conciliacao_vendas")] == 1
    assert lake.table("gold", "vw_analytics_master").count() == items
    second = {(r.layer, r.table_name): r.row_count for r in LayeredRefresh(spark, lake, Exports(spark, src)).run().collect()}
    assert second == first
    import oracle
    from strata.plans.refresh import FULL_REFRESH_SQL

    want = {(l, t): n for l, t, n in oracle.duck(src).execute(FULL_REFRESH_SQL).fetchall()}
    assert first == want


def test_reports_on_stored_lake_equal_lazy_model(spark, data_root, tmp_path):
    import oracle
    from strata.plans import reports
    from strata.plans.model import SalesModel, StoredModel

    src = f"{data_root}/sf0.001"
    lake = Lake(spark, str(tmp_path / "lake"), "t_stored")
    LayeredRefresh(spark, lake, Exports(spark, src)).run()
    stored, lazy = StoredModel(lake), SalesModel.from_sources(spark, src)
    for build in (
        lambda m: reports.net_revenue_by_year_category(m.analytics),
        lambda m: reports.seller_performance_scorecard(m.fct_sales_master, m.fact_occurrences),
        lambda m: reports.revenue_by_channel(m.fct_sales_master, m.dim_sellers),
    ):
        assert oracle.rows_of_spark(build(stored)) == oracle.rows_of_spark(build(lazy))
