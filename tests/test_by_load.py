"""Loads leave every table as a full refresh of the rows so far would, also after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans import by_load
from strata.plans.by_load import LANDED, IncrementalRefresh
from strata.plans.model import SalesModel
from strata.plans.refresh import GOLD_TABLES, RAW_TABLES, REFINED_TABLES, LayeredRefresh
from strata.sources import Exports

TABLES = [("raw", t) for t in RAW_TABLES] + [("refined", t) for t in REFINED_TABLES] + [("gold", t) for t in GOLD_TABLES]


class LandedUntil(Exports):
    """Exports without the files that landed later."""

    until = None

    def table(self, name):
        rows = super().table(name)
        return rows.filter(F.col("file_time") < F.lit(self.until)) if self.until and name in LANDED else rows


def contents(lake):
    """Rows of every table, without load times."""
    tables = {n: lake.table(*n).drop("_ingestion_timestamp") for n in TABLES}
    return {n: (df.columns, sorted(map(tuple, df.collect()), key=repr)) for n, df in tables.items()}


def full(spark, source, root):
    lake = Lake(spark, root, "full_" + root.rsplit("/", 1)[1])
    LayeredRefresh(spark, lake, Exports(spark, source)).run()
    return contents(lake)


def test_each_load_equals_a_full_refresh(spark, data_root, tmp_path):
    source, cutoff = f"{data_root}/odd", dt.datetime(2026, 6, 1)
    refresh = IncrementalRefresh(spark, Lake(spark, str(tmp_path / "loads"), "loads_each"), Exports(spark, source))
    assert refresh.load(until=cutoff) == 1
    early, exports = contents(refresh.lake), LandedUntil(spark, source)
    exports.until = cutoff
    model = SalesModel(exports)
    for table in ("fct_sales_master", "fct_customer_experience"):
        assert early["gold", table][1] == sorted(map(tuple, getattr(model, table).collect()), key=repr)
    assert refresh.load() == 2
    late = contents(refresh.lake)
    for name, rows in full(spark, source, str(tmp_path / "late")).items():
        assert late[name] == rows, name

    sales, files = {}, len(refresh.lake._versions("raw", "landed_files"))
    for when, tables in (("before", early), ("after", late)):
        columns, rows = tables["gold", "fct_sales_master"]
        for order in (dict(zip(columns, row)) for row in rows):
            entry = sales.setdefault(order["order_id"], {"before": [0, 0], "after": [0, 0]})[when]
            entry[0] += 1
            entry[1] += order["net_revenue"] or 0
    changes = {r.order_id: r for r in refresh.order_changes(1, 2).collect()}
    assert {k for k, v in sales.items() if v["before"][0] != v["after"][0]} <= set(changes)
    for order_id, row in changes.items():
        expected = sales[order_id]
        assert [row.items_before, row.items_after] == [expected["before"][0], expected["after"][0]]
        assert [row.net_revenue_before, row.net_revenue_after] == [expected["before"][1], expected["after"][1]]
    assert (refresh.load(until=cutoff), refresh.load()) == (1, 2)  # nothing new, nothing written
    assert len(refresh.lake._versions("raw", "landed_files")) == files


def test_untouched_parts_are_left_alone_and_a_stopped_load_is_repeated(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(by_load.order_part, "__defaults__", (400,))
    source = f"{data_root}/sf0.001"
    exports = Exports(spark, source)
    late = exports.table("order_items").agg(F.max("file_time")).first()[0]
    refresh = IncrementalRefresh(spark, Lake(spark, str(tmp_path / "loads"), "loads_stop"), exports)
    refresh.load(until=late)
    stored = {p: p.stat().st_mtime_ns for p in (tmp_path / "loads" / "gold" / "fct_sales_master").rglob("*.parquet")}
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        def stop(*_):
            raise InterruptedError
        patched.setattr(IncrementalRefresh, "refresh_gold", stop)
        refresh.load()
    again = IncrementalRefresh(spark, Lake(spark, str(tmp_path / "loads"), "loads_resumed"), exports)
    assert again.load() == 2
    left = [p for p, at in stored.items() if p.exists() and p.stat().st_mtime_ns == at]
    assert left and len(left) < len(stored)
    got, want = contents(again.lake), full(spark, source, str(tmp_path / "full"))
    assert got["gold", "fct_sales_master"] == want["gold", "fct_sales_master"]
    assert got["raw", "order_items"] == want["raw", "order_items"]


def test_a_later_session_finds_tables_and_view_by_name(spark, data_root, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), "first_names")
    LayeredRefresh(spark, lake, Exports(spark, f"{data_root}/sf0.001")).run()
    names = Lake(spark, str(tmp_path / "lake"), "second_names").register()  # another prefix stands for a new catalog
    assert "second_names_gold.vw_analytics_master" in names and "second_names_raw.order_items" in names
    view = "_gold.vw_analytics_master"
    assert spark.table("second_names" + view).count() == spark.table("first_names" + view).count() > 0


class Without(Exports):
    """Exports in which some files never landed."""

    gone = ()

    def table(self, name):
        rows = super().table(name)
        return rows.filter(~F.col("source_file").isin([f for t, f in self.gone if t == name])) if name in LANDED else rows


def test_withdrawn_files_leave_no_trace_and_can_land_again(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(by_load.order_part, "__defaults__", (400,))
    source = f"{data_root}/sf0.001"
    exports = Without(spark, source)
    refresh = IncrementalRefresh(spark, Lake(spark, str(tmp_path / "loads"), "loads_gone"), exports)
    refresh.load()
    former = contents(refresh.lake)
    late = by_load.landed_on_weekday(exports, 2)
    refresh.withdraw(late)
    gone = {tuple(r) for r in late.collect()}
    without = Without(spark, source)
    without.gone = gone
    lake = Lake(spark, str(tmp_path / "without"), "full_gone")
    LayeredRefresh(spark, lake, without).run()
    left = contents(refresh.lake)
    for name, rows in contents(lake).items():
        assert left[name] == rows, name
    files = len(refresh.lake._versions("raw", "landed_files"))
    refresh.withdraw(late)
    assert refresh.load() == 1 and len(refresh.lake._versions("raw", "landed_files")) == files
    refresh.land_again(late)
    again = contents(refresh.lake)
    for name, rows in former.items():
        assert again[name] == rows, name


def test_sales_move_once_on_their_way_through_the_layers(spark, data_root, tmp_path, monkeypatch):
    refresh = IncrementalRefresh(spark, Lake(spark, str(tmp_path / "loads"), "loads_once"), Exports(spark, f"{data_root}/odd"))
    write, moves = Lake.replace_parts, {}

    def planned(lake, df, layer, table, *by, emptied=()):
        moves[layer, table] = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        write(lake, df, layer, table, *by, emptied=emptied)

    monkeypatch.setattr(Lake, "replace_parts", planned)
    monkeypatch.setattr(by_load, "FEW_ORDERS", 0)  # as with many new orders
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        refresh.load()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert moves["refined", "fact_sales"] == 3  # items, headers and deliveries, once each
    assert moves["gold", "fct_sales_master"] == 0
