"""Contract gates: counts worked out by hand, and layers that keep their tables behind a failed gate."""

import dataclasses

import oracle
from strata.lake import Lake
from strata.plans import gates
from strata.plans.gates import SALES_CONTRACT, GatedRefresh, Rule, check_rules
from strata.sources import Exports


def test_counts_of_each_kind_of_rule(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), "gate_counts")
    rows = [("a", 1), ("a", 2), (None, 3), (None, 4), (" ", 5), ("b", 6), ("b", 7), ("b", 8)]
    lake.replace(spark.createDataFrame(rows, "k string, v int"), "raw", "t")
    lake.replace(spark.createDataFrame([("a",), ("a",), (None,)], "id string"), "raw", "ids")
    lake.replace(spark.createDataFrame([], "k string"), "raw", "none")
    check = lambda table, rule: tuple(check_rules(lake, [Rule("g", "r", table, rule)]).first())[2:]
    assert check("raw.t", gates.filled("k")) == (8, 3, False, False)
    assert check("raw.t", gates.unique("k")) == (8, 5, False, False)
    assert check("raw.t", gates.unique("v")) == (8, 0, False, True)
    assert check("raw.t", gates.known("k", "raw.ids", "id")) == (8, 6, False, False)
    assert check("raw.t", gates.same_rows("raw.ids")) == (8, 5, False, False)
    for rule in (gates.filled("k"), gates.unique("k"), gates.known("k", "raw.ids", "id"), gates.same_rows("raw.none")):
        assert check("raw.none", rule) == (0, 0, False, True)


def test_a_blocking_rule_stops_promotion(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    lake, exports = Lake(spark, str(tmp_path / "lake"), "gate_stop"), Exports(spark, source)
    done = GatedRefresh(spark, lake, exports).run()
    oracle.assert_same(done, oracle.duck(source), gates.CONTRACT_GATES_SQL)
    versions = lambda layer, table: lake._versions(layer, table)
    before = versions("refined", "fact_sales"), versions("gold", "fct_sales_master"), versions("views", "gold.vw_analytics_master")

    strict = [dataclasses.replace(r, blocking=True) if r.name == "product_unique" else r for r in SALES_CONTRACT]
    stopped = GatedRefresh(spark, lake, exports, contract=strict).run()
    assert {r.gate for r in stopped.collect()} == {"raw_to_refined", "refined_to_gold"}
    after = versions("refined", "fact_sales"), versions("gold", "fct_sales_master"), versions("views", "gold.vw_analytics_master")
    assert len(after[0]) == len(before[0]) + 1 and after[1:] == before[1:]
