"""Relational operators and skew-safe ranking against brute force on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators import drop_orphans, find_orphans, join_header_items, join_no_fanout, pick_one, union_all
from strata.operators.components import connected_components
from strata.operators.ranking import count_below, next_within_key, top_k_with_ties
from strata.plans import refined


def test_pick_one_is_order_free_and_keeps_null_key(spark):
    rows = [("a", 2, "x"), ("a", 1, "y"), (None, 5, "z"), (None, 3, "w"), ("b", None, "v"), ("b", 0, "u")]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    first = {r.k: (r.v, r.s) for r in pick_one(df, ["k"], order_by=["v"]).collect()}
    assert first == {"a": (1, "y"), None: (3, "w"), "b": (None, "v")}
    latest = {r.k: (r.v, r.s) for r in pick_one(df.orderBy(F.rand(1)), ["k"], order_by=["v"], latest=True).collect()}
    assert latest == {"a": (2, "x"), None: (5, "z"), "b": (0, "u")}


def test_header_join_keeps_item_grain(spark):
    items = spark.createDataFrame([("O1", 1), ("O1", 2), (" o1", 1), ("O2", 1)], "order_id string, line_no int")
    headers = spark.createDataFrame(
        [("O1", "d1", "f1", 1), ("O1", "d2", "f2", 2), ("O1", "d1", "f1", 1)], "order_id string, d string, source_file string, file_time int"
    )
    out = join_header_items(items, headers).collect()
    assert len(out) == 4
    assert sorted((r.order_id, r.line_no, r.d) for r in out) == [(" o1", 1, None), ("O1", 1, "d2"), ("O1", 2, "d2"), ("O2", 1, None)]


def test_no_fanout_join(spark):
    fact = spark.createDataFrame([("O185", 1), ("O185", 2), ("O9", 1)], "order_id string, line_no int")
    deliveries = spark.createDataFrame([("D2", "O185", 9.0), ("D1", "O185", 5.0)], "delivery_id string, order_id string, cost double")
    out = join_no_fanout(fact, deliveries, "order_id", order_by=["delivery_id"]).collect()
    assert len(out) == 3
    assert {(r.order_id, r.cost) for r in out} == {("O185", 5.0), ("O9", None)}


def test_orphans_partition_the_fact(spark):
    fact = spark.createDataFrame([("V1",), ("V2",), (None,), ("V1",)], "seller_id string")
    dim = spark.createDataFrame([("V1",), ("V1",), ("V3",)], "seller_id string")
    orphans = find_orphans(fact, dim, "seller_id").collect()
    kept = drop_orphans(fact, dim, "seller_id").collect()
    assert sorted(str(r.seller_id) for r in orphans) == ["None", "V2"]
    assert [r.seller_id for r in kept] == ["V1", "V1"]
    assert union_all(fact.limit(1), fact.limit(1)).count() == 2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_k_with_ties_matches_rank(spark, seed):
    rnd = random.Random(seed)
    # a hot group holds most rows; values repeat to create ties
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice("abc"), f"p{i}", rnd.randint(0, 30)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, p string, v int")
    got = {(r.g, r.p, r["rank"]) for r in top_k_with_ties(df, ["g"], "v", 5, buckets=7).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        for _, p, v in members:
            rank = 1 + sum(1 for m in members if m[2] > v)
            if rank <= 5:
                want.add((g, p, rank))
    assert got == want


@pytest.mark.parametrize("descending", [False, True])
def test_count_below_matches_brute_force(spark, descending):
    rnd = random.Random(5)
    values = [rnd.choice([0, 0, 0, 1, 2, 3]) if i % 3 else rnd.randint(-50, 500) for i in range(400)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.below for r in count_below(df, "v", "below", ranges=6, descending=descending).collect()}
    for i, v in enumerate(values):
        if v is None:
            assert got[i] is None
        else:
            want = sum(1 for w in values if w is not None and (w > v if descending else w < v))
            assert got[i] == want


def test_connected_components_chain_and_star(spark):
    # chain a-b-c-d through groups, a star around hub, and a lone node
    membership = [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("c", "g3"), ("d", "g3")]
    membership += [("hub", "s")] + [(f"leaf{i}", "s") for i in range(20)]
    nodes = spark.createDataFrame([(n,) for n in {m[0] for m in membership} | {"alone"}], "node string")
    mem = spark.createDataFrame(membership, "node string, group string")
    got = {r.node: r.component for r in connected_components(nodes, mem).collect()}
    assert {got[n] for n in "abcd"} == {"a"}
    assert got["hub"] == "hub" and all(got[f"leaf{i}"] == "hub" for i in range(20))
    assert got["alone"] == "alone"


def test_connected_components_of_a_long_chain(spark):
    ids = random.Random(5).sample(range(1000), 400)
    links = [(n, g) for g, pair in enumerate(zip(ids, ids[1:])) for n in pair]
    mem = spark.createDataFrame(links, "node int, group int")
    got = connected_components(mem.select("node"), mem).collect()
    assert len(got) == 400 and {r.component for r in got} == {min(ids)}


def test_next_within_key_with_a_hot_key(spark):
    import datetime as dt

    rnd = random.Random(11)
    rows = []
    for i in range(500):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", "d"])
        rows.append((key, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 10**6))))
    rows = list({(k, t): None for k, t in rows})  # unique per key
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = {(r.k, r.t): r.nxt for r in next_within_key(df, "k", "t", "nxt", ranges=9).collect()}
    for k, t in rows:
        later = [u for kk, u in rows if kk == k and u > t]
        assert got[(k, t)] == (min(later) if later else None)


def test_pairs_with_a_huge_basket_match_brute_force(spark):
    from itertools import combinations

    from strata.plans.basket import product_pair_cooccurrence

    rnd = random.Random(21)
    rows = [("BIG", f"P{p:03d}", 0) for p in range(120)]  # one order holding most products
    rows += [(f"O{o}", f"P{rnd.randint(0, 119):03d}", rnd.choice([0, 0, 0, 1])) for o in range(400) for _ in range(4)]
    sales = spark.createDataFrame(rows, "order_id string, product_id string, is_cancelled int")
    got = {(r.product_a, r.product_b): r.together for r in product_pair_cooccurrence(sales, 3, products_per_task=16).collect()}
    baskets = {}
    for o, p, c in rows:
        if c == 0:
            baskets.setdefault(o, set()).add(p)
    counts = {}
    for items in baskets.values():
        for a, b in combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == {k: v for k, v in counts.items() if v >= 3}


def test_tied_headers_follow_one_rule(spark):
    """The latest file wins, then the least cleaned date, customer and seller, NULL last."""
    at = lambda day: dt.datetime(2024, 5, day)
    rows = [  # made-up headers of one file and of later ones
        ("O1", "2024/05/03", "C2", "V1", "a", at(1)),
        ("O1", "02/05/2024", "C9", " v2", "a", at(1)),
        ("O1", "2024-05-02", "c3 ", "V9", "a", at(1)),
        ("O1", "n/a", "C1", "V0", "a", at(1)),
        ("O2", "2024-05-02", None, "V1", "a", at(1)),
        ("O2", "2024-05-02", "C7", None, "a", at(1)),
        ("O3", "2024-05-01", "C1", "V1", "b", at(1)),
        ("O3", "2024-05-09", "C8", "V8", "c", at(1)),
        ("O4", "2024-05-01", "C1", "V1", "z", at(1)),
        ("O4", None, None, None, "a", at(2)),
        (" o1", "2024-05-09", "C5", "V5", "a", at(1)),
        ("O5", "2024-05-01", "AB", "V1", "a", at(1)),
        ("O5", "2024-05-01", "A", "V1", "a", at(1)),
        ("O5", "2024-05-01", "Á", "V1", "a", at(1)),
    ]
    schema = "order_id string, order_date string, customer_code string, seller_id string, source_file string, file_time timestamp"
    for order in (rows, rows[::-1] + rows):
        headers = spark.createDataFrame(order, schema)
        found = {r.order_id: (str(r.order_date), r.customer_id, r.seller_id) for r in refined.current_headers(headers).collect()}
        assert found == {
            "O1": ("2024-05-02", "C3", "V9"),
            "O2": ("2024-05-02", "C7", None),
            "O3": ("2024-05-09", "C8", "V8"),
            "O4": ("None", None, None),
            " o1": ("2024-05-09", "C5", "V5"),
            "O5": ("2024-05-01", "A", "V1"),
        }


def test_components_of_a_small_graph_take_few_partitions(spark):
    from strata.operators.components import connected_components

    confs = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {c: spark.conf.get(c) for c in confs}
    try:
        for c, v in confs.items():
            spark.conf.set(c, v)
        links = spark.range(100).selectExpr("id AS node", "id DIV 10 AS group")
        found = connected_components(links.select("node"), links)
        assert found.rdd.getNumPartitions() <= 2
        assert {(r.node, r.component) for r in found.collect()} == {(n, n // 10 * 10) for n in range(100)}
    finally:
        for c, v in before.items():
            spark.conf.set(c, v)
