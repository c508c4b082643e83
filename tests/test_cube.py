"""The sales cube on made-up sales, with totals worked out by hand."""

from decimal import Decimal as D

from strata.plans.cube import HIERARCHIES, sales_cube

SCHEMA = (
    "order_id string, year int, quarter int, category string, subcategory string, region_name string, state string, "
    "channel_name string, total_item_value decimal(18,2), net_revenue decimal(18,2)"
)


def test_subtotals_count_each_order_once(spark):
    rows = [
        ("O1", 2024, 1, "PAPER", "A4", "SUL", "SC", "WEB", D(10), D(10)),
        ("O1", 2024, 1, "PAPER", "A3", "SUL", "SC", "WEB", D(5), D(0)),
        ("O1", 2024, 1, "INK", "RED", "SUL", "SC", "WEB", None, None),
        ("O2", 2024, 2, "PAPER", "A4", "SUL", "PR", "WEB", D(7), D(7)),
        ("O2", 2025, 1, "PAPER", "A4", None, None, None, D(1), D(1)),  # one order id with two headers
        (None, None, None, None, None, "SUL", "SC", "WEB", D(2), D(2)),
        (None, None, None, None, None, "SUL", "SC", "WEB", D(2), D(2)),
    ]
    cube = {tuple(r)[:11]: tuple(r)[11:] for r in sales_cube(spark.createDataFrame(rows, SCHEMA)).collect()}
    none = (None,) * 7
    assert len({k[:4] for k in cube}) == 54
    assert cube[(0, 0, 0, 0, *none)] == (7, 2, D(27), D(22))
    year = lambda y, q=None: (y, q, None, None, None, None, None)
    assert cube[(1, 0, 0, 0, *year(2024))] == (4, 2, D(22), D(17))
    assert cube[(1, 0, 0, 0, *year(2025))] == (1, 1, D(1), D(1))
    assert cube[(1, 0, 0, 0, *year(None))] == (2, 0, D(4), D(4))
    assert cube[(2, 0, 0, 0, *year(2024, 1))] == (3, 1, D(15), D(10))
    assert cube[(0, 1, 0, 0, None, None, "PAPER", None, None, None, None)] == (4, 2, D(23), D(18))
    assert cube[(0, 2, 0, 0, None, None, "PAPER", "A4", None, None, None)] == (3, 2, D(18), D(18))
    assert cube[(0, 2, 0, 0, None, None, "INK", "RED", None, None, None)] == (1, 1, None, None)
    assert cube[(0, 0, 1, 1, None, None, None, None, "SUL", None, "WEB")] == (6, 2, D(26), D(21))
    assert cube[(0, 0, 2, 0, None, None, None, None, None, None, None)] == (1, 1, D(1), D(1))
    assert len(cube) == sum(
        len({tuple(r[i + 1] if i in shown else None for i in range(7)) for r in rows})
        for shown in ({*range(t), *range(2, 2 + p), *range(4, 4 + g), *range(6, 6 + c)} for t in range(3) for p in range(3) for g in range(3) for c in range(2))
    )
    assert sales_cube(spark.createDataFrame([], SCHEMA)).columns[:4] == list(HIERARCHIES)


def test_orders_of_many_groups_are_counted_the_same(spark):
    """Orders beyond the size that is compared pair by pair give the totals that comparison gives."""
    rows = [
        (f"O{i % 7}" if i % 11 else None, 2024 + i % 2, 1 + i % 3, f"C{i % 4}", f"S{i % 5}" if i % 3 else None, "SUL", f"U{i % 2}", "WEB", D(i), D(i))
        for i in range(120)
    ]
    sales = spark.createDataFrame(rows, SCHEMA)
    compared, spread, mixed = (sorted(map(repr, sales_cube(sales, n).collect())) for n in (1000, 1, 14))
    assert compared == spread == mixed
    shown = [(r[0], r[3]) for r in rows if r[0]]
    by_category = {r.category: r.orders for r in sales_cube(sales, 1).filter("time_level = 0 AND product_level = 1 AND region_level = 0 AND channel_level = 0").collect()}
    assert by_category == {c: len({o for o, x in shown if x == c}) for c in {c for _, c in shown}}
