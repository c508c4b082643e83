"""Incremental refresh: newly landed files alone bring all layers up to date.

A load takes the files that landed since the last one.  Their rows are added
to the raw tables, and only the orders they touch are carried through the
refined and gold sales facts, so a late header or delivery completes sales stored
long ago.  Delivery and ticket rows are cleaned once, when they land.

The sales tables are stored in parts, each a range of order numbers.  Orders are
numbered as they are placed, so a day's files touch few parts, and all others are
neither read nor written.  The files of a load are recorded before its rows are
stored.  A load that was stopped is repeated with the same files, rebuilding its
parts from the raw tables, before new files are taken.  A faulty file is withdrawn in
the same way: its load is repeated without it, so sales fall back to the next best
header or delivery.  Landing files are kept until no load needs them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import net_amount, normalize, parse_decimal
from strata.functions.kpi import CANCELLED
from strata.plans import gold, refined
from strata.plans.gold import GOLD_CTES
from strata.plans.refresh import LayeredRefresh, add_lineage
from strata.sources import Exports

#: Raw tables that grow file by file, with the column that names an order.
LANDED = {"order_items": "order_id", "order_headers": "order_id", "deliveries": "order_ref", "tickets": "order_id"}
SALES_SOURCES = ("order_items", "order_headers", "deliveries")
#: What the gold sales fact takes from an order's delivery.
DELIVERY_COLUMNS = ("shipping_mode", "carrier_name", "shipping_cost", "dispatched_at", "delivered_at")
FACTS = {"fact_sales", "fact_logistics", "fact_occurrences", "fct_sales_master", "fct_customer_experience"}

ORDERS_PER_PART = 1_000_000
NUMBERED_PARTS, OTHER_PARTS = 4096, 16
#: Ranges that the orders of one part are joined in.
SLICES = 16
#: Up to so many touched orders are looked up in their parts; for more, the parts are rebuilt whole.
FEW_ORDERS = 500_000


def order_key(order_id: str) -> F.Column:
    """What the rows of one order share; rows without an order id form one order."""
    return F.coalesce(normalize(order_id), F.lit("")).alias("_order")


def order_part(order_id: str, orders_per_part: int = ORDERS_PER_PART) -> F.Column:
    """The part an order is stored in: a range of order numbers, or a few parts for ids of another form."""
    number = F.regexp_extract(normalize(order_id), "^[A-Z]*([0-9]{1,18})$", 1).try_cast("long")
    ranged = F.pmod(F.floor(number / F.lit(orders_per_part)), F.lit(NUMBERED_PARTS))
    other = F.lit(NUMBERED_PARTS) + F.pmod(F.xxhash64(order_key(order_id)), F.lit(OTHER_PARTS))
    return F.coalesce(ranged, other).cast("int").alias("_part")


def by_slice(rows: DataFrame, order_id: str) -> DataFrame:
    """Rows partitioned by ``_slice``, a range of orders inside one part.

    Tables that are partitioned so are joined by order without moving rows again, and
    each task of the join holds few parts.
    """
    number = F.regexp_extract(normalize(order_id), "^[A-Z]*([0-9]{1,18})$", 1).try_cast("long")
    other = F.pmod(F.xxhash64(order_key(order_id)), F.lit(OTHER_PARTS * SLICES * SLICES))
    ranged = F.floor(number / F.lit(ORDERS_PER_PART // SLICES))
    return rows.withColumn("_slice", F.coalesce(ranged, -1 - other)).repartition("_slice")


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins keep rows that are partitioned by some of the join's keys, such as ``_slice``, where they are."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def landed_on_weekday(exports: Exports, weekday: int) -> DataFrame:
    """``(table_name, source_file)`` of the files that landed on a day of the week, 1 for Sunday to 7."""
    files = [exports.table(t).filter(F.dayofweek("file_time") == weekday).select(F.lit(t).alias("table_name"), "source_file") for t in LANDED]
    return reduce(DataFrame.unionByName, files).distinct()


class IncrementalRefresh(LayeredRefresh):
    """Loads of one lake; it must not be shared with full refreshes."""

    def load(self, until: dt.datetime | None = None) -> int:
        """Take all files that landed before ``until`` and were not taken yet.

        Returns the number of the last load with such a file, 0 if there is none.
        Without new files nothing is written.
        """
        files = self.lake.table("raw", "landed_files") if self.lake.exists("raw", "landed_files") else None
        last = files.agg(F.max("load")).first()[0] if files is not None else 0
        self._resume()
        landed = [
            self.exports.table(t).select(F.lit(t).alias("table_name"), "source_file", "file_time").distinct() for t in LANDED
        ]
        new = reduce(DataFrame.unionByName, landed)
        if until is not None:
            new = new.filter(F.col("file_time") < F.lit(until))
        if files is not None:
            new = new.join(files, ["table_name", "source_file", "file_time"], "left_anti")
        if not new.isEmpty():
            new = new.withColumns({"load": F.lit(last + 1), "withdrawn": F.lit(False)})
            self._record(new if files is None else files.unionByName(new), [last + 1])
            self._apply([last + 1], whole=not last)
        elif files is None:
            return 0
        taken = self.lake.table("raw", "landed_files")
        if until is not None:
            taken = taken.filter(F.col("file_time") < F.lit(until))
        return taken.agg(F.max("load")).first()[0] or 0

    def withdraw(self, files: DataFrame) -> None:
        """Take landed files, ``(table_name, source_file)``, out of all layers, as if they had never landed.

        Later loads pass over them until :meth:`land_again`.  Files withdrawn before, or
        never landed, change nothing.
        """
        self._resume()
        named = files.select("table_name", "source_file", F.lit(True).alias("_named")).distinct()
        landed = self.lake.table("raw", "landed_files").join(named, ["table_name", "source_file"], "left")
        hit = F.col("_named").isNotNull() & ~F.col("withdrawn")
        loads = sorted(r.load for r in landed.filter(hit).select("load").distinct().collect())
        if loads:
            self._record(landed.withColumn("withdrawn", F.col("withdrawn") | F.col("_named").isNotNull()).drop("_named"), loads)
            self._resume()

    def land_again(self, files: DataFrame) -> int:
        """Load withdrawn files, ``(table_name, source_file)``, anew together with all that is new."""
        self._resume()
        named = files.select("table_name", "source_file").withColumn("withdrawn", F.lit(True))
        keys = ["table_name", "source_file", "withdrawn"]
        self._record(self.lake.table("raw", "landed_files").join(named, keys, "left_anti"), [])
        return self.load()

    def _record(self, files: DataFrame, loads: list[int]) -> None:
        """Store the list of landed files, and first the loads that are to be carried through after it."""
        # a load announced without its files finds none of them, and repeating a load is harmless
        self.lake.replace(self.spark.createDataFrame([(n,) for n in loads], "load int").coalesce(1), "raw", "open_loads")
        self.lake.replace(files, "raw", "landed_files")

    def _resume(self) -> None:
        """Repeat the loads that were announced and not finished."""
        if self.lake.exists("raw", "open_loads") and self.lake.exists("raw", "landed_files"):
            loads = sorted(r.load for r in self.lake.table("raw", "open_loads").collect())
            if loads:
                self._apply(loads, whole=True)

    def _write_all(self, layer: str, frames: dict[str, DataFrame]) -> None:
        """Dimensions are rebuilt as in a full refresh; facts are kept up to date in parts."""
        super()._write_all(layer, {t: df for t, df in frames.items() if t not in FACTS and t not in LANDED})

    def _write_parts(self, load: int, layer: str, frames: dict[str, DataFrame], *by: str) -> None:
        """Store the rows of one load; parts that it held before and has no rows for now are emptied."""
        held = {t: [(load, n) for n in self.lake.part_values(layer, t, load)] for t in frames}
        with ThreadPoolExecutor(max_workers=self.parallel_writes) as pool:
            writes = [pool.submit(self.lake.replace_parts, df, layer, t, *by, emptied=held[t]) for t, df in frames.items()]
            for write in writes:
                write.result()

    def _apply(self, loads: list[int], whole: bool) -> None:
        """Carry loads through all layers; ``whole`` rebuilds every order of the parts they touch."""
        for load in loads:
            self._add_raw_rows(load)
        self.ingest_raw()
        for load in loads:
            self._clean_rows(load)
            with joined_in_place(self.spark):
                self._update_sales(load, whole)
        self.refresh_refined()
        self.refresh_gold()
        self.refresh_quality()
        self.publish_view()
        self.lake.replace(self.spark.createDataFrame([], "load int"), "raw", "open_loads")

    def _add_raw_rows(self, load: int) -> None:
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        files = self.lake.table("raw", "landed_files").filter((F.col("load") == load) & ~F.col("withdrawn"))
        rows = {}
        for table, order_id in LANDED.items():
            own = files.filter(F.col("table_name") == table).select("source_file", "file_time")
            given = self.exports.table(table)
            new = given.join(own, ["source_file", "file_time"], "left_semi").select(*given.columns)
            rows[table] = add_lineage(new, F.col("source_file"), at).select("*", F.lit(load).alias("_load"), order_part(order_id))
        self._write_parts(load, "raw", rows, "_load", "_part")

    def _clean_rows(self, load: int) -> None:
        """Refined and gold rows that depend on one raw row each."""
        new = lambda table: self.lake.parts("raw", table).filter(F.col("_load") == load)
        tags = F.lit(load).alias("_load"), order_part("order_id")
        logistics, occurrences = refined.fact_logistics(new("deliveries")), refined.fact_occurrences(new("tickets"))
        experience = gold.fct_customer_experience(occurrences)
        cleaned = {"fact_logistics": logistics.select("*", *tags), "fact_occurrences": occurrences.select("*", *tags)}
        self._write_parts(load, "refined", cleaned, "_load", "_part")
        self._write_parts(load, "gold", {"fct_customer_experience": experience.select("*", *tags)}, "_load", "_part")

    def _touched(self, after: int, until: int) -> tuple[DataFrame, set[int]]:
        """Orders with rows in the loads after ``after`` and up to ``until``, and the parts they are stored in."""
        new = (F.col("_load") > after) & (F.col("_load") <= until)
        keys = [self.lake.parts("raw", t).filter(new).select(order_key(LANDED[t])) for t in SALES_SOURCES]
        numbers = {n for t in SALES_SOURCES for load in range(after + 1, until + 1) for n in self.lake.part_values("raw", t, load)}
        return reduce(DataFrame.unionByName, keys), numbers

    def _update_sales(self, load: int, whole: bool) -> None:
        touched, numbers = self._touched(load - 1, load)
        near = F.col("_part").isin(numbers)
        whole = whole or touched.agg(F.approx_count_distinct("_order")).first()[0] > FEW_ORDERS
        few = F.broadcast(touched.distinct())

        def rows(layer: str, table: str, order_id: str, how: str = "left_semi") -> DataFrame:
            stored = self.lake.parts(layer, table).filter(near)
            if whole:
                return stored
            return stored.withColumn("_key", order_key(order_id)).join(few, F.col("_key") == F.col("_order"), how).drop("_key")

        def sliced(layer: str, table: str, order_id: str) -> DataFrame:
            return by_slice(rows(layer, table, order_id).drop("_load", "_part"), order_id)

        def update(layer: str, table: str, fresh: DataFrame) -> None:
            fresh = fresh.select("*", order_part("order_id"))
            if not whole:
                kept = rows(layer, table, "order_id", "left_anti").select(*fresh.columns)
                fresh = kept.unionByName(fresh)
            held = self.lake.part_values(layer, table) & numbers if whole else ()
            self.lake.replace_parts(fresh, layer, table, "_part", emptied=[(n,) for n in held])

        items, headers = sliced("raw", "order_items", "order_id"), sliced("raw", "order_headers", "order_id")
        sales = refined.fact_sales(items, headers, carry=("_slice",), within=("_slice",))
        joined = gold.with_delivery(sales, sliced("refined", "fact_logistics", "order_id"), within=("_slice",))
        # stored with their delivery, sales become the gold fact without a second join
        delivery = F.struct(*[f"d_{c}" for c in DELIVERY_COLUMNS]).alias("_delivery")
        update("refined", "fact_sales", joined.select(*[c for c in sales.columns if c != "_slice"], delivery))
        if self.lake.part_values("refined", "fact_sales"):
            stored = rows("refined", "fact_sales", "order_id").select("*", "_delivery.*")
            update("gold", "fct_sales_master", gold.delivered_sales(stored))
        else:
            update("gold", "fct_sales_master", gold.delivered_sales(joined))

    def order_changes(self, before: int, after: int) -> DataFrame:
        """Orders whose sales the loads after ``before`` and up to ``after`` added to or completed.

        Per order: its item rows, how many of them have a header and a delivery, and their
        net revenue, as of each of the two loads.
        """
        touched, numbers = self._touched(before, after)
        touched = touched.distinct()
        near = F.col("_part").isin(numbers)

        def stored(layer: str, table: str) -> DataFrame:
            return self.lake.parts(layer, table).filter(near & (F.col("_load") <= after))

        value, status = parse_decimal("total_item"), normalize("item_status")
        items = (
            stored("raw", "order_items")
            .select("order_id", order_key("order_id"), "_load", value.alias("value"), F.coalesce(status, F.lit("")).alias("status"))
            .join(touched, "_order", "left_semi")
            .groupBy("order_id", "_order", "_load")
            .agg(F.count(F.lit(1)).alias("items"), F.sum(net_amount("value", F.col("status"), CANCELLED)).alias("net"))
        )
        headers = stored("raw", "order_headers").groupBy("order_id").agg(F.min("_load").alias("header"))
        deliveries = stored("refined", "fact_logistics").filter(F.col("order_id").isNotNull()).groupBy(
            F.col("order_id").alias("_order")
        ).agg(F.min("_load").alias("delivery"))
        joined = items.join(headers, "order_id", "left").join(deliveries, "_order", "left")
        out = []
        for name, load in (("before", before), ("after", after)):
            loaded = F.col("_load") <= load
            count = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("items"))), F.lit(0)).cast("long")
            out += [
                count(loaded).alias(f"items_{name}"),
                count(loaded & (F.col("header") <= load)).alias(f"with_header_{name}"),
                count(loaded & (F.col("delivery") <= load)).alias(f"with_delivery_{name}"),
                F.coalesce(F.sum(F.when(loaded, F.col("net"))), F.lit(0)).cast("decimal(28,2)").alias(f"net_revenue_{name}"),
            ]
        counts = ("items", "with_header", "with_delivery")
        changed = reduce(lambda a, b: a | b, [F.col(f"{c}_before") != F.col(f"{c}_after") for c in counts])
        order_id = F.col("_order").alias("order_id")
        columns = [f"{c}_{when}" for c in (*counts, "net_revenue") for when in ("before", "after")]
        return joined.groupBy("_order").agg(*out).filter(changed).select(order_id, *columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the orders changed by the files that land from 2026-12-01 on.
# ---------------------------------------------------------------------------
ORDER_CHANGES_SQL = """
WITH i AS (
    SELECT order_id AS raw_id, upper(trim(order_id, ' ')) AS order_id, file_time < TIMESTAMPTZ '2026-12-01 00:00:00+00' AS early,
           CASE WHEN upper(trim(item_status, ' ')) = 'CANCELADO' THEN 0
                WHEN regexp_full_match(trim(total_item, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN try_cast(trim(total_item, ' ') AS DECIMAL(18,2)) END AS net
    FROM order_items
), h AS (
    SELECT order_id AS raw_id, min(file_time) < TIMESTAMPTZ '2026-12-01 00:00:00+00' AS early FROM order_headers GROUP BY 1
), d AS (
    SELECT upper(trim(order_ref, ' ')) AS order_id, min(file_time) < TIMESTAMPTZ '2026-12-01 00:00:00+00' AS early
    FROM deliveries WHERE order_ref IS NOT NULL GROUP BY 1
), o AS (
    SELECT i.order_id, count(*) FILTER (WHERE i.early) AS items_before, count(*) AS items_after,
           count(*) FILTER (WHERE i.early AND h.early) AS with_header_before, count(h.early) AS with_header_after,
           count(*) FILTER (WHERE i.early AND d.early) AS with_delivery_before, count(d.early) AS with_delivery_after,
           CAST(coalesce(sum(net) FILTER (WHERE i.early), 0) AS DECIMAL(28,2)) AS net_revenue_before,
           CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net_revenue_after
    FROM i LEFT JOIN h USING (raw_id) LEFT JOIN d ON i.order_id = d.order_id GROUP BY i.order_id
)
SELECT * FROM o WHERE items_before <> items_after OR with_header_before <> with_header_after OR with_delivery_before <> with_delivery_after
"""

#: The sales fact as if no file that landed on a Monday had ever been there.
SALES_WITHOUT_MONDAYS_SQL = "WITH " + ", ".join(
    f"""{table} AS (
    SELECT * FROM main.{table} WHERE source_file NOT IN (
        SELECT source_file FROM main.{table} WHERE dayofweek(timezone('UTC', file_time)) = 1)
)"""
    for table in LANDED
) + "," + GOLD_CTES + " SELECT * FROM g_sales_master"
