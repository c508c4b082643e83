"""Full refresh: landing exports -> raw -> refined -> gold -> quality -> view.

Each layer reads only stored tables of the layer before it, and every write
replaces its table, so a rerun -- or a restart after a failure at any point
-- leaves the same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.lake import Lake
from strata.plans import gold, quality, refined
from strata.plans.gold import GOLD_CTES
from strata.session import ensure_utc
from strata.sources import REGIONS_FILE, Exports, read_regions_lines, read_seller_lines

# Raw tables loaded as they come, by name.
AS_GIVEN = (
    "order_headers",
    "order_items",
    "deliveries",
    "tickets",
    "product_dump",
    "crm_customers",
    "sales_channels",
)
RAW_TABLES = AS_GIVEN + ("sellers", "regions")
REFINED_TABLES = (
    "dim_products",
    "dim_clients",
    "dim_regions",
    "fact_sales",
    "fact_logistics",
    "fact_occurrences",
    "dim_sellers",
)
GOLD_TABLES = (
    "dim_locations_gold",
    "dim_products_gold",
    "dim_calendar",
    "fct_sales_master",
    "fct_customer_experience",
    "dim_sellers",
    "dq_detailed_gaps",
    "dq_conciliacao_vendas",
    "vw_analytics_master",
)

# Large facts are written sorted by their usual filter column within each task.
CLUSTER_BY = {
    "fact_sales": ("order_date",),
    "fct_sales_master": ("order_date",),
    "fact_logistics": ("dispatched_at",),
    "fct_customer_experience": ("created_at",),
}

COUNT_SCHEMA = T.StructType(
    [T.StructField("raw_table", T.StringType()), T.StructField("row_count", T.LongType())]
)
LAYER_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def add_lineage(df: DataFrame, source: F.Column | str | None, at: dt.datetime) -> DataFrame:
    """Add ``_ingestion_timestamp`` (one instant per load) and ``_source_file``."""
    if source is None:
        src = F.col("_metadata.file_name")
    elif isinstance(source, str):
        src = F.lit(source)
    else:
        src = source
    return df.withColumns(
        {"_ingestion_timestamp": F.lit(at).cast("timestamp"), "_source_file": src}
    )


def raw_sources(exports: Exports, at: dt.datetime) -> dict[str, DataFrame]:
    """Every raw table's frame, lineage included, by raw table name."""
    out = {}
    for name in AS_GIVEN:
        df = exports.table(name)
        source = F.col("source_file") if "source_file" in df.columns else None
        out[name] = add_lineage(df, source, at)
    out["sellers"] = add_lineage(read_seller_lines(exports.landing_lines), F.col("source_file"), at)
    out["regions"] = add_lineage(read_regions_lines(exports.landing_lines), REGIONS_FILE, at)
    return out


class LayeredRefresh:
    """The layered refresh of one lake from one folder of landing exports."""

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        exports: Exports,
        calendar_start: dt.date = gold.CALENDAR_START,
        calendar_end: dt.date = gold.CALENDAR_END,
        reconcile_floor: int = 900,
        parallel_writes: int = 4,
    ):
        ensure_utc(spark)
        self.spark = spark
        self.lake = lake
        self.exports = exports
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.reconcile_floor = reconcile_floor
        self.parallel_writes = parallel_writes
        self.counts: list[tuple[str, str, int]] = []

    def _layer(self, layer: str):
        return lambda table: self.lake.table(layer, table)

    def _write(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        stored, rows = self.lake.replace(df, layer, table)
        self.counts.append((layer, table, rows))
        return stored

    def _write_all(self, layer: str, frames: dict[str, DataFrame]) -> None:
        """Write independent tables of one layer as concurrent Spark jobs.

        Small dimension writes leave most of the cluster idle; submitting them
        together lets the scheduler fill it.  Counts are recorded in the given
        order whatever order the writes finish in.
        """
        with ThreadPoolExecutor(max_workers=self.parallel_writes) as pool:
            futures = {
                t: pool.submit(self.lake.replace, df, layer, t, CLUSTER_BY.get(t, ()))
                for t, df in frames.items()
            }
            for table, future in futures.items():
                self.counts.append((layer, table, future.result()[1]))

    # raw -------------------------------------------------------------------
    def ingest_raw(self, at: dt.datetime | None = None) -> DataFrame:
        """Replace one raw table per source and list them with their row counts."""
        self.lake.create_layers("raw")
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        before = len(self.counts)
        self._write_all("raw", raw_sources(self.exports, at))
        rows = [Row(raw_table=t, row_count=n) for _, t, n in self.counts[before:]]
        return self.spark.createDataFrame(rows, COUNT_SCHEMA)

    # refined ---------------------------------------------------------------
    def refresh_refined(self) -> None:
        raw = self._layer("raw")
        self.lake.create_layers("refined")
        self._write_all(
            "refined",
            {
                "dim_products": refined.dim_products(raw("product_dump")),
                "dim_clients": refined.dim_clients(raw("crm_customers")),
                "dim_regions": refined.dim_regions(raw("regions")),
                "fact_sales": refined.fact_sales(raw("order_items"), raw("order_headers")),
                "fact_logistics": refined.fact_logistics(raw("deliveries")),
                "fact_occurrences": refined.fact_occurrences(raw("tickets")),
                "dim_sellers": refined.dim_sellers(raw("sellers"), raw("sales_channels")),
            },
        )

    # gold ------------------------------------------------------------------
    def refresh_gold(self) -> None:
        ref = self._layer("refined")
        self.lake.create_layers("gold")
        self._write_all(
            "gold",
            {
                "dim_locations_gold": gold.dim_locations(ref("dim_sellers"), ref("dim_regions")),
                "dim_products_gold": gold.dim_products(ref("dim_products")),
                "dim_calendar": gold.dim_calendar(self.spark, self.calendar_start, self.calendar_end),
                "fct_sales_master": gold.fct_sales_master(ref("fact_sales"), ref("fact_logistics")),
                "fct_customer_experience": gold.fct_customer_experience(ref("fact_occurrences")),
                "dim_sellers": gold.dim_sellers(ref("dim_sellers")),
            },
        )

    def refresh_quality(self) -> None:
        ref = self._layer("refined")
        gaps = quality.detailed_gaps(
            ref("dim_products"), ref("fact_occurrences"), ref("fact_sales"), ref("dim_sellers")
        )
        self._write(gaps, "gold", "dq_detailed_gaps")
        verdict = quality.reconcile(
            self.lake.table("raw", "order_items"),
            self.lake.table("gold", "fct_sales_master"),
            floor=self.reconcile_floor,
        )
        self._write(verdict, "gold", "dq_conciliacao_vendas")

    def publish_view(self) -> DataFrame:
        view = self.lake.publish_view(
            "gold",
            "vw_analytics_master",
            gold.ANALYTICS_VIEW_SPARK_SQL,
            fact="gold.fct_sales_master",
            calendar="gold.dim_calendar",
            products="gold.dim_products_gold",
            sellers="gold.dim_sellers",
            locations="gold.dim_locations_gold",
        )
        rows = view.agg(F.count(F.lit(1))).first()[0]
        self.counts.append(("gold", "vw_analytics_master", int(rows)))
        return view

    def run(self) -> DataFrame:
        """Refresh every layer in order and report each written table's row count."""
        self.counts = []
        self.ingest_raw()
        self.refresh_refined()
        self.refresh_gold()
        self.refresh_quality()
        self.publish_view()
        rows = [Row(layer=l, table_name=t, row_count=n) for l, t, n in self.counts]
        return self.spark.createDataFrame(rows, LAYER_COUNT_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the row counts each layer must end with.
# ---------------------------------------------------------------------------
_RAW_COUNTS = """
    SELECT 'order_headers' AS raw_table, count(*) AS row_count FROM order_headers
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'deliveries', count(*) FROM deliveries
    UNION ALL SELECT 'tickets', count(*) FROM tickets
    UNION ALL SELECT 'product_dump', count(*) FROM product_dump
    UNION ALL SELECT 'crm_customers', count(*) FROM crm_customers
    UNION ALL SELECT 'sales_channels', count(*) FROM sales_channels
    UNION ALL SELECT 'sellers', count(*) FROM r_sellers_raw
    UNION ALL SELECT 'regions', count(*) FROM r_regions_raw
"""

INGEST_LANDING_SQL = "WITH " + GOLD_CTES + _RAW_COUNTS

FULL_REFRESH_SQL = "WITH " + GOLD_CTES + """, raw_counts AS (""" + _RAW_COUNTS + """)
SELECT 'raw' AS layer, raw_table AS table_name, row_count FROM raw_counts
UNION ALL SELECT 'refined', 'dim_products', count(*) FROM r_dim_products
UNION ALL SELECT 'refined', 'dim_clients', count(*) FROM r_dim_clients
UNION ALL SELECT 'refined', 'dim_regions', count(*) FROM r_dim_regions
UNION ALL SELECT 'refined', 'fact_sales', count(*) FROM r_fact_sales
UNION ALL SELECT 'refined', 'fact_logistics', count(*) FROM r_fact_logistics
UNION ALL SELECT 'refined', 'fact_occurrences', count(*) FROM r_fact_occurrences
UNION ALL SELECT 'refined', 'dim_sellers', count(*) FROM r_dim_sellers
UNION ALL SELECT 'gold', 'dim_locations_gold', count(*) FROM g_dim_locations
UNION ALL SELECT 'gold', 'dim_products_gold', count(*) FROM g_dim_products
UNION ALL SELECT 'gold', 'dim_calendar', count(*) FROM g_dim_calendar
UNION ALL SELECT 'gold', 'fct_sales_master', count(*) FROM g_sales_master
UNION ALL SELECT 'gold', 'fct_customer_experience', count(*) FROM g_customer_experience
UNION ALL SELECT 'gold', 'dim_sellers', count(*) FROM r_dim_sellers
UNION ALL SELECT 'gold', 'dq_detailed_gaps',
    (SELECT count(*) FROM r_dim_products WHERE subcategory IS NULL OR product_status IS NULL)
    + (SELECT count(*) FROM r_fact_occurrences WHERE customer_id IS NULL)
    + (SELECT count(*) FROM r_fact_sales s WHERE NOT EXISTS (SELECT 1 FROM r_dim_sellers d WHERE d.seller_id = s.seller_id))
UNION ALL SELECT 'gold', 'dq_conciliacao_vendas', 1
UNION ALL SELECT 'gold', 'vw_analytics_master', count(*) FROM g_analytics
"""
