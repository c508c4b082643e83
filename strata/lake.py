"""The layered table store: raw, refined and gold schemas under one prefix.

Tables are Parquet files under a root folder, registered in the session
catalog as ``<prefix>_<layer>.<table>``.  Every write makes a new version of the
table in a folder of its own, and the newest version whose write was committed
is the table.  A stop during a write therefore leaves the rows from before
it, and another session finds the same tables on storage.  Old versions stay
for readers that still use them, until storage retention removes them.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import storage_root

log = logging.getLogger(__name__)

LAYERS = ("raw", "refined", "gold")
LAKE_ROOT_CONF = "spark.strata.lake.root"
#: Where the texts of published views are kept, as tables beside the layers.
VIEWS = "views"
#: Partition columns of tables that are updated in parts: the load that brought a row, and a range of orders.
PART_COLUMNS = ("_load", "_part")
#: Columns that tables in parts keep for their updates and do not show.
HIDDEN_COLUMNS = (*PART_COLUMNS, "_delivery")
PARTS_SUFFIX = "-parts"
VERSION = re.compile("v[0-9]{8}-")
VERSION_START = "v00000000-"


def folder_names(spark: SparkSession, path: str, marker: str = "") -> list[str]:
    """Names of the folders below ``path`` that hold ``marker``, in order."""
    context = spark.sparkContext
    to_path = context._jvm.org.apache.hadoop.fs.Path
    folder = to_path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(n for n in names if files.exists(to_path(folder, f"{n}/{marker}")))


class Lake:
    """Named layers of Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "strata"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str, prefix: str = "strata") -> "Lake":
        """The lake of one source folder.

        It lives under ``spark.strata.lake.root`` when the session sets it, else
        under the folder that ``spark.checkpoint.dir`` names.  Both outlast the
        session, so later ones find the same tables.
        """
        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
        base = spark.conf.get(LAKE_ROOT_CONF, None) or storage_root(spark)
        return cls(spark, f"{base.rstrip('/')}/lake_{tag}", f"{prefix}_{tag}")

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.schema(layer)}.{table}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _folders(self, path: str, marker: str = "") -> list[str]:
        return folder_names(self.spark, path, marker)

    def _versions(self, layer: str, table: str) -> list[str]:
        """Names of the committed versions of a table, oldest first."""
        folder = self.location(layer, table)
        parted = [n for n in self._folders(folder) if n.endswith(PARTS_SUFFIX)]  # each part is committed by itself
        return sorted({n for n in self._folders(folder, "_SUCCESS") if VERSION.match(n)}.union(parted))

    def _next_version(self, layer: str, table: str) -> str:
        return f"v{int(([VERSION_START] + self._versions(layer, table))[-1][1:9]) + 1:08d}"

    def current(self, layer: str, table: str) -> str:
        """Folder of the newest committed version of a table."""
        versions = self._versions(layer, table)
        if not versions:
            raise LookupError(f"no table {layer}.{table} below {self.root}")
        return f"{self.location(layer, table)}/{versions[-1]}"

    def create_layers(self, *layers: str) -> None:
        for layer in layers or LAYERS:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} "
                f"LOCATION '{self.root}/{layer}'"
            )

    def _register(self, layer: str, table: str) -> None:
        self.create_layers(layer)
        name, folder = self.name(layer, table), self.current(layer, table)
        known = self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType
        if known:
            self.spark.sql(f"DROP {'VIEW' if known == 'VIEW' else 'TABLE'} {name}")
        if folder.endswith(PARTS_SUFFIX):  # a view always sees the parts that are there
            columns = ", ".join(f"`{c}`" for c in self.table_at(folder).columns)
            self.spark.sql(f"CREATE VIEW {name} AS SELECT {columns} FROM parquet.`{folder}`")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")

    def replace(
        self, df: DataFrame, layer: str, table: str, cluster_by: tuple[str, ...] = ()
    ) -> tuple[DataFrame, int]:
        """Store a new version of a table's rows and schema; return the stored table and its row count.

        ``cluster_by`` sorts rows within each write task (no shuffle), so the
        Parquet min/max statistics of those columns let filtered scans skip
        row groups.  The count is read back from the stored files, where
        Parquet keeps row counts in each footer, so it does not recompute the
        written frame.
        """
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        df.write.parquet(f"{self.location(layer, table)}/{self._next_version(layer, table)}-{uuid.uuid4().hex[:8]}")
        self._register(layer, table)
        rows = self.table(layer, table).count()
        log.info("wrote %s.%s: %d rows", layer, table, rows)
        return self.table(layer, table), rows

    def overwrite_rows(self, df: DataFrame, layer: str, table: str) -> tuple[DataFrame, int]:
        """Replace a table's rows, refusing a frame whose schema differs from the stored one."""
        if self.exists(layer, table):
            stored = [(f.name, f.dataType.simpleString()) for f in self.table(layer, table).schema.fields]
            given = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
            if stored != given:
                raise ValueError(f"schema of {layer}.{table} is {stored}, not {given}")
        return self.replace(df, layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Add rows to a table, matching columns by name."""
        df.write.mode("append").parquet(self.current(layer, table))
        self._register(layer, table)
        return self.table(layer, table)

    def part_values(self, layer: str, table: str, load: int | None = None) -> set[int]:
        """Values of ``_part`` that a table holds or held rows of: all of them, or those of one load."""
        versions = self._versions(layer, table)
        if not versions or not versions[-1].endswith(PARTS_SUFFIX):
            return set()
        folder = self.current(layer, table) + ("" if load is None else f"/_load={load}")
        return {int(n.partition("=")[2]) for n in self._folders(folder) if n.startswith("_part=")}

    def replace_parts(self, df: DataFrame, layer: str, table: str, *by: str, emptied: Iterable[tuple] = ()) -> None:
        """Replace the parts of a table that ``df`` has rows for, and leave all others as they are.

        ``by`` names the :data:`PART_COLUMNS` that part the table, always the same ones.
        ``emptied`` lists stored parts that lose their rows if ``df`` has none for them.  A
        stop may leave some parts old, new or missing, so callers repeat the same write.
        Rows are written where they are: each task adds a file to every part that it has rows of.
        """
        versions = self._versions(layer, table)
        if not (versions and versions[-1].endswith(PARTS_SUFFIX)):
            if df.isEmpty():  # keeps the schema until rows come
                if not versions:
                    self.replace(df.drop(*HIDDEN_COLUMNS), layer, table)
                return
            folder = f"{self.location(layer, table)}/{self._next_version(layer, table)}{PARTS_SUFFIX}"
        else:
            folder = self.current(layer, table)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(folder)
        left = set(emptied)
        left -= {tuple(r) for r in df.select(*by).distinct().collect()} if left else set()
        for part in left:
            path = "/".join(f"{c}={v}" for c, v in zip(by, part))
            df.drop(*by).limit(0).write.mode("overwrite").parquet(f"{folder}/{path}")
        self._register(layer, table)

    def parts(self, layer: str, table: str) -> DataFrame:
        """A table with the columns that part it; filters on them skip whole parts."""
        df = self.spark.read.parquet(self.current(layer, table))
        return df.withColumns({c: F.lit(None).cast("int") for c in PART_COLUMNS if c not in df.columns})

    def table_at(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(folder).drop(*HIDDEN_COLUMNS)

    def table(self, layer: str, table: str) -> DataFrame:
        if not self.exists(layer, table):  # a view
            return self.spark.table(self.name(layer, table))
        if not self.spark.catalog.tableExists(self.name(layer, table)):
            self._register(layer, table)
        return self.table_at(self.current(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return bool(self._versions(layer, table))

    def publish_view(self, layer: str, view: str, sql_template: str, **tables: str) -> DataFrame:
        """Create or replace a view whose SQL names tables of this lake, and store its text beside them."""
        text = self.spark.createDataFrame([(sql_template, tables)], "template string, tables map<string,string>")
        folder = f"{self.location(VIEWS, f'{layer}.{view}')}/{self._next_version(VIEWS, f'{layer}.{view}')}"
        text.coalesce(1).write.parquet(f"{folder}-{uuid.uuid4().hex[:8]}")
        return self._create_view(layer, view, sql_template, tables)

    def _create_view(self, layer: str, view: str, sql_template: str, tables: dict[str, str]) -> DataFrame:
        self.create_layers(layer)
        names = {k: self.name(*v.split(".", 1)) for k, v in tables.items()}
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS "
            + sql_template.format(**names)
        )
        return self.spark.table(self.name(layer, view))

    def register(self) -> list[str]:
        """Make every stored table and published view usable by name in this session; return the names.

        Catalogs that live only as long as their session know nothing of earlier ones.
        """
        names = []
        for layer in LAYERS:
            for table in self._folders(f"{self.root}/{layer}"):
                if self.exists(layer, table):
                    self._register(layer, table)
                    names.append(self.name(layer, table))
        for entry in self._folders(f"{self.root}/{VIEWS}"):
            if self.exists(VIEWS, entry):
                layer, view = entry.split(".", 1)
                text = self.spark.read.parquet(self.current(VIEWS, entry)).first()
                self._create_view(layer, view, text.template, text.tables)
                names.append(self.name(layer, view))
        return names

    def tables(self, layer: str) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.schema(layer)))
