"""Reversible removal of lines that many documents share.

An index keeps, for every line, the documents that hold it (the exact
reference counts) and, per shard of the key space, a cuckoo filter of the
lines held often enough to be removed.  Adding documents and deleting
documents both update counts and filters, so a line comes back to the last
document that holds it when the others go.

To clean documents, their lines are first checked against the filter of their
shard; only those it may hold meet the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.cuckoo import CuckooFilter
from strata.llm.words import blocks
from strata.session import checkpoint_root

BLANKS = b" \t\n\v\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Repeated lines per filter, and checked lines per task, that sharding aims at.
SHARD_KEYS = 12_000
TASK_LINES = 1_000_000


def line_key(line: bytes) -> int | None:
    """64-bit key of a line without outer blanks and with A-Z lower-cased; None if it is short."""
    line = line.strip(BLANKS).lower()
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS:
        return None
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def line_references(docs: DataFrame) -> DataFrame:
    """``(key, doc_id)``: which documents hold which lines, each once."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, holders = [], []
            for doc, text in zip(block["doc_id"].to_pylist(), block["text"].cast(pa.binary()).to_pylist()):
                own = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
                found += own
                holders += [doc] * len(own)
            yield pa.record_batch([pa.array(found, pa.int64()), pa.array(holders, pa.int64())], ["key", "doc_id"])

    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    return lines.mapInArrow(keys, "key long, doc_id long").distinct()


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards))


@dataclass
class LineIndex:
    """``references (key, doc_id)``, ``repeated (key, documents, last_doc)``, ``filters (shard, filter)``."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def build(cls, docs: DataFrame) -> "LineIndex":
        """The index of all lines of ``docs``."""
        checkpoint_root(docs.sparkSession)
        references = line_references(docs).checkpoint()
        repeated = cls._repeated(references).checkpoint()
        shards = 1 + repeated.count() // SHARD_KEYS
        empty = docs.sparkSession.createDataFrame([], "shard long, filter binary")
        changes = repeated.select("key", F.lit(True).alias("added"))
        return cls(references, repeated, cls._updated(empty, changes, shards).checkpoint(), shards)

    @staticmethod
    def _repeated(references: DataFrame) -> DataFrame:
        counts = references.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_doc"))
        return counts.filter(F.col("documents") >= MIN_DOCUMENTS)

    @staticmethod
    def _updated(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
        """Filters after inserting the added keys and deleting the others; a shard's keys are bounded."""

        def update(table: pa.Table) -> pa.Table:
            old = [x for x in table["filter"].to_pylist() if x is not None]
            own = CuckooFilter(old[0] if old else b"")
            own.delete(table.filter(pc.invert(table["added"]))["key"].to_numpy())
            own.insert(table.filter(table["added"])["key"].to_numpy())
            return pa.table({"shard": table["shard"][:1], "filter": pa.array([own.to_bytes()], pa.binary())})

        rows = changes.select(_shard(shards).alias("shard"), "key", "added").unionByName(filters, allowMissingColumns=True)
        return rows.groupBy("shard").applyInArrow(update, "shard long, filter binary")

    def _changed(self, references: DataFrame) -> "LineIndex":
        references = references.checkpoint()
        repeated = self._repeated(references).checkpoint()
        before, after = self.repeated.select("key"), repeated.select("key")
        changes = after.join(before, "key", "left_anti").withColumn("added", F.lit(True)).unionByName(
            before.join(after, "key", "left_anti").withColumn("added", F.lit(False))
        )
        return LineIndex(references, repeated, self._updated(self.filters, changes, self.shards).checkpoint(), self.shards)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """The index after adding documents; adding one again changes nothing."""
        return self._changed(self.references.unionByName(line_references(docs)).distinct())

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """The index after deleting the documents of ``doc_ids (doc_id)``."""
        return self._changed(self.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti"))

    def possible(self) -> DataFrame:
        """References whose line the filter of its shard may hold.

        Each task streams its lines past one filter.  A shard is dealt over
        several tasks by document, so a line held everywhere is split too.
        """
        salts = 1 + self.references.count() // (self.shards * TASK_LINES)
        place = [_shard(self.shards).alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")]
        rows = self.references.select(*place, "key", "doc_id").unionByName(
            self.filters.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))),
            allowMissingColumns=True,
        )

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, shard = CuckooFilter(), None
            for batch in batches:
                shards = batch["shard"].to_numpy()
                cuts = np.r_[0, np.flatnonzero(shards[1:] != shards[:-1]) + 1, len(shards)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    part = batch.slice(a, b - a)
                    if shard != shards[a]:
                        held, shard = CuckooFilter(), shards[a]
                    filters = part["filter"].drop_null()
                    if len(filters):  # sorted ahead of the lines of its shard
                        held = CuckooFilter(filters[0].as_py())
                        part = part.filter(part["filter"].is_null())
                    yield part.select(["key", "doc_id"]).filter(pa.array(held.contains(part["key"].to_numpy())))

        tasks = rows.repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("filter").isNull())
        return tasks.mapInArrow(probe, "key long, doc_id long")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Documents without repeated lines, except in the document with the largest id that holds them.

        ``text`` is rewritten, ``n_lines`` (before) and ``n_dropped`` are added
        or replaced, all other columns stay.  A null or empty text counts as
        one empty line; documents with a null id are not changed.
        """
        docs = docs.drop("n_lines", "n_dropped")
        names = docs.columns
        own_drops = "_".join(["drops", *names])  # longer than any column of the table, so it clashes with none
        drops = (
            self.possible()
            .join(self.repeated, "key")
            .filter(F.col("doc_id") < F.col("last_doc"))
            .groupBy("doc_id")
            .agg(F.collect_list("key").alias(own_drops))
        )
        joined = docs.join(drops, "doc_id", "left")

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                texts, sizes, dropped = [], [], []
                for text, drop in zip(block["text"].cast(pa.binary()).to_pylist(), block[own_drops].to_pylist()):
                    lines = (text or b"").split(b"\n")
                    own = set(drop or ())
                    kept = [x for x in lines if line_key(x) not in own] if own else lines
                    texts.append(text if text is None else b"\n".join(kept))
                    sizes.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                out = {name: block[name] for name in names} | {
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_lines": pa.array(sizes, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(out)

        schema = StructType(docs.schema.fields).add("n_lines", "long").add("n_dropped", "long")
        return joined.mapInArrow(rewrite, schema)
