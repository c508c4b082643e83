"""Near-duplicate documents by an LSH forest of minhash signatures.

Every document gets one signature of minhash values.  Each tree of the forest
sorts the documents by another order of that signature, and documents with a
long common prefix are neighbours and so candidates.  Candidates are first
joined by their signatures into loose families, then linked on their full
shingle sets.

The depth of a tree adapts to each region.  Where few documents share the
shortest prefix that counts, all of them are compared.  Where many do, each is
first compared with its neighbours in sorted order, those of the longest
common prefix.  That joins most copies, and only documents outside the
region's largest group are then compared with the rest.  So a dense region
finds the links that comparing all of its documents would find, while a
group of copies costs in proportion to its size.

With similarity ``s``, ``trees`` trees and depth ``d``, a link of exactly that
similarity is missed with probability ``(1 - s**d) ** trees``: 3e-5 at the
defaults, less for closer copies, and the same in regions of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.words import blocks, distinct_shingles, mix, split_words, whole_groups
from strata.operators.components import connected_components
from strata.session import checkpoint_root

#: Component numbers of a list of payloads, and what adds payloads to rows of documents.
Components = Callable[[list[bytes]], np.ndarray]
Attach = Callable[[DataFrame], DataFrame]

TREES = 20
DEPTH = 4
#: Trees whose orders bring the members of a large family together.
FAMILY_TREES = (0, 7, 13)
#: Documents, and shingles, that one task compares at once.
BLOCK_DOCS = 2048
BLOCK_SHINGLES = 2_000_000
#: Share of equal signature values that makes two documents one family; five
#: standard deviations below a true similarity of 0.8.
LOOSE = 0.58

_RNG = np.random.default_rng(7)
_FLIPS = _RNG.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)
_FACTORS = _RNG.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16 bits of each minhash value of every non-empty set that begins at ``starts``."""
    short = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(_FLIPS)), np.uint16)
    for k, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
        out[:, k] = np.minimum.reduceat((short ^ flip) * factor, starts)
    return out


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, n_shingles, fingerprint, signature)``; the last two are null for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, bounds = distinct_shingles(split_words(block["text"], lower=True), shingle_words)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            prints, signs = np.zeros(len(sizes), np.int64), [None] * len(sizes)
            if len(full):
                starts = bounds[full]
                sums = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
                prints[full] = mix(sums + sizes[full].astype(np.uint64)).view(np.int64)
                for i, s in zip(full, signatures(hashes, starts)):
                    signs[i] = s.tobytes()
            yield pa.record_batch(
                [block["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, mask=sizes == 0), pa.array(signs, pa.binary())],
                ["doc_id", "n_shingles", "fingerprint", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, fingerprint long, signature binary"
    )


def reachable(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component number of each of ``n`` items; ``linked(i, others)`` marks those linked with ``i``."""
    component, unseen = np.full(n, -1), np.arange(n)
    while len(unseen):
        first, unseen = int(unseen[0]), unseen[1:]
        component[first], queue = first, [first]
        while queue and len(unseen):
            hit = linked(queue.pop(), unseen)
            found, unseen = unseen[hit], unseen[~hit]
            component[found] = first
            queue += found.tolist()
    return component


def same_signature(payloads: list[bytes]) -> np.ndarray:
    """Components of signatures that agree in at least ``LOOSE`` of their values."""
    signs = np.frombuffer(b"".join(payloads), np.uint16).reshape(len(payloads), -1)
    least = LOOSE * signs.shape[1]
    return reachable(len(signs), lambda i, others: (signs[others] == signs[i]).sum(1) >= least)


def same_shingles(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    """Components of shingle sets whose overlap is at least ``percent`` of their union."""

    def components(payloads: list[bytes]) -> np.ndarray:
        sizes = np.array([len(p) // 8 for p in payloads])
        starts = np.cumsum(sizes) - sizes
        values, items = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True)
        items, held = items.astype(np.int32), np.zeros(len(values), bool)
        state = {"others": None}

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            if state["others"] is not others:  # gather the items of the unseen sets once until they shrink
                lengths = sizes[others]
                ends = np.cumsum(lengths)
                at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + lengths, lengths)
                state.update(others=others, items=items[at], starts=ends - lengths)
            own = items[starts[i] : starts[i] + sizes[i]]
            held[own] = True
            common = np.add.reduceat(held[state["items"]], state["starts"], dtype=np.int64)
            held[own] = False
            hit = 100 * common >= percent * (sizes[others] + sizes[i] - common)
            return hit

        return reachable(len(payloads), linked)

    return components


def _memberships(nodes: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that share their component with another, and the smallest node of each one's component."""
    _, own, sizes = np.unique(component, return_inverse=True, return_counts=True)
    least = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(least, own, nodes)
    many = sizes[own] > 1
    return nodes[many], least[own][many]


def _link_tasks(rows: DataFrame, components: Components) -> DataFrame:
    """``(node, group)``: documents that ``components`` joins among those of the same ``task``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task, node = table["task"].to_numpy(), table["node"].to_numpy()
            cuts = np.r_[0, np.flatnonzero(task[1:] != task[:-1]) + 1, len(task)]
            found = [
                _memberships(node[a:b], components(table["payload"].slice(a, b - a).to_pylist()))
                for a, b in zip(cuts[:-1], cuts[1:])
                if b - a > 1
            ]
            if found:
                yield pa.record_batch([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["node", "group"])

    rows = rows.select("task", "node", "payload")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(link, "node long, group long")


def _link_neighbours(rows: DataFrame, components: Components, limit: int) -> DataFrame:
    """``(node, group)``: documents that ``components`` joins with neighbours in the sorted order of their tree.

    Runs of neighbours weigh at most ``limit`` and overlap by half.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, last, fresh = [], 0, None, False

        def joined() -> pa.RecordBatch:
            found = _memberships(np.array([r[0] for r in run]), components([r[1] for r in run]))
            return pa.record_batch([pa.array(x, pa.int64()) for x in found], ["node", "group"])

        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("key", "tree", "node", "payload", "weight"))
            for key, tree, node, payload, weight in zip(*columns):
                if run and ((key, tree) != last or held + weight > limit):
                    if fresh and len(run) > 1:
                        yield joined()
                    run = run[(len(run) + 1) // 2 :] if (key, tree) == last else []
                    held = sum(r[2] for r in run)
                run.append((node, payload, weight))
                held, last, fresh = held + weight, (key, tree), True
        if len(run) > 1:
            yield joined()

    start = F.col("tree") * F.lit(2 * DEPTH) + F.lit(1)
    label = F.substring(F.concat("signature", "signature"), start, F.length("signature"))
    order = ["key", "tree", "label", "node"]
    return (
        rows.select("key", "tree", label.alias("label"), "node", "payload", "weight")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(link, "node long, group long")
    )


def _parts(weight, limit: int):
    return F.ceil(weight / F.lit(limit)).cast("long")


def _blocks(count):
    return F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1)).otherwise(F.array().cast("array<long>"))


def _link_rest(members: DataFrame, found: DataFrame, attach: Attach, components: Components, limit: int) -> DataFrame:
    """``(node, group)``: links that neighbours missed in large groups.

    The largest component of each group is settled.  Every other document is
    compared with all documents of its group, in blocks of which any two fit
    into one task.
    """
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    shares = placed.groupBy("key", "component").agg(F.sum("weight").alias("share"))
    groups = shares.groupBy("key").agg(F.max(F.struct("share", "component")).alias("top"), F.sum("share").alias("total"))
    groups = groups.filter(F.col("total") > F.col("top.share")).select(
        "key",
        F.col("top.component").alias("largest"),
        _parts(F.col("top.share"), limit // 2).alias("settled"),
        _parts(F.col("total") - F.col("top.share"), limit // 2).alias("open"),
    )
    rows = placed.join(groups, "key").withColumn("is_open", F.col("component") != F.col("largest"))
    block = F.pmod(F.xxhash64("node"), F.when(F.col("is_open"), F.col("open")).otherwise(F.col("settled")))
    with_open = F.transform(
        _blocks(F.col("open")),
        lambda other: F.when(
            F.col("is_open"), F.xxhash64("key", F.lit("open"), F.least("block", other), F.greatest("block", other))
        ).otherwise(F.xxhash64("key", F.lit("settled"), other, "block")),
    )
    with_settled = F.transform(
        _blocks(F.when(F.col("is_open"), F.col("settled")).otherwise(0)),
        lambda other: F.xxhash64("key", F.lit("settled"), "block", other),
    )
    rows = rows.withColumn("block", block).withColumn("tasks", F.concat(with_open, with_settled))
    attached = attach(rows.select("key", "tree", "node", "weight", "tasks"))
    return _link_tasks(attached.withColumn("task", F.explode("tasks")), components)


def link_groups(members: DataFrame, attach: Attach, components: Components, limit: int, trees: tuple = ()) -> DataFrame:
    """``(node, component)`` of all documents that ``components`` joins within a group.

    ``members`` has ``key``, ``tree``, ``node`` and ``weight``; ``attach`` adds
    ``payload`` and ``signature`` to such rows.  Groups up to the weight
    ``limit`` are compared whole.  Larger ones are sorted by the order of their
    tree, or of each of ``trees``.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.sum("weight").alias("total"))
    sizes = sizes.filter("docs > 1").select("key", (F.col("total") > limit).alias("large")).checkpoint()
    small = members.join(sizes.filter("NOT large").select("key"), "key")
    links = _link_tasks(attach(small).withColumnRenamed("key", "task"), components)
    dense = sizes.filter("large").select("key")
    if dense.isEmpty():
        links = links.checkpoint()
        return connected_components(links.select("node"), links)
    large = members.join(dense, "key").checkpoint()
    sorted_by = large.withColumn("tree", F.explode(F.array(*map(F.lit, trees)))) if trees else large
    links = links.union(_link_neighbours(attach(sorted_by), components, limit)).checkpoint()
    found = connected_components(links.select("node"), links)
    links = links.union(_link_rest(large, found, attach, components, limit)).checkpoint()
    return connected_components(links.select("node"), links)


def _regions(sketches: DataFrame) -> DataFrame:
    """The region of every document in every tree: those that share its first values there."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    prefix = F.substring("signature", F.col("tree") * F.lit(2 * DEPTH) + F.lit(1), F.lit(2 * DEPTH))
    return sketches.select("node", "signature", tree.alias("tree")).select(
        F.xxhash64("tree", prefix).alias("key"), "tree", "node", F.lit(1).cast("long").alias("weight")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every document.

    Words are runs of non-blank characters with A-Z lower-cased.  Documents
    whose sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``similarity`` are linked; ``component_id`` is the smallest id
    reachable over links and the document with that id is kept.  Null and
    empty texts have no shingles, are linked with nothing and kept.  Rows with
    a null id are kept and have a null component.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sketches = sketch_documents(docs, shingle_words).checkpoint()
    filled = sketches.filter("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    same = filled.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = filled.join(same.select("node"), F.col("doc_id") == F.col("node"), "left_semi").select(
        F.col("doc_id").alias("node"), "signature"
    ).distinct()
    signed = distinct.withColumn("payload", F.col("signature"))
    families = link_groups(_regions(distinct), lambda rows: rows.join(signed, "node"), same_signature, BLOCK_DOCS)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, bounds = distinct_shingles(split_words(block["text"], lower=True), shingle_words)
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            kept = [c for c in block.schema.names if c != "text"]
            yield pa.record_batch([*(block[c] for c in kept), pa.array(sets, pa.binary())], [*kept, "payload"])

    texts = docs.select(F.col("doc_id").alias("node"), "text")

    def with_sets(rows: DataFrame) -> DataFrame:
        wide = rows.join(distinct, "node").join(texts, "node")
        schema = StructType([f for f in wide.schema if f.name != "text"]).add("payload", "binary")
        return wide.mapInArrow(full_sets, schema)

    # a set weighs its shingles and a share of the documents that fit into one task
    weight = F.col("n_shingles") + F.lit(BLOCK_SHINGLES // BLOCK_DOCS)
    weights = sketches.select(F.col("doc_id").alias("node"), weight.alias("weight")).distinct()
    members = families.withColumnRenamed("component", "key").join(weights, "node").withColumn("tree", F.lit(0))
    joined = link_groups(members, with_sets, same_shingles(round(100 * similarity)), BLOCK_SHINGLES, FAMILY_TREES)
    component = same.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return (
        sketches.join(component, "fingerprint", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
