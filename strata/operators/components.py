"""Connected components of a bipartite node-group membership graph.

Nodes linked through a shared group belong to one component.  Each round
every group offers its smallest label to its members, the offer also reaches
the node that a member's label names, and labels then take their label's
label.  Long chains shrink by a factor every round, so the number of rounds
grows with the logarithm of the longest chain.  No pair of nodes is ever
materialised: a group with a million members costs a million rows per round.
Labels are checkpointed every round, so the plan never grows and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task takes at least, so that small graphs do not leave thousands of tiny files on disk.
TASK_ROWS = 10_000


def packed(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` in as many partitions as their ``count`` needs, or fewer if they have fewer."""
    return rows.coalesce(2 + count // TASK_ROWS)


def connected_components(nodes: DataFrame, membership: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node of each component labels it.

    ``nodes`` has a ``node`` column; ``membership`` has ``node`` and ``group``.
    Members that ``nodes`` does not hold are ignored.
    """
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    members = membership.select("node", "group").distinct().join(labels.select("node"), "node").checkpoint()
    n_labels, n_members = labels.count(), members.count()
    labels, members = packed(labels, n_labels), packed(members, n_members)
    while True:
        labelled = packed(members.join(labels, "node"), n_members)
        group_min = labelled.groupBy("group").agg(F.min("label").alias("offer"))
        offers = labelled.join(group_min, "group").filter(F.col("offer") < F.col("label"))
        offered = (
            offers.select(F.explode(F.array("node", "label")).alias("node"), "offer")
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        hooked = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label")
        )
        hooked = packed(hooked, n_labels).checkpoint()
        if hooked.filter(F.col("label") < F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
        parents = hooked.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        labels = packed(hooked.join(parents, "label").select("node", F.col("parent").alias("label")), n_labels).checkpoint()
