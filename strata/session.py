"""Session helpers shared by every job."""

from __future__ import annotations

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All source timestamps are UTC; calendar dates, month and hour buckets are
    derived from them, so they must be evaluated in UTC whatever the cluster's
    default zone is.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints live there so every executor can reach
    them.  The setting is read from the session and never invented here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same for every session.

    Spark itself adds a folder per application below it, which holds what no
    later session needs (:func:`checkpoint_root`).
    """
    return checkpoint_root(spark).rsplit("/", 1)[0]
