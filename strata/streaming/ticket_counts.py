"""Hourly ticket counts per severity with a 48-hour lateness bound.

Files arrive in ``file_time`` order; files with equal ``file_time`` form one
step.  A row is late when its ``created_at`` lies more than the allowed
delay before the greatest ``created_at`` of all earlier steps.  Late rows go
to a side table; the others are counted per (hour, severity).

The streaming job stores the greatest ``created_at`` of every step, so a step
that is split over micro-batches is still judged by earlier steps alone, and
the result does not depend on how files fall into micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import label_missing
from strata.lake import Lake
from strata.plans import refined
from strata.plans.refined import REFINED_CTES

DELAY = dt.timedelta(hours=48)

TICKET_FILE_SCHEMA = (
    "ticket_id string, order_id string, customer_code string, event_type string, severity string, "
    "status string, created_at string, notes string, source_file string, file_time timestamp"
)


def _clean(tickets: DataFrame) -> DataFrame:
    return refined.fact_occurrences(tickets, carry=("file_time",)).filter(F.col("created_at").isNotNull())


def step_maxima(tickets: DataFrame) -> DataFrame:
    """The greatest ``created_at`` of each step, as ``(file_time, step_max)``."""
    return _clean(tickets).groupBy("file_time").agg(F.max("created_at").alias("step_max"))


def classify_late(tickets: DataFrame, known_steps: DataFrame | None = None, delay: dt.timedelta = DELAY) -> DataFrame:
    """Cleaned tickets with NULL ``created_at`` dropped and a ``late`` flag.

    ``known_steps`` holds the step maxima of rows that came before ``tickets``.
    The running maximum is taken over one aggregated row per step.
    """
    steps = step_maxima(tickets)
    if known_steps is not None:
        steps = steps.unionByName(known_steps).groupBy("file_time").agg(F.max("step_max").alias("step_max"))
    # one row per landing step: the running maximum is a short ordered series
    earlier = Window.orderBy("file_time").rowsBetween(Window.unboundedPreceding, -1)
    marks = steps.select("file_time", F.max("step_max").over(earlier).alias("_seen"))
    threshold = F.col("_seen") - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")
    return _clean(tickets).join(marks, "file_time").withColumn(
        "late", F.coalesce(F.col("created_at") < threshold, F.lit(False))
    ).drop("_seen")


def hourly_counts(on_time: DataFrame) -> DataFrame:
    """Counted rows per (hour, labelled severity)."""
    return on_time.groupBy(
        F.date_trunc("hour", "created_at").alias("window_start"),
        label_missing("severity").alias("severity"),
    ).agg(F.count(F.lit(1)).alias("tickets"))


def replay_counts(tickets: DataFrame, delay: dt.timedelta = DELAY) -> DataFrame:
    """The final counts over the whole history, evaluated in one batch."""
    return hourly_counts(classify_late(tickets, None, delay).filter(~F.col("late")))


def ticket_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 200) -> DataFrame:
    return (
        spark.readStream.schema(TICKET_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .json(folder)
    )


class TicketCounter:
    """foreachBatch handler keeping the counts, the late rows and the step maxima.

    Every micro-batch writes its own counts, late rows and step maxima under
    ``_batch=<batch id>`` and reads only those of earlier batches.  A batch
    replayed after a stop therefore replaces whatever its first run left.
    """

    def __init__(self, lake: Lake, layer: str = "gold", delay: dt.timedelta = DELAY):
        self.spark = lake.spark
        self.counts_root = lake.location(layer, "ticket_hourly_counts")
        self.late_root = lake.location(layer, "ticket_late_rows")
        self.steps_root = lake.location(layer, "ticket_steps")
        self.delay = delay

    def _stored(self, root: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(f"{schema}, _batch long").parquet(root)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, _batch long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        known = self._stored(self.steps_root, "file_time timestamp, step_max timestamp")
        known = known.filter(F.col("_batch") < batch_id).drop("_batch")
        flagged = classify_late(batch, known, self.delay).checkpoint()

        def write(df: DataFrame, root: str) -> None:
            df.write.mode("overwrite").parquet(f"{root}/_batch={batch_id}")

        write(flagged.filter(F.col("late")).drop("late"), self.late_root)
        write(flagged.groupBy("file_time").agg(F.max("created_at").alias("step_max")), self.steps_root)
        write(hourly_counts(flagged.filter(~F.col("late"))), self.counts_root)

    def counts(self) -> DataFrame:
        """The current hourly counts."""
        stored = self._stored(self.counts_root, "window_start timestamp, severity string, tickets long")
        return stored.groupBy("window_start", "severity").agg(F.sum("tickets").alias("tickets"))

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.late_root).drop("_batch")


def start_ticket_counts(
    spark: SparkSession, folder: str, counter: TicketCounter, checkpoint: str, files_per_batch: int = 200
) -> StreamingQuery:
    """Run the hourly counter over every ticket file available now."""
    return (
        ticket_file_stream(spark, folder, files_per_batch)
        .writeStream.foreachBatch(counter)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Reference SQL (DuckDB): the final counts over the ticket export table.
TICKET_COUNTS_HOURLY_SQL = "WITH " + REFINED_CTES + """, r AS (
    SELECT * FROM r_occurrences_lineage WHERE created_at IS NOT NULL
), steps AS (
    SELECT file_time, max(max(created_at)) OVER (ORDER BY file_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM r GROUP BY file_time
)
SELECT date_trunc('hour', created_at) AS window_start,
       coalesce(nullif(trim(severity, ' '), ''), 'NÃO INFORMADO') AS severity, count(*) AS tickets
FROM r JOIN steps USING (file_time)
WHERE seen IS NULL OR created_at >= seen - INTERVAL 48 HOUR
GROUP BY 1, 2
"""
