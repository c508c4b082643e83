"""Streaming jobs over small landing folders written by the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.lake import Lake
from strata.streaming import ticket_counts

HEADER = "order_id,line_no,product_code,quantity,unit_price,total_item,item_status,source_file,file_time"


def write_item_file(folder, name, n, stamp):
    # made-up item rows, one file per landing file
    lines = [HEADER] + [f"O{i},{i % 3 + 1},P1,1,\"1,00\",1.00,Faturado,{name},2025-01-0{stamp}T05:00:00Z" for i in range(n)]
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    t = dt.datetime(2025, 1, stamp).timestamp()
    os.utime(path, (t, t))


def test_ticket_counter_matches_replay(spark, tmp_path, data_root):
    tickets = spark.read.parquet(f"{data_root}/odd/tickets.parquet")
    folder = str(tmp_path / "tickets")
    tickets.repartition(5, "file_time").write.json(folder)
    lake = Lake(spark, str(tmp_path / "lake"), "t_tc")
    counter = ticket_counts.TicketCounter(lake)
    # feed the whole history as one micro-batch, then replay the same batch id
    batch = spark.read.schema(ticket_counts.TICKET_FILE_SCHEMA).json(folder)
    counter(batch, 0)
    counter(batch, 0)
    got = sorted(tuple(r) for r in counter.counts().select("window_start", "severity", "tickets").collect())
    want = sorted(tuple(r) for r in ticket_counts.replay_counts(tickets).collect())
    assert got == want


def test_late_rows_split_by_steps(spark):
    # made-up tickets: step 2 pushes the maximum forward, step 3 brings a row 3 days old
    rows = [
        ("T1", "2025-01-10T00:00:00", "high", dt.datetime(2025, 1, 10, 1)),
        ("T2", "2025-01-12T00:00:00", "low", dt.datetime(2025, 1, 12, 1)),
        ("T3", "2025-01-09T23:00:00", "low", dt.datetime(2025, 1, 13, 1)),
        ("T4", "2025-01-10T01:00:00", "low", dt.datetime(2025, 1, 13, 1)),
    ]
    df = spark.createDataFrame(rows, "ticket_id string, created_at string, severity string, file_time timestamp").withColumns(
        {c: F.lit(None).cast("string") for c in ["order_id", "customer_code", "event_type", "status"]}
    )
    late = {r.ticket_id: r.late for r in ticket_counts.classify_late(df).collect()}
    assert late == {"T1": False, "T2": False, "T3": True, "T4": False}


def test_a_step_split_over_batches_is_judged_by_earlier_steps(spark, tmp_path, data_root):
    tickets = spark.read.parquet(f"{data_root}/odd/tickets.parquet")
    middle = tickets.selectExpr("percentile_approx(file_time, 0.5)").first()[0]
    half = F.pmod(F.xxhash64("ticket_id", "created_at"), F.lit(2)) == 0
    now = F.col("file_time") == F.lit(middle)
    parts = [
        tickets.filter((F.col("file_time") < F.lit(middle)) | (now & half)),
        tickets.filter(now & ~half),
        tickets.filter(F.col("file_time") > F.lit(middle)),
    ]
    for i, part in enumerate(parts):
        # each batch is taken by a handler that knows only what is stored
        ticket_counts.TicketCounter(Lake(spark, str(tmp_path / "lake"), f"t_split{i}"))(part, i)
    counter = ticket_counts.TicketCounter(Lake(spark, str(tmp_path / "lake"), "t_split"))
    counter(parts[-1], len(parts) - 1)  # replayed after a stop
    got = sorted(tuple(r) for r in counter.counts().collect())
    want = sorted(tuple(r) for r in ticket_counts.replay_counts(tickets).collect())
    assert got == want
