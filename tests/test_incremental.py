"""Merges do not depend on batching; restarts lose and repeat nothing."""

import pytest
from pyspark.sql import functions as F

import oracle
from strata.lake import Lake
from strata.plans import incremental
from strata.plans.model import SalesModel


@pytest.fixture(scope="module")
def model(spark, data_root):
    return SalesModel.from_sources(spark, f"{data_root}/odd")


def rows(df):
    return oracle.rows_of_spark(df)


def test_snapshot_any_batching(model):
    products = model.dim_products
    whole = incremental.merge_product_snapshot(None, products)
    parts = [products.filter(F.pmod(F.xxhash64(*products.columns), F.lit(3)) == i) for i in (2, 0, 1)]
    snap = None
    for p in parts + [parts[0]]:  # the last batch is merged twice
        snap = incremental.merge_product_snapshot(snap, p).checkpoint()
    assert rows(snap) == rows(whole)


def test_scd2_merge_equals_full_history(model):
    products = model.dim_products
    full = incremental.merge_scd2(None, products)
    early = products.filter(F.col("last_api_update") < F.lit("2025-06-01").cast("timestamp"))
    hist = incremental.merge_scd2(None, early).checkpoint()
    hist = incremental.merge_scd2(hist, products).checkpoint()
    assert rows(hist) == rows(full)
    assert hist.filter("is_current").groupBy("product_code").count().filter("count > 1").count() == 0


def test_header_batches_restart(spark, model, tmp_path):
    headers = model.exports.order_headers
    lake = Lake(spark, str(tmp_path / "lake"), "t_hdr")
    files = [r.source_file for r in headers.select("source_file").distinct().orderBy("source_file").collect()]
    first_files = files[: len(files) // 3]
    # stop after a third of the files have landed, then restart over everything
    incremental.merge_pending_files(
        lake, "refined", "current", headers.filter(F.col("source_file").isin(*first_files)), incremental.merge_headers
    )
    done = incremental.merge_pending_files(lake, "refined", "current", headers, incremental.merge_headers)
    again = incremental.merge_pending_files(lake, "refined", "current", headers, incremental.merge_headers)
    want = incremental.merge_headers(None, headers)
    assert rows(done) == rows(want) == rows(again)
    progress = lake.table("refined", "current_files")
    assert progress.count() == progress.select("source_file").distinct().count() == len(files)


def test_ticket_exports_counted_once_across_batches(spark, model, tmp_path):
    tickets = model.exports.tickets
    lake = Lake(spark, str(tmp_path / "lake"), "t_tk")
    got = incremental.merge_pending_files(lake, "refined", "tickets", tickets, incremental.merge_tickets)
    want = incremental.merge_tickets(None, tickets)
    assert rows(got) == rows(want)
    assert got.agg(F.sum("exports")).first()[0] == tickets.count()


def test_a_stop_while_writing_keeps_the_merge_exact(spark, model, tmp_path, monkeypatch):
    tickets = model.exports.tickets
    want = rows(incremental.merge_tickets(None, tickets))
    early = tickets.filter(F.col("file_time") < F.lit("2025-06-01").cast("timestamp"))
    for stop_at in (1, 2):  # the progress table, then the ticket table
        root = str(tmp_path / f"lake{stop_at}")
        merge = lambda prefix, source: incremental.merge_pending_files(
            Lake(spark, root, prefix), "refined", "tickets", source, incremental.merge_tickets
        )
        merge(f"first{stop_at}", early)
        writes, replace = [], Lake.replace

        def stopping(lake, df, layer, table, *args):
            writes.append(table)
            if len(writes) == stop_at:
                df.write.parquet(f"{lake.location(layer, table)}/v00000099-half")
                (tmp_path / f"lake{stop_at}" / layer / table / "v00000099-half" / "_SUCCESS").unlink()
                raise InterruptedError
            return replace(lake, df, layer, table, *args)

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(Lake, "replace", stopping)
            merge(f"first{stop_at}", tickets)
        # another catalog prefix stands for a session that knows no table yet
        assert rows(merge(f"second{stop_at}", tickets)) == want
        assert rows(merge(f"third{stop_at}", tickets)) == want
