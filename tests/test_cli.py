"""The command-line entry point lists and runs jobs."""

import contextlib
import io

from strata.__main__ import available_jobs, main


def test_lists_jobs():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["--list"])
    names = buf.getvalue().split()
    assert "net_revenue_by_year_category" in names and names == sorted(available_jobs())


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    main(["state_spelling_map", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() > 0
