"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import pytest

from linemart.__main__ import _job_names, main
from linemart.plans import mart


def test_lists_every_job():
    names = _job_names()
    assert "order_mart_daily_run" in names and "stream_valid_lines" in names
    assert not [n for n in names if n.startswith("_")]


def test_writes_result(spark, data_dir, scratch):
    main(["corrected_line_times", str(data_dir / "sf0.001"), "--out", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["order_line_id", "olp_created_dt", "systemfix_flag"]
    assert written.count() == spark.read.parquet(str(data_dir / "sf0.001" / "order_line.parquet")).count()


def test_rejects_unknown_job(data_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", str(data_dir / "sf0.001")])


def test_runs_another_day_into_a_chosen_folder(spark, data_dir, scratch):
    main(["order_mart_daily_run", str(data_dir / "sf0.001"), "--lower", "09-Sep-2026 00:00:00",
          "--upper", "09-Sep-2026 23:59:59", "--out-dir", f"{scratch}/mart", "--out", f"{scratch}/out"])
    days = mart.daily_tables(spark, f"{scratch}/mart")["base_lines"].selectExpr("cast(ol_created as date) d").distinct().collect()
    assert [str(r.d) for r in days] == ["2026-09-09"]
