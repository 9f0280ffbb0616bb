"""Replacing tables: a failure at any point leaves all earlier rows, in folders and in the catalog."""

from __future__ import annotations

import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import bag
from linemart import jobs
from linemart.plans import mart
from linemart.schemas import FINAL_LINES_COLUMNS, STAGE_TABLES
from linemart.sources import load_inputs, sinks

DAY = ("07-Sep-2026 00:00:00", "07-Sep-2026 23:59:59.999999")
NEXT = ("08-Sep-2026 00:00:00", "08-Sep-2026 23:59:59.999999")


def stop(*_):
    raise RuntimeError("stopped for the test")


def test_a_stop_before_the_version_is_complete_leaves_the_old_rows(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    sinks.overwrite_table(spark.range(5), path)
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "complete_version", stop)
        with pytest.raises(RuntimeError):
            sinks.overwrite_table(spark.range(3), path)
    assert sinks.read_stage(spark, path).count() == 5
    for rows in (4, 3, 2):
        sinks.overwrite_table(sinks.read_stage(spark, path).limit(rows), path)
    assert sinks.read_stage(spark, path).count() == 2


def test_a_stop_between_two_of_six_tables_leaves_all_six(spark, data_dir, scratch, monkeypatch):
    src = load_inputs(spark, str(data_dir / "sf0.01"))
    mart.run_daily(spark, src, scratch, *DAY)
    before = {name: bag(table.collect()) for name, table in mart.daily_tables(spark, scratch).items()}
    with monkeypatch.context() as patch:
        patch.setattr(mart.stages, "account_lines", stop)
        with pytest.raises(RuntimeError):
            mart.run_daily(spark, src, scratch, *NEXT)
    assert {name: bag(table.collect()) for name, table in mart.daily_tables(spark, scratch).items()} == before
    mart.run_daily(spark, src, scratch, *NEXT)
    after = mart.daily_tables(spark, scratch)
    assert all(bag(after[name].collect()) != before[name] for name in STAGE_TABLES)


def test_names_of_other_tables_are_not_taken(spark, data_dir):
    new = f"t{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {new}")
    spark.range(2).write.saveAsTable(f"{new}.latest_unit")
    with pytest.raises(ValueError, match="another origin"):
        jobs.order_mart_catalog_run(spark, str(data_dir / "sf0.001"), *DAY, output_db=new)
    assert spark.table(f"{new}.latest_unit").count() == 2


def test_a_failed_command_exits_with_one(data_dir, scratch):
    command = [sys.executable, "-m", "linemart", "order_mart_catalog_run", str(data_dir / "sf0.001"), "--lower", "no time"]
    assert subprocess.run(command, cwd=scratch, capture_output=True, env=_environment()).returncode == 1


def _environment() -> dict[str, str]:
    import os
    from pathlib import Path

    import linemart

    return os.environ | {"PYTHONPATH": str(Path(linemart.__file__).parents[1]), "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
