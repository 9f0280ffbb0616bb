"""Input scans: declared schemas are enforced, and the load report profiles every input."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from linemart.schemas import INPUT_SCHEMAS, INPUT_TABLES
from linemart.sources import InputSchemaError, input_load_check, scan_table


@pytest.fixture()
def bad_root(data_dir, scratch, spark):
    """The small inputs, except that purchase_proof stores its flag as text (made up here)."""
    for t in INPUT_TABLES:
        if t != "purchase_proof":
            shutil.copy(data_dir / "sf0.001" / f"{t}.parquet", f"{scratch}/{t}.parquet")
    bad = spark.read.parquet(str(data_dir / "sf0.001" / "purchase_proof.parquet")).withColumn(
        "logically_deleted", F.col("logically_deleted").cast("string")
    )
    bad.write.parquet(f"{scratch}/purchase_proof.parquet")
    return scratch


def test_scan_projects_declared_columns(spark, data_dir):
    df = scan_table(spark, str(data_dir / "sf0.001"), "billing_account")
    assert df.schema == INPUT_SCHEMAS["billing_account"]


def test_nonconforming_input_fails_scan_and_is_reported(spark, bad_root):
    with pytest.raises(InputSchemaError, match="logically_deleted"):
        scan_table(spark, bad_root, "purchase_proof")
    report = {r.table_name: r for r in input_load_check(spark, bad_root).collect()}
    assert len(report) == 12
    assert not report["purchase_proof"].schema_ok
    assert all(r.schema_ok for n, r in report.items() if n != "purchase_proof")
