"""Running the mart on named tables of the session's catalog.

Each stage is kept in a table partitioned by run, ``<stage>_runs``. What other users read under the
stage's own name is a view of the last finished run. A run finishes by adding one row to the table
``finished_runs``, and this single commit switches all six names together. Until then, and if it fails
at any point, they show the rows of the run before.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemart.config import DEFAULT_CONFIG, MartConfig
from linemart.functions.columns import parse_bounds
from linemart.plans.mart import build_stages
from linemart.schemas import INPUT_TABLES, STAGE_TABLES
from linemart.sources.tables import checked, table_path

FINISHED = "finished_runs"


def register_inputs(spark: SparkSession, root: str, database: str) -> None:
    """Make the raw inputs of a folder known as tables of ``database``; their files stay where they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in INPUT_TABLES:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=table_path(root, name), source="parquet")


def _prepare(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{FINISHED} (run_id STRING, finished_at TIMESTAMP) USING PARQUET")
    for name in STAGE_TABLES:
        if spark.catalog.tableExists(f"{database}.{name}") and spark.catalog.getTable(f"{database}.{name}").tableType != "VIEW":
            raise ValueError(f"{database}.{name} is a table of another origin; choose another output database")


def run_on_catalog(spark: SparkSession, inputs: str, outputs: str, lower: str, upper: str,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the mart between two text bounds from the tables of one database into another.

    Replaces all six stage tables of ``outputs``, or none if anything fails, and returns ``final_lines``
    as stored. Partitions of earlier runs stay until they are dropped from the ``_runs`` tables.
    """
    lo, hi = parse_bounds(spark, lower, upper, cfg.bound_format)
    src = {name: checked(spark.table(f"{inputs}.{name}"), name) for name in INPUT_TABLES}
    _prepare(spark, outputs)
    run_id = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def store(name: str, stage: DataFrame) -> DataFrame:
        table = f"{outputs}.{name}_runs"
        stage.withColumn("run_id", F.lit(run_id)).write.format("parquet").mode("append").partitionBy("run_id").saveAsTable(table)
        return spark.table(table).where(F.col("run_id") == run_id).drop("run_id")

    tables = build_stages(spark, src, None, lo, hi, cfg, store=store)
    for name, table in tables.items():
        spark.sql(f"""CREATE VIEW IF NOT EXISTS {outputs}.{name} AS SELECT {', '.join(table.columns)}
            FROM {outputs}.{name}_runs
            WHERE run_id = (SELECT max_by(run_id, finished_at) FROM {outputs}.{FINISHED})""")
    finished = spark.sql("SELECT :run_id AS run_id, current_timestamp() AS finished_at", args={"run_id": run_id})
    finished.coalesce(1).write.mode("append").insertInto(f"{outputs}.{FINISHED}")
    return spark.table(f"{outputs}.final_lines")
