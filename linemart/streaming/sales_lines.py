"""Sales lines kept current while order lines, priceable units and their bridge rows keep arriving.

A unit can arrive long after the line whose product it corrects, so nothing may be forgotten: what has
arrived is kept in tables under ``<out_dir>/landed``, not in the memory of a stream. Each batch finds the
orders that its rows touch, through lines or through units of their products, and builds only those
again. A line built again supersedes its earlier rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemart.config import DEFAULT_CONFIG, MartConfig
from linemart.functions.columns import bound_literal
from linemart.plans.mart import RUN_COL, build_stages, day_bounds
from linemart.schemas import INPUT_SCHEMAS
from linemart.sources.sinks import overwrite_folder, table_exists
from linemart.streaming.jobs import table_stream

STREAMED = ("order_line", "unit_bridge", "priceable_unit")
_SAME = ["order_id", "agent_id", "olp_created_dt", "bol_action_sale_type"]
SALES_LINES_SCHEMA = (
    "run_date date, order_id string, order_line_id string, agent_id string, olp_created_dt timestamp_ntz, "
    "bol_action_sale_type string, product_sks array<bigint>, account_numbers array<string>"
)


def one_row_per_line(final_lines: DataFrame) -> DataFrame:
    """A mart's lines with all their products and account numbers in lists."""
    distinct = lambda column, name: F.array_sort(F.collect_set(column)).alias(name)
    return final_lines.groupBy("order_line_id").agg(
        *[F.min(c).alias(c) for c in (RUN_COL, *_SAME)],
        distinct("product_sk", "product_sks"), distinct("account_number", "account_numbers"))


def touched_orders(new: Mapping[str, DataFrame], landed: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, by creation day, that new lines belong to or whose products have new units."""
    bridge = landed["unit_bridge"].join(
        new["priceable_unit"].select(F.col("id").alias("priceableunitid")), "priceableunitid", "left_semi")
    products = new["unit_bridge"].select("portfolioproductid").union(bridge.select("portfolioproductid")).distinct()
    lines = new["order_line"].unionByName(landed["order_line"].join(products, "portfolioproductid", "left_semi"))
    return lines.select(F.col("created").cast("date").alias("_day"), F.col("orderid").alias("_order")).distinct()


def sales_lines(spark: SparkSession, root: str, static: Mapping[str, DataFrame], out_dir: str, days: Sequence[dt.date],
                cfg: MartConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what has arrived for ``days``, a span without gaps, and return the current lines.

    The three streamed tables share one checkpoint. A batch that is repeated after a stop replaces what
    its first attempt wrote, so a restart loses and repeats nothing. The result doesn't depend on the
    order of arrival, within a table or between them.
    """
    out = out_dir.rstrip("/")
    lower, upper = (bound_literal(text, cfg.bound_format) for text in (day_bounds(min(days))[0], day_bounds(max(days))[1]))

    def tagged(name: str) -> DataFrame:
        rows = table_stream(spark, root, name, max_files_per_trigger)
        if name == "order_line":
            rows = rows.where(F.col("created").between(lower, upper))
        return rows.select(F.lit(name).alias("arrived_in"), *[
            (F.struct(*rows.columns) if name == other else F.lit(None).cast(INPUT_SCHEMAS[other])).alias(other)
            for other in STREAMED])

    def build(batch: DataFrame, batch_id: int) -> None:
        for name in STREAMED:
            overwrite_folder(batch.where(F.col("arrived_in") == name).select(f"{name}.*"), f"{out}/landed/{name}/batch_id={batch_id}")
        # Rows of a later batch can't be there yet, and this batch's folders are complete.
        landed = {name: spark.read.parquet(f"{out}/landed/{name}") for name in STREAMED}
        new = {name: rows.where(F.col("batch_id") == batch_id).drop("batch_id") for name, rows in landed.items()}
        landed = {name: rows.drop("batch_id") for name, rows in landed.items()}
        touched = touched_orders(new, landed)
        lines = landed["order_line"].join(
            touched, (F.col("created").cast("date") == F.col("_day")) & (F.col("orderid") == F.col("_order")), "left_semi")
        # Repeated deliveries of a line add nothing to a result of one row per line.
        src = {**static, **landed, "order_line": lines.dropDuplicates(["id"])}
        final = build_stages(spark, src, f"{out}/_work", lower, upper, cfg, run_col=RUN_COL, spread_copies=False)["final_lines"]
        overwrite_folder(one_row_per_line(final), f"{out}/data/batch_id={batch_id}")

    query = (
        reduce(DataFrame.unionByName, map(tagged, STREAMED)).writeStream.foreachBatch(build)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_lines(spark, out)


def current_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each line as the last batch that touched its order left it."""
    data = f"{out_dir.rstrip('/')}/data"
    if not table_exists(spark, data):
        return spark.createDataFrame([], SALES_LINES_SCHEMA)
    columns = [field.split()[0] for field in SALES_LINES_SCHEMA.split(", ")]
    rows = spark.read.parquet(data)
    last = F.max_by(F.struct(*columns), "batch_id").alias("line")
    return rows.groupBy(F.col("order_line_id").alias("_id")).agg(last).select("line.*")
