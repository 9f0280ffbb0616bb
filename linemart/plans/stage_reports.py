"""Reports read off the stage tables of a window run.

Functions take stage DataFrames (written tables or lazy plans) so they run on whatever run the
caller has at hand. ``*_SQL`` constants give the same results in DuckDB for the default window
(07-Sep-2026), or over every line where the report says so.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.config import MartConfig
from linemart.plans import stages
from linemart.schemas import STAGE_TABLES

Inputs = Mapping[str, DataFrame]


def line_priority_rank(base: DataFrame) -> DataFrame:
    """Each base row's rank within its order, product type and description by priority."""
    return base.select("order_line_id", "product_sk", "rownum")


def line_sequence_rank(base: DataFrame) -> DataFrame:
    """Each base row's number within its order and action type by raw creation time."""
    return base.select("order_line_id", "product_sk", "rownum2")


def product_key_corrections(base: DataFrame, latest: DataFrame, src: Inputs,
                            cfg: MartConfig) -> DataFrame:
    """Enriched rows whose product key the latest-unit override changed, old and new key."""
    tagged = base.withColumn("old_product_sk", F.col("product_sk"))
    enriched = stages.enriched_lines(tagged, latest, src, cfg, carry=("old_product_sk",))
    return enriched.where(~F.col("product_sk").eqNullSafe(F.col("old_product_sk"))).select(
        "order_line_id", "old_product_sk", F.col("product_sk").alias("new_product_sk")
    )


def unit_time_tie_report(candidates: DataFrame) -> DataFrame:
    """Lines whose newest candidate units share their creation time, so the id decides."""
    per_time = candidates.groupBy("order_line_id", "created").agg(
        F.count_distinct("id").alias("units")
    )
    newest = per_time.groupBy("order_line_id").agg(F.max(F.struct("created", "units")).alias("m"))
    return newest.select("order_line_id", F.col("m.units").cast("bigint").alias("tied_units")).where(
        F.col("tied_units") > 1
    )


def order_account_conflicts(accounts: DataFrame) -> DataFrame:
    """Orders whose lines hold more than one distinct non-NULL account number."""
    return stages.conflicted_orders(accounts)


def final_line_fanout(final: DataFrame) -> DataFrame:
    """Order lines present more than once in the final lines, with their copy count."""
    return (
        final.groupBy("order_line_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def stage_row_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each of the six stage tables of one run (one job for all six)."""
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage"), "row_count"
        )
        for name in STAGE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def primary_line_per_order_product(final: DataFrame) -> DataFrame:
    """Final lines ranked first within their order, product type and description."""
    return final.where(F.col("rownum") == 1)


def unresolved_account_lines(final: DataFrame) -> DataFrame:
    """Final lines with no billing account at all: neither the service's account nor a live
    account of the portfolio was found, so the line cannot be billed to anyone."""
    return final.where(F.col("billing_account_id").isNull()).select(
        "order_id", "order_line_id", "portfolio_id", "agent_id", "olp_created_dt"
    )


