"""Daily sales reports over a month of final lines (the backfill's ``run_date`` partitions).

Counts are of distinct order lines, so copies made by join fan-out count once. Each report is a
partial-then-final aggregation: a hot group value (the online agent, a big retailer) is
pre-aggregated per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _daily_count(mart: DataFrame, col: str, keep_null: bool = True) -> DataFrame:
    df = mart if keep_null else mart.where(F.col(col).isNotNull())
    return df.groupBy("run_date", col).agg(F.count_distinct("order_line_id").alias("lines"))


def daily_sales_by_product_type(mart: DataFrame) -> DataFrame:
    """Lines per day and catalogue product type (type text grouped as stored)."""
    return _daily_count(mart, "cat_prod_type_desc")


def agent_daily_sales(mart: DataFrame) -> DataFrame:
    """Lines per day and selling agent."""
    return _daily_count(mart, "agent_id")


def retailer_daily_sales(mart: DataFrame) -> DataFrame:
    """Retail lines per day and retailer."""
    return _daily_count(mart, "rpop_retailer_id", keep_null=False)


def technology_mix_by_day(mart: DataFrame) -> DataFrame:
    """Lines per day and subscription technology."""
    return _daily_count(mart, "technology_code")


def action_sale_type_daily(mart: DataFrame) -> DataFrame:
    """Lines per day and business action-sale type."""
    return _daily_count(mart, "bol_action_sale_type")


def account_currency_mix(mart: DataFrame) -> DataFrame:
    """Lines per day and resolved account currency text; a line with two codes counts in both."""
    return _daily_count(mart, "account_currency_code")


def systemfix_rate_by_day(mart: DataFrame) -> DataFrame:
    """Per day: lines, lines whose creation time was backdated, and their share."""
    fixed = F.when(F.col("systemfix_flag") == 1, F.col("order_line_id"))
    return (
        mart.groupBy("run_date")
        .agg(F.count_distinct("order_line_id").alias("lines"), F.count_distinct(fixed).alias("fixed_lines"))
        .withColumn("fix_rate", F.col("fixed_lines").cast("double") / F.col("lines").cast("double"))
    )


def subscription_add_reconciliation(mart: DataFrame) -> DataFrame:
    """Per day: lines, and lines that added a subscription."""
    added = F.when(F.col("bol_add_sub_flag") == 1, F.col("order_line_id"))
    return mart.groupBy("run_date").agg(
        F.count_distinct("order_line_id").alias("lines"), F.count_distinct(added).alias("added_lines")
    )


def bundle_line_counts(mart: DataFrame) -> DataFrame:
    """Distinct lines per non-NULL bundle over the whole month."""
    return (
        mart.where(F.col("bundle_id").isNotNull())
        .groupBy("bundle_id")
        .agg(F.count_distinct("order_line_id").alias("lines"))
    )


