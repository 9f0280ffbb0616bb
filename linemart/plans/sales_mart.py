"""Tables that readers of the mart use directly: orders and portfolios."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.operators.filters import live_rows
from linemart.plans.accounts import latest_account_report


def sales_mart_orders(final_lines: DataFrame) -> DataFrame:
    """One row per day and order of a month mart, with the sale types its top-priority lines decide.

    Lines repeated by lookups or repairs count once.
    """
    once = F.collect_set(F.when(F.col("rownum") == 1, F.col("bol_action_sale_type")))
    added = F.max(F.when(F.col("bol_add_sub_flag") == 1, 1).otherwise(0)).cast("long")
    # Lines come first, so an order is summed over its distinct lines without counting distinct ids. All lines of an
    # order are brought together once, for both steps.
    by_line = final_lines.repartition("run_date", "order_id").groupBy("run_date", "order_id", "order_line_id").agg(
        F.min("olp_created_dt").alias("first"), added.alias("added"), once.alias("types"),
        F.collect_set("account_number").alias("numbers"))
    merged = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))))
    return by_line.groupBy("run_date", "order_id").agg(
        F.min("first").alias("first_created"), F.count(F.lit(1)).alias("lines"),
        F.sum("added").alias("added_subscriptions"), merged("types").alias("sale_types"),
        merged("numbers").alias("account_numbers"))


def portfolio_overview(src: Mapping[str, DataFrame]) -> DataFrame:
    """One row per portfolio: its current account, live products, their technologies, and orders.

    Orders are counted through all of a portfolio's products, deleted ones included; an order over
    two portfolios counts in both. Re-delivered lines change nothing.
    """
    products = src["portfolio_product"].select(F.col("id").alias("product"), "portfolioid", "subscriptionid", "logically_deleted")
    portfolios = products.select("portfolioid").union(src["billing_account"].select("portfolioid")).distinct()
    technologies = live_rows(src["subscription"]).select(F.col("id").alias("subscriptionid"), "technologycode")
    live = products.where("logically_deleted = 0").join(technologies, "subscriptionid", "left").groupBy("portfolioid").agg(
        F.count(F.lit(1)).alias("live_products"), F.array_sort(F.collect_set("technologycode")).alias("technologies"))
    orders = (
        live_rows(src["order_line"]).select("orderid", "created", F.col("portfolioproductid").alias("product"))
        .join(products.select("product", "portfolioid"), "product")
        .groupBy("portfolioid", "orderid").agg(F.max("created").alias("last"))
        .groupBy("portfolioid").agg(F.count(F.lit(1)).alias("orders"), F.max("last").alias("last_order_at")))
    account = latest_account_report(src)
    return (
        portfolios.join(account.select("portfolioid", "billing_account_id", "account_number"), "portfolioid", "left")
        .join(live, "portfolioid", "left").join(orders, "portfolioid", "left")
        .select("portfolioid", "billing_account_id", "account_number",
                F.coalesce("live_products", F.lit(0)).alias("live_products"),
                F.coalesce("technologies", F.array().cast("array<string>")).alias("technologies"),
                F.coalesce("orders", F.lit(0)).alias("orders"), "last_order_at"))
