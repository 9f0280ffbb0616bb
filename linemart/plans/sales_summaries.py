"""Summaries of a month mart over all levels of its dimensions, and of products bought together.

Everything is counted as distinct lines, orders or agents, so rows repeated by lookups, repairs or
re-delivery change nothing.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.config import MartConfig
from linemart.functions.columns import upper_is

CUBE_DIMENSIONS = ["run_date", "cat_prod_type_desc", "bol_action_sale_type", "technology_code", "rpop_retailer_id"]
_COUNTS = {"lines": "order_line_id", "orders": "order_id", "agents": "agent_id", "cancelled_lines": "cancelled_id"}
#: Lines of a mart per part in which ids are told apart; it bounds the memory of a task.
LINES_PER_PART = 25_000


def cancelled_line_ids(order_line: DataFrame, line_outcome: DataFrame, cfg: MartConfig) -> DataFrame:
    """Ids of lines that are cancelled by their own status or by any later outcome."""
    by_status = order_line.where(upper_is(F.col("status"), cfg.cancelled_status)).select(F.col("id").alias("cancelled_id"))
    by_outcome = line_outcome.where(upper_is(F.col("outcome"), "CANCELLED")).select("orderlineid")
    return by_status.union(by_outcome).distinct()


def _at_every_level(df: DataFrame) -> DataFrame:
    """Each row once per subset of the dimensions, with those outside the subset set to NULL."""
    subsets = [s for n in range(len(CUBE_DIMENSIONS) + 1) for s in combinations(CUBE_DIMENSIONS, n)]
    levels = F.array(*[F.struct(
        F.lit(",".join(subset)).alias("level"),
        *[(F.col(d) if d in subset else F.lit(None).cast(df.schema[d].dataType)).alias(d) for d in CUBE_DIMENSIONS],
    ) for subset in subsets])
    others = [c for c in df.columns if c not in CUBE_DIMENSIONS]
    return df.select(F.explode(levels).alias("at"), *others).select("at.*", *others)


def sales_cube(final_lines: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Distinct lines, orders, agents and cancelled lines for every subset of the dimensions.

    ``level`` names the subset; it tells a NULL value inside the subset from a dimension outside it.
    Nearly every line, and most orders, lie in one cell of the finest level. Those are counted there
    and only the counts are added up; the few that lie in several cells, and agents, are told apart
    at each level. All rows of one of these lie in one part, so only counts leave it.
    """
    rows = final_lines.select(*CUBE_DIMENSIONS, "order_line_id", "order_id", "agent_id").distinct()
    rows = rows.join(cancelled, F.col("order_line_id") == F.col("cancelled_id"), "left")
    counted = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("id")) for k, c in _COUNTS.items()]))
    items = rows.select(*CUBE_DIMENSIONS, counted.alias("item")).select(*CUBE_DIMENSIONS, "item.*")
    items = items.where(F.col("id").isNotNull()).distinct()

    cell = F.struct(*CUBE_DIMENSIONS)
    spans = items.where("kind != 'agents'").groupBy("kind", "id").agg(F.min(cell).alias("least"), F.max(cell).alias("most"))
    in_one = spans.where("least = most").select("kind", "least.*").groupBy("kind", *CUBE_DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    in_several = items.join(spans.where("least != most"), ["kind", "id"], "left_semi").unionByName(items.where("kind = 'agents'"))

    level = ["level", *CUBE_DIMENSIONS]
    parts = 1 + final_lines.count() // LINES_PER_PART
    told_apart = _at_every_level(in_several.repartition(parts, "kind", "id")).distinct().groupBy(*level, "kind").agg(F.count(F.lit(1)).alias("n"))
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind)
    return _at_every_level(in_one).unionByName(told_apart).groupBy(*level).agg(*map(total, _COUNTS))


def products_sold_together(final_lines: DataFrame) -> DataFrame:
    """Each pair of products that some order holds on two different lines, and how much more often
    than by chance (``lift``).

    A line may stand for several products, which makes no pair by itself. An order counts once for a
    product, however many lines hold it, so an order makes at most as many pairs as the catalogue has.
    """
    held = final_lines.groupBy("order_id", "product_sk").agg(
        F.min("order_line_id").alias("first"), F.max("order_line_id").alias("last"))
    a, b = (held.select("order_id", *[F.col(c).alias(f"{c}_{side}") for c in ("product_sk", "first", "last")]) for side in "ab")
    one_line = reduce(lambda x, y: x & y, [F.col("first_a") == F.col(c) for c in ("last_a", "first_b", "last_b")])
    pairs = a.join(b, "order_id").where((F.col("product_sk_a") < F.col("product_sk_b")) & ~one_line).groupBy(
        F.col("product_sk_a").alias("product_a"), F.col("product_sk_b").alias("product_b")
    ).agg(F.count(F.lit(1)).alias("orders_together"))

    per_product = held.groupBy("product_sk").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(per_product.select(F.col("product_sk").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    orders = final_lines.select(F.count_distinct("order_id").cast("double")).scalar()
    lift = F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
