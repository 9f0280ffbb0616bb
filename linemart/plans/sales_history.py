"""Every state that the sales mart went through while late order lines arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemart.config import DEFAULT_CONFIG, MartConfig
from linemart.functions.columns import bound_literal
from linemart.operators.filters import line_rules
from linemart.plans.mart import RUN_COL, build_stages, day_bounds
from linemart.plans.sales_mart import sales_mart_orders

_BUILD = "build"


def build_per_arrival(order_line: DataFrame, cfg: MartConfig) -> DataFrame:
    """The lines of each order and day, once for every day on which one of them arrived.

    A row's ``build`` names its day and the arrival day as of which it belongs to the order. Orders are
    built apart from each other, so between two arrivals of its own an order cannot change. Deliveries
    of one line count as its first.
    """
    others = [c for c in order_line.columns if c != "lastupdate"]
    lines = order_line.where(line_rules(cfg)).groupBy(*others).agg(F.min("lastupdate").alias("lastupdate"))
    lines = lines.withColumn("_day", F.col("created").cast("date")).withColumn("_arrived", F.col("lastupdate").cast("date"))
    # An order has at most as many arrival days as the calendar; its lines are moved once to find them.
    arrivals = F.collect_set("_arrived").over(Window.partitionBy("_day", "orderid"))
    lines = lines.withColumn("_as_of", arrivals).withColumn("_as_of", F.explode("_as_of"))
    return lines.where(F.col("_arrived") <= F.col("_as_of")).select(
        *order_line.columns, F.concat_ws(" ", F.col("_day").cast("string"), F.col("_as_of").cast("string")).alias(_BUILD))


def states(builds: DataFrame) -> DataFrame:
    """Unbroken runs of equal values among the builds of each order and day.

    ``builds`` has the columns of the sales mart and ``valid_from``, the first day that shows the values.
    ``valid_to`` is the day before the next state, or NULL for the current one.
    """
    order = Window.partitionBy(RUN_COL, "order_id").orderBy("valid_from")
    values = F.struct(*[c for c in builds.columns if c not in (RUN_COL, "order_id", "valid_from")])
    begins = builds.withColumn("_begins", ~values.eqNullSafe(F.lag(values).over(order))).where("_begins").drop("_begins")
    rest = [c for c in builds.columns if c not in (RUN_COL, "order_id", "valid_from")]
    return begins.select(RUN_COL, "order_id", "valid_from",
                         F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), *rest)


def sales_mart_history(spark: SparkSession, src: Mapping[str, DataFrame], work_dir: str, days: Sequence[dt.date],
                       cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The states of the sales mart's orders over ``days``, a span without gaps.

    The mart as of any day is the rows that were valid on it. All states are built in one plan.
    """
    lo, hi = (bound_literal(text, cfg.bound_format) for text in (day_bounds(min(days))[0], day_bounds(max(days))[1]))
    lines = {**src, "order_line": build_per_arrival(src["order_line"].where(F.col("created").between(lo, hi)), cfg)}
    final = build_stages(spark, lines, work_dir, lo, hi, cfg, run_col=_BUILD, spread_copies=False)["final_lines"]
    builds = sales_mart_orders(final.withColumnRenamed(_BUILD, RUN_COL))
    part = lambda k: F.split_part(RUN_COL, F.lit(" "), F.lit(k)).cast("date")
    return states(builds.withColumn("valid_from", part(2)).withColumn(RUN_COL, part(1)))
