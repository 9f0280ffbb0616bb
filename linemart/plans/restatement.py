"""What late order lines changed in marts that were built, and perhaps published, before they arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemart.config import DEFAULT_CONFIG, MartConfig
from linemart.functions.columns import bound_literal
from linemart.plans.mart import RUN_COL, build_stages, day_bounds
from linemart.schemas import FINAL_LINES_COLUMNS

_BUILD = "build"


def two_builds(order_line: DataFrame) -> DataFrame:
    """The lines of all orders that a late line touched, once as of the night of their day and once as of now.

    Ranks, account conflicts and repairs never look beyond one order and day, so all other orders come
    out alike in both builds. A line without an update time was not there that night.
    """
    lines = order_line.withColumn(RUN_COL, F.col("created").cast("date"))
    in_time = F.coalesce(F.col("lastupdate") < F.date_add(RUN_COL, 1).cast("timestamp_ntz"), F.lit(False))
    touched = lines.where(~in_time).select(F.col(RUN_COL).alias("_day"), F.col("orderid").alias("_order")).distinct()
    affected = lines.join(
        touched, (F.col(RUN_COL) == F.col("_day")) & F.col("orderid").eqNullSafe(F.col("_order")), "left_semi")
    builds = F.when(in_time, F.array(F.lit("first"), F.lit("now"))).otherwise(F.array(F.lit("now")))
    return affected.withColumn(_BUILD, F.explode(builds)).withColumn(
        _BUILD, F.concat_ws(" ", F.col(RUN_COL).cast("string"), _BUILD)).drop(RUN_COL)


def changed_lines(final: DataFrame) -> DataFrame:
    """Compare the two builds of each line, column by column, as sets of distinct values.

    Values are counted apart before lines are put together, so no line's values, however many, are
    gathered in one place.
    """
    columns = [c for c in FINAL_LINES_COLUMNS if c != "order_line_id"]
    values = F.explode(F.array(*[
        F.struct(F.lit(FINAL_LINES_COLUMNS.index(c)).alias("place"), F.col(c).cast("string").alias("value")) for c in columns]))
    line = [RUN_COL, "order_line_id"]
    day, build = F.split_part(_BUILD, F.lit(" "), F.lit(1)), F.split_part(_BUILD, F.lit(" "), F.lit(2))
    per_value = final.select(day.cast("date").alias(RUN_COL), "order_line_id", (build == "first").alias("first"), values.alias("v")).groupBy(
        *line, "v.place", "v.value").agg(F.bool_or("first").alias("before"), F.bool_or(~F.col("first")).alias("now"))
    places = F.array_sort(F.collect_set(F.when(F.col("before") != F.col("now"), F.col("place"))))
    names = F.array(*map(F.lit, FINAL_LINES_COLUMNS))
    lines = per_value.groupBy(*line).agg(F.bool_or("before").alias("known"), places.alias("places"))
    changed = F.when(F.col("known"), F.transform("places", lambda k: F.get(names, k))).otherwise(F.array().cast("array<string>"))
    return lines.where(F.size("places") > 0).select(
        *line, F.when(F.col("known"), "changed").otherwise("added").alias("change"), changed.alias("changed_columns"))


def restatement_changes(spark: SparkSession, src: Mapping[str, DataFrame], work_dir: str, days: Sequence[dt.date],
                        cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and line, how the mart of that day differs now from the one built on its night.

    ``days`` is a span without gaps. ``change`` is ``added`` for lines that the first mart lacked, else
    ``changed`` with the names of the columns whose values differ. Lines that are alike have no row.
    """
    lo, hi = (bound_literal(text, cfg.bound_format) for text in (day_bounds(min(days))[0], day_bounds(max(days))[1]))
    lines = {**src, "order_line": two_builds(src["order_line"].where(F.col("created").between(lo, hi)))}
    return changed_lines(build_stages(spark, lines, work_dir, lo, hi, cfg, run_col=_BUILD)["final_lines"])
