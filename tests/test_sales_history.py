"""States of the sales mart, and sales lines kept current by streams. Rows built here are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import line, standard_inputs
from conftest import bag
from linemart import jobs, streaming
from linemart.plans import mart
from linemart.plans.sales_history import sales_mart_history
from linemart.plans.sales_mart import sales_mart_orders
from linemart.sources import load_inputs
from linemart.streaming.sales_lines import STREAMED, one_row_per_line

DAYS = mart.month_days(2026, 9)
MART = ["run_date", "order_id", "first_created", "lines", "added_subscriptions", "sale_types", "account_numbers"]


def test_states_follow_the_arrival_of_lines(spark, scratch):
    def at(id, order, day, arrived, **more):
        time = dt.datetime(2026, 9, day, 12)
        return line(id, orderid=order, created=time, effectivedate=time, lastupdate=arrived, **more)

    rows = [
        at("1", "grows", 1, dt.datetime(2026, 9, 1, 13)), at("2", "grows", 1, dt.datetime(2026, 9, 4)),
        at("2", "grows", 1, dt.datetime(2026, 9, 6)),  # delivered again
        at("3", "grows", 1, dt.datetime(2026, 9, 5), action="MO"),  # no sale
        at("4", "grows", 2, dt.datetime(2026, 9, 3, 23, 59, 59)),  # the order's other day
        at("5", "late", 2, dt.datetime(2026, 10, 9)),
    ]
    got = sales_mart_history(spark, standard_inputs(spark, rows), scratch, DAYS).collect()
    day = lambda k: dt.date(2026, 9, k)
    assert sorted((r.run_date, r.order_id, r.valid_from, r.valid_to or dt.date.max, r.lines) for r in got) == [
        (day(1), "grows", day(1), day(3), 1), (day(1), "grows", day(4), dt.date.max, 2),
        (day(2), "grows", day(3), dt.date.max, 1), (day(2), "late", dt.date(2026, 10, 9), dt.date.max, 1)]


def test_each_day_shows_the_mart_built_from_what_had_arrived(spark, data_dir):
    root = str(data_dir / "sf0.01")
    src, history = load_inputs(spark, root), jobs.sales_mart_history(spark, root).persist()
    for day in (dt.date(2026, 9, 9), dt.date(2026, 9, 20), dt.date(2027, 9, 1)):
        there = src["order_line"].where(F.col("lastupdate").cast("date") <= F.lit(day))
        built = sales_mart_orders(mart.build_days(spark, {**src, "order_line": there}, jobs.fresh_dir(spark, "test"), DAYS))
        valid = history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day))))
        assert bag(valid.select(*MART).collect()) == bag(built.select(*MART).collect())
    assert history.where("valid_to is not null").count() > 0
    history.unpersist()


def test_streamed_sales_lines_equal_the_month_whatever_arrives_first(spark, data_dir, scratch):
    """Half of each streamed table arrives first, then the rest; a third run finds nothing new."""
    src, landing = load_inputs(spark, str(data_dir / "sf0.01")), f"{scratch}/landing"
    half = {name: F.abs(F.hash(*src[name].columns)) % 2 for name in STREAMED}
    counts = []
    for part in (0, 1, None):
        if part is not None:
            for name in STREAMED:
                src[name].where(half[name] == part).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
        current = streaming.sales_lines(spark, landing, src, f"{scratch}/out", DAYS)
        counts.append(current.count())
    month = one_row_per_line(mart.build_days(spark, src, f"{scratch}/month", DAYS))
    assert 0 < counts[0] < counts[1] == counts[2]
    assert bag(current.collect()) == bag(month.select(*current.columns).collect())
