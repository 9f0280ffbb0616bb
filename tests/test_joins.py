"""Joins on keys that are mostly NULL or mostly the same (rows are made up for the tests)."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from builders import T0, line, standard_inputs, table
from conftest import bag
from linemart import jobs
from linemart.config import DEFAULT_CONFIG
from linemart.operators.joins import asof_join, probably_in, rare_left_join, resolve_account_key, spread_left_join
from linemart.plans import stages
from linemart.plans.sales_history import build_per_arrival


@pytest.fixture()
def fixed_plans(spark):
    """Shuffle joins as planned, the way streams run them."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(("frequent", "common"), [(0, None), (3, "k1")])
def test_spread_join_equals_a_left_join_and_fills_all_tasks(spark, fixed_plans, frequent, common):
    key = F.when(F.col("id") % 10 < 8, F.lit(common)).otherwise(F.concat(F.lit("k"), (F.col("id") % 40).cast("string")))
    lines = spark.range(20_000).select(F.col("id").cast("string").alias("line"), key.alias("key"))
    right = spark.createDataFrame([("k1", "a"), ("k1", "b"), ("k9", "c"), ("none", "d"), (None, "e")], "right_key string, value string")
    joined = spread_left_join(lines, right, "key", "right_key", "line", frequent=frequent)
    plain = lines.join(right, F.col("key") == F.col("right_key"), "left")
    assert joined.columns == plain.columns and bag(joined.collect()) == bag(plain.collect())
    largest = lambda df: max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
    assert largest(joined) < 0.45 * joined.count() < 0.7 * joined.count() < largest(plain)


@pytest.mark.parametrize("frequent", [1, 100])
def test_asof_join_equals_the_greatest_of_all_pairs(spark, fixed_plans, frequent):
    rng = random.Random(2)
    key = lambda: rng.choice(["hot", "hot", "hot", "a", "b", "c", None])
    lines = [(k, key(), rng.choice([None, *range(60)])) for k in range(3000)]
    units = [(key(), rng.choice([None, *range(5, 60)]), rng.randrange(4), rng.choice(["x", "y", None])) for _ in range(120)]
    left = spark.createDataFrame(lines, "line int, key string, at int")
    right = spark.createDataFrame(units, "right_key string, since int, id int, value string")
    joined = asof_join(left, right, "key", "right_key", "at", "since", ["id", "value"], "line", frequent=frequent)
    assert joined.columns == [*left.columns, *right.columns]
    expected = []
    for line in lines:
        earlier = [u for u in units if None not in (line[1], line[2], u[1]) and u[0] == line[1] and u[1] <= line[2]]
        if earlier:
            expected.append((*line, *max(earlier, key=lambda u: (u[1], u[2], u[3] or ""))))
    assert bag(joined.collect()) == bag(expected)
    largest = max(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    assert largest < 0.45 * len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_units_found_in_time_order_equal_the_latest_candidates(spark, data_dir, folder):
    src, written = jobs._window(spark, str(data_dir / folder), jobs.ALL_LOWER, jobs.ALL_UPPER, DEFAULT_CONFIG, "latest_unit")
    merged = stages.latest_unit_asof(written["base_lines"], src, DEFAULT_CONFIG)
    assert bag(merged.collect()) == bag(written["latest_unit"].collect()) and merged.count()


def test_services_without_a_parent_fill_all_tasks(spark, fixed_plans):
    """Most services are roots; looking for their parents must not gather them in one task."""
    parent = F.when(F.col("id") % 10 == 0, F.lit("1"))
    services = spark.range(20_000).select(
        F.col("id").cast("string").alias("id"), parent.alias("parentserviceinstanceid"), F.lit(0).alias("logically_deleted"))
    keyed = resolve_account_key(services.select(F.col("id").alias("service")), services, "service")
    assert bag(keyed.collect()) == bag((str(k), "1" if k % 10 == 0 else str(k)) for k in range(20_000))
    assert max(r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()) < 0.45 * 20_000


def test_lines_are_moved_once_for_all_lookups(spark, fixed_plans):
    """Lookups of one stage carry keys only; columns that no lookup needs are dealt out once."""
    src, written = jobs._window(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", jobs.DAY_LOWER, jobs.DAY_UPPER, DEFAULT_CONFIG, "latest_unit")
    enriched = stages.enriched_lines(written["base_lines"], written["latest_unit"], src, DEFAULT_CONFIG)
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    for stage in (enriched, stages.account_lines(enriched.localCheckpoint(), src, DEFAULT_CONFIG)):
        plan = stage._jdf.queryExecution().explainString(formatted)
        assert len(re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: .*\bagent_id#", plan, re.M)) == 1


def test_only_rows_that_are_looked_up_are_kept(spark, fixed_plans):
    text = F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("key")
    history = spark.range(50_000).select(text)
    keys = spark.range(0, 60_000, 50).select(text).union(spark.createDataFrame([("absent",), (None,)], "key string"))
    kept = probably_in(history, "key", keys)
    assert bag(kept.join(keys, "key").collect()) == bag(history.join(keys, "key").collect())
    assert kept.count() < 1_200
    assert probably_in(history, "key", keys.limit(0)).count() == 0


def test_join_with_rare_matches_equals_a_left_join_and_leaves_the_rest_in_place(spark, fixed_plans):
    lines = spark.range(20_000, numPartitions=4).select(
        F.when(F.col("id") % 10 > 0, F.col("id") % 3_000).cast("string").alias("order"), (F.col("id") % 2).alias("day"))
    pairs = spark.createDataFrame([("1", 1, "a"), ("1", 1, "b"), ("2", 1, "c"), ("none", 0, "d"), (None, 0, "e")],
                                  "_order string, _day long, number string")
    on = (F.col("order") == F.col("_order")) & (F.col("day") == F.col("_day"))
    joined, plain = rare_left_join(lines, pairs, on, "order", "_order"), lines.join(pairs, on, "left")
    assert joined.columns == plain.columns and bag(joined.collect()) == bag(plain.collect())
    # The parts that hold the lines without a match are those that they were read in.
    parts = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    assert sum(parts[-4:]) > 0.99 * joined.count()


def _moves(df) -> int:
    """How often the lines of a plan are dealt anew."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: .*\bcreatedby#", plan, re.M))


def test_lines_with_few_copies_are_not_moved_to_spread_them(spark, fixed_plans, monkeypatch):
    src = standard_inputs(spark, [line("1"), line("2"), line("3", orderid="O2")])
    src["order_line"] = src["order_line"].union(table(spark, "order_line", [line("1")] * 4))
    window = F.lit(T0), F.lit(T0)
    spread, inplace = (stages.base_lines(src, *window, DEFAULT_CONFIG, spread_copies=s) for s in (True, False))
    assert bag(spread.collect()) == bag(inplace.collect()) and inplace.count() == 7
    assert _moves(inplace) == _moves(spread) - 1
    assert not stages.many_copies(src["order_line"])
    monkeypatch.setattr(stages, "COPY_CHUNK", 4)
    assert stages.many_copies(src["order_line"])


def test_lines_are_moved_once_to_find_when_their_order_grew(spark, fixed_plans):
    builds = build_per_arrival(standard_inputs(spark, [line("1"), line("2")])["order_line"], DEFAULT_CONFIG)
    assert builds.count() == 2 and _moves(builds) == 2  # one move collapses repeated deliveries
