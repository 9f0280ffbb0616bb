"""The sales cube and products sold together, against plain loops over made-up mart rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from linemart.config import DEFAULT_CONFIG
from linemart.plans import sales_summaries
from linemart.plans.sales_summaries import CUBE_DIMENSIONS, cancelled_line_ids, products_sold_together, sales_cube

from builders import line, table

SCHEMA = ("run_date date, cat_prod_type_desc string, bol_action_sale_type string, technology_code string, "
          "rpop_retailer_id string, order_line_id string, order_id string, agent_id string, product_sk bigint")


@pytest.fixture(scope="module")
def mart_rows():
    """Rows with repeats, NULLs, orders over two days, and lines that stand for two products."""
    pick, rows = random.Random(5), []
    for k in range(150):
        day, order = dt.date(2026, 9, pick.choice((1, 2))), f"o{pick.randrange(40)}"
        rest = (pick.choice(("A-F", "N-F")), pick.choice((None, "FTTC")), pick.choice((None, None, "r", "R ")), f"l{k}", order,
                pick.choice((None, "a", "b")))
        for product in pick.sample(range(6), pick.choice((1, 1, 2))):
            rows += [(day, pick.choice((None, "TV", "tv")), *rest, product)] * pick.choice((1, 2))
    return rows


def test_cube_counts_distinct_ids_at_every_level(spark, mart_rows):
    cancelled = {f"l{k}" for k in range(0, 200, 7)}
    expected = defaultdict(lambda: [set() for _ in range(4)])
    for row in mart_rows:
        for n in range(6):
            for kept in combinations(range(5), n):
                key = (",".join(CUBE_DIMENSIONS[k] for k in kept), *[row[k] if k in kept else None for k in range(5)])
                for seen, value in zip(expected[key], (*(row[k] for k in (5, 6, 7)), row[5] if row[5] in cancelled else None)):
                    seen.update({value} - {None})
    ids = spark.createDataFrame([(c,) for c in cancelled], "cancelled_id string")
    got = sales_cube(spark.createDataFrame(mart_rows, SCHEMA), ids).collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == {k: tuple(map(len, v)) for k, v in expected.items()}


def test_cube_moves_ids_once_and_not_at_every_level(spark, mart_rows, monkeypatch):
    """Each id goes to one of as many parts as the mart's size asks for; only counts are moved by level."""
    monkeypatch.setattr(sales_summaries, "LINES_PER_PART", 20)
    cube = sales_cube(spark.createDataFrame(mart_rows, SCHEMA), spark.createDataFrame([], "cancelled_id string"))
    dealt = re.findall(r"hashpartitioning\((.*?), (\d+)\)", re.sub(r"#\d+L?", "", cube._jdf.queryExecution().executedPlan().toString()))
    assert ("kind, id", str(1 + len(mart_rows) // 20)) in dealt
    assert not [keys for keys, _ in dealt if {"level", "id"} <= set(keys.split(", "))]


def test_cube_of_an_empty_mart_is_empty(spark):
    assert sales_cube(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "cancelled_id string")).count() == 0


def test_lines_are_cancelled_by_status_or_outcome_in_any_case(spark):
    lines = table(spark, "order_line", [line("1", status="cncled"), line("2"), line("3", status=None), line("3"), line("4")])
    outcomes = spark.createDataFrame(
        [(1, "1", "CANCELLED"), (2, "3", "Cancelled"), (3, "3", "kept"), (4, "4", None)], "outcome_id long, orderlineid string, outcome string")
    assert sorted(r[0] for r in cancelled_line_ids(lines, outcomes, DEFAULT_CONFIG).collect()) == ["1", "3"]


def test_pairs_need_two_lines_and_count_orders_once(spark, mart_rows):
    held = defaultdict(lambda: defaultdict(set))
    for row in mart_rows:
        held[row[6]][row[8]].add(row[5])
    orders = lambda test: sum(1 for products in held.values() if test(products))
    expected = {}
    for a, b in combinations(range(6), 2):
        together = orders(lambda p: any(x != y for x in p.get(a, ()) for y in p.get(b, ())))
        if together:
            n_a, n_b = orders(lambda p: a in p), orders(lambda p: b in p)
            expected[a, b] = (together, n_a, n_b, pytest.approx(together * len(held) / (n_a * n_b)))
    got = products_sold_together(spark.createDataFrame(mart_rows, SCHEMA)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_one_line_for_two_products_is_no_pair(spark):
    row = (dt.date(2026, 9, 1), "TV", "A-F", None, None, "l1", "o1", "a")
    assert products_sold_together(spark.createDataFrame([(*row, 1), (*row, 2)], SCHEMA)).count() == 0
