"""Reports against rows worked out by hand (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import T0, line, standard_inputs
from linemart import jobs
from linemart.plans import month_reports
from linemart.plans.sales_mart import portfolio_overview, sales_mart_orders
from linemart.sources.sinks import overwrite_table, read_stage

D1, D2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
COLUMNS = ("run_date date, order_id string, order_line_id string, cat_prod_type_desc string, agent_id string, "
           "rpop_retailer_id string, technology_code string, bol_action_sale_type string, account_currency_code string, "
           "systemfix_flag int, bol_add_sub_flag int, bundle_id string, rownum int, olp_created_dt timestamp_ntz, "
           "account_number string")
ROWS = [
    (D1, "o1", "1", "TV", "ann", None, "FTTC", "A-F", "GBP", 1, 1, "b1", 1, T0, "N1"),
    (D1, "o1", "1", "TV", "ann", None, "FTTC", "A-F", "EUR", 1, 1, "b1", 1, T0, "N2"),  # repeated by a repair
    (D1, "o1", "2", "tv", "ann", "r1", None, "B-F", "GBP", 0, 0, None, 2, T0, None),
    (D2, "o2", "3", "TV", "bob", "r1", "FTTC", "A-F", "GBP", 0, 1, "b1", 1, T0, None),
]


@pytest.fixture(scope="module")
def month(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("report,expected", [
    (month_reports.daily_sales_by_product_type, [(D1, "TV", 1), (D1, "tv", 1), (D2, "TV", 1)]),
    (month_reports.agent_daily_sales, [(D1, "ann", 2), (D2, "bob", 1)]),
    (month_reports.retailer_daily_sales, [(D1, "r1", 1), (D2, "r1", 1)]),
    (month_reports.technology_mix_by_day, [(D1, "FTTC", 1), (D1, None, 1), (D2, "FTTC", 1)]),
    (month_reports.action_sale_type_daily, [(D1, "A-F", 1), (D1, "B-F", 1), (D2, "A-F", 1)]),
    (month_reports.account_currency_mix, [(D1, "EUR", 1), (D1, "GBP", 2), (D2, "GBP", 1)]),
    (month_reports.systemfix_rate_by_day, [(D1, 2, 1, 0.5), (D2, 1, 0, 0.0)]),
    (month_reports.subscription_add_reconciliation, [(D1, 2, 1), (D2, 1, 1)]),
    (month_reports.bundle_line_counts, [("b1", 2)]),
    (sales_mart_orders, [(D1, "o1", T0, 2, 1, ["A-F"], ["N1", "N2"]), (D2, "o2", T0, 1, 1, ["A-F"], [])]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_month_report(month, report, expected):
    assert rows(report(month)) == sorted(expected, key=str)


def test_sales_mart_moves_lines_once(month):
    assert sales_mart_orders(month)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_portfolio_overview(spark):
    src = standard_inputs(
        spark, [line("1"), line("1"), line("2", orderid="O2", created=T0 + dt.timedelta(hours=1))],
        portfolio_product=[
            dict(id="PP1", portfolioid="P1", subscriptionid="S1", catalogueproductid="C", logically_deleted=0),
            dict(id="PP2", portfolioid="P1", subscriptionid="S2", catalogueproductid="C", logically_deleted=1)],
        subscription=[dict(id="S1", technologycode="FTTC", created=T0, logically_deleted=0)],
        billing_account=[dict(id="b", accountnumber="N", created=T0, portfolioid="P2", lastupdate=T0, logically_deleted=0)])
    assert rows(portfolio_overview(src)) == [
        ("P1", None, None, 1, ["FTTC"], 2, T0 + dt.timedelta(hours=1)), ("P2", "b", "N", 0, [], 0, None)]


@pytest.fixture(scope="module")
def small_root(spark, tmp_path_factory):
    """An extract of one order: line 2 repeats, and two units of line 1 tie on time."""
    root = str(tmp_path_factory.mktemp("extract"))
    lines = [line("1", serviceinstanceid="s1"), line("2", created=T0 - dt.timedelta(minutes=1)),
             line("2", created=T0 - dt.timedelta(minutes=1))]
    units = [dict(id=f"u{k}", created=T0, priceableunitreferenceid=f"UNIT{k}-x") for k in (1, 2)]
    products = [dict(product_sk=k, fo_src_system_catalogue_id=c, description="Box", product_type=t)
                for k, c, t in ((1, "C0001", "promo"), (2, "UNIT2", "TV"))]
    src = standard_inputs(
        spark, lines, product_dim=products, priceable_unit=units,
        portfolio_product=[dict(id=f"PP{k}", portfolioid="P1", catalogueproductid="C0001", logically_deleted=0) for k in (1, 2)],
        unit_bridge=[dict(portfolioproductid="PP1", priceableunitid=u["id"]) for u in units])
    for name, table in src.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


DAY = dict(lower="05-Mar-2020 00:00:00", upper="05-Mar-2020 23:59:59")


def test_stage_reports(spark, small_root):
    assert rows(jobs.line_unit_asof_all(spark, small_root)) == [("1", "UNIT2")]
    assert [r.order_line_id for r in jobs.unit_time_tie_report(spark, small_root).collect()] == ["1"]
    assert [r.order_line_id for r in jobs.product_key_corrections(spark, small_root).collect()] == ["1"]
    assert {r.order_line_id for r in jobs.unresolved_account_lines(spark, small_root, **DAY).collect()} == {"1", "2"}
    counts = {tuple(r) for r in jobs.stage_row_reconciliation(spark, small_root, **DAY).collect()}
    assert {n for _, n in counts} >= {3, 2, 1}


def test_stage_reports_scan_order_lines_once(spark, small_root):
    plan = jobs.final_line_fanout(spark, small_root, **DAY)._jdf.queryExecution().executedPlan().toString()
    assert "order_line.parquet" not in plan


def test_failed_overwrite_leaves_the_old_rows(spark, scratch):
    path = f"{scratch}/table"
    overwrite_table(spark.range(5), path)
    with pytest.raises(Exception, match="made up"):
        overwrite_table(spark.range(3).selectExpr("id + raise_error('made up') as id"), path)
    assert read_stage(spark, path).count() == 5
    overwrite_table(read_stage(spark, path).where("id < 2"), path)
    assert read_stage(spark, path).count() == 2


def test_merges_keep_what_a_batch_does_not_hold(spark, small_root, scratch):
    old = standard_inputs(spark, [line("9"), line("1", lastupdate=T0 - dt.timedelta(days=1), action="OLD")])["order_line"]
    overwrite_table(old, f"{scratch}/order_line_current")
    for _ in range(2):
        merged = jobs.order_line_current_state_merge(spark, small_root, out_dir=scratch)
        assert sorted((r.id, r.action) for r in merged.collect()) == [("1", "A"), ("2", "A"), ("9", "A")]
