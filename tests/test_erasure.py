"""Erasing portfolios: what only they used goes, what others use stays. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import inputs, line
from linemart.plans.erasure import ERASED_TABLES, closed_portfolios, erase_portfolios
from linemart.sources.sinks import current_version


def _account(id, portfolio, number, service=None, deleted=0):
    return dict(id=id, portfolioid=portfolio, accountnumber=number, serviceinstanceid=service, logically_deleted=deleted)


@pytest.fixture(scope="module")
def src(spark):
    """Portfolio P1 goes and P2 stays; names ending in "both" are used by the two."""
    product = lambda id, portfolio, subscription: dict(id=id, portfolioid=portfolio, subscriptionid=subscription, logically_deleted=0)
    tables = inputs(
        spark,
        billing_account=[_account("b1", "P1", "n1", "leaf1", 1), _account("b2", "P1", "n-both", None, 1),
                         _account("b3", "P2", "n-both", "leaf-both", 1), _account("b4", "P2", "n4")],
        portfolio_product=[product("pp1", "P1", "s1"), product("pp2", "P1", "s-both"), product("pp3", "P2", "s-both"), product("pp4", None, None)],
        order_line=[line("1", portfolioproductid="pp1", retailproofofpurchaseid="r1", fulfilmentitemid="t1"),
                    line("1", portfolioproductid="pp1", retailproofofpurchaseid="r1", fulfilmentitemid="t1"),
                    line("2", portfolioproductid="pp2", retailproofofpurchaseid="r-both", serviceinstanceid="other-leaf"),
                    line("3", portfolioproductid="pp3", retailproofofpurchaseid="r-both", fulfilmentitemid="t3"),
                    line("4", portfolioproductid=None)],
        unit_bridge=[dict(portfolioproductid=p, priceableunitid=u) for p, u in (("pp1", "u1"), ("pp1", "u-both"), ("pp3", "u-both"))],
        priceable_unit=[dict(id=u) for u in ("u1", "u-both", "u-unused")],
        subscription=[dict(id=s) for s in ("s1", "s-both", "s-unused")],
        purchase_proof=[dict(id=r) for r in ("r1", "r-both")],
        telephony_requirement=[dict(telephonyfulfilmentid=t) for t in ("t1", "t1", "t3", None)],
        account_register=[dict(account_number=n, src_system_id="x") for n in ("n1", "n-both", "n4")],
        service_instance=[dict(id=i, parentserviceinstanceid=p) for i, p in (
            ("root1", None), ("leaf1", "root1"), ("leaf-unnamed", "root1"),
            ("root-both", "NULL"), ("leaf-both", "root-both"), ("other-leaf", "root-both"),
            ("circle1", "circle2"), ("circle2", "circle1"))],
    )
    tables["line_outcome"] = spark.createDataFrame(
        [(1, "1", "KEPT"), (2, "3", "KEPT"), (3, None, None)], "outcome_id long, orderlineid string, outcome string")
    return {name: tables[name] for name in ERASED_TABLES}


ERASED = {
    ("billing_account", "b1", 1), ("billing_account", "b2", 1), ("portfolio_product", "pp1", 1), ("portfolio_product", "pp2", 1),
    ("order_line", "1", 2), ("order_line", "2", 1), ("line_outcome", "1", 1), ("unit_bridge", "pp1", 2), ("priceable_unit", "u1", 1),
    ("subscription", "s1", 1), ("purchase_proof", "r1", 1), ("telephony_requirement", "t1", 2), ("account_register", "n1", 1),
    ("service_instance", "root1", 1), ("service_instance", "leaf1", 1), ("service_instance", "leaf-unnamed", 1),
}


def test_erases_what_only_the_portfolios_used(spark, src, scratch):
    portfolios = closed_portfolios(src["billing_account"])
    assert [r[0] for r in portfolios.collect()] == ["P1"]
    got = [tuple(r) for r in erase_portfolios(spark, src, portfolios, scratch).collect()]
    assert set(got) == ERASED and len(got) == len(ERASED)
    version = current_version(spark, scratch)
    for name, before in src.items():
        after = spark.read.parquet(f"{version}/{name}.parquet")
        erased = sum(n for table, _, n in ERASED if table == name)
        assert after.columns == before.columns and after.count() == before.count() - erased
        assert after.exceptAll(before).count() == 0
    again = erase_portfolios(spark, {n: spark.read.parquet(f"{version}/{n}.parquet") for n in src}, portfolios, f"{scratch}/again")
    assert again.count() == 0


def test_a_table_is_searched_once_for_erased_rows(spark, src, scratch):
    """Lines are read to find the erased ones and to write the others, not again for every table they refer to."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    lines = src["order_line"].where(counted.asNondeterministic()("id"))
    listed = erase_portfolios(spark, {**src, "order_line": lines}, closed_portfolios(src["billing_account"]), scratch)
    assert {tuple(r) for r in listed.collect()} == ERASED and read.value == 2 * src["order_line"].count()


def test_a_failure_leaves_the_version_before(spark, src, scratch):
    nobody = spark.createDataFrame([("P9",), (None,)], "portfolio string")
    assert erase_portfolios(spark, src, nobody, scratch).count() == 0
    before = current_version(spark, scratch)
    broken = {**src, "account_register": src["account_register"].withColumn("account_category", F.raise_error(F.lit("made up")).cast("string"))}
    with pytest.raises(Exception, match="made up"):
        erase_portfolios(spark, broken, closed_portfolios(src["billing_account"]), scratch)
    assert current_version(spark, scratch) == before
    assert spark.read.parquet(f"{before}/billing_account.parquet").count() == 4
