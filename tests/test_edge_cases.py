"""Hand-built boundary cases for each rule of the mart (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T0, line, standard_inputs
from linemart.config import DEFAULT_CONFIG as CFG
from linemart.functions.columns import bound_literal
from linemart.plans import stages

S = dt.timedelta(seconds=1)
US = dt.timedelta(microseconds=1)


def _day():
    return bound_literal("01-Mar-2020 00:00:00"), bound_literal("31-Mar-2020 23:59:59.999999")


def base_ids(spark, lines, lo=None, hi=None, **overrides):
    src = standard_inputs(spark, lines, **overrides)
    if lo is None:
        lo, hi = _day()
    return sorted(r.order_line_id for r in stages.base_lines(src, lo, hi, CFG).collect())


def test_window_bounds_inclusive(spark):
    lines = [
        line("1", created=T0), line("2", created=T0 - US), line("3", created=T0 + US),
    ]
    lo = bound_literal("05-Mar-2020 10:00:00")
    hi = bound_literal("05-Mar-2020 10:00:00.000001")
    assert base_ids(spark, lines, lo, hi) == ["1", "3"]


def test_line_type_exclusions(spark):
    lines = [line("1", orderlinetype="Discount"), line("2", orderlinetype=None), line("3")]
    assert base_ids(spark, lines) == ["3"]


@pytest.mark.parametrize(
    "status,changed,kept",
    [
        ("CNCLED", T0, False), ("CNCLED", T0 + S, True), ("CNCLED", None, False),
        (None, T0, False), (None, T0 + S, True), (None, None, False),
        ("OPEN", None, True), ("Cncled", T0 - S, False),
    ],
)
def test_cancellation_rule(spark, status, changed, kept):
    # The rule keeps a line only when "cancelled at or before creation" is known false.
    # A NULL status with a change time after creation is known false; with none it is unknown.
    got = base_ids(spark, [line("1", status=status, statuschangeddate=changed)])
    assert got == (["1"] if kept else [])


def test_soft_delete_flags(spark):
    lines = [line("1", logically_deleted=0), line("2", logically_deleted=1), line("3", logically_deleted=None)]
    assert base_ids(spark, lines) == ["1"]


def test_classification_ignored_null_and_missing(spark):
    lines = [line("1", action="A"), line("2", action="N"), line("3", action="R"), line("4", action="X")]
    das = [
        dict(action="A", saletype="F", action_type="Ignore", action_sale_type="A-F", priority=1),
        dict(action="N", saletype="F", action_type=None, action_sale_type="N-F", priority=2),
        dict(action="R", saletype="F", action_type="T", action_sale_type="R-F", priority=3),
    ]
    assert base_ids(spark, lines, action_sale_type=das) == ["2", "3"]


def test_action_case_rules(spark):
    # 'mo' is excluded case-insensitively; the class join is exact, so 'a' finds no class.
    lines = [line("1", action="mo"), line("2", action="a"), line("3", action=None)]
    assert base_ids(spark, lines) == []


def test_time_fix(spark):
    lines = [
        line("1", effectivedate=dt.datetime(2020, 3, 4, 23, 59, 59)),
        line("2", effectivedate=dt.datetime(2020, 3, 5, 0, 0, 0)),
        line("3", effectivedate=None),
        line("4", effectivedate=dt.datetime(2020, 3, 4, 23, 59, 59, 999999)),
    ]
    src = standard_inputs(spark, lines)
    got = {r.order_line_id: (r.olp_created_dt, r.systemfix_flag)
           for r in stages.base_lines(src, *_day(), CFG).collect()}
    assert got == {
        "1": (dt.datetime(2020, 3, 4, 23, 59, 59), 1),
        "2": (T0, 0),
        "3": (T0, 0),
        "4": (dt.datetime(2020, 3, 4, 23, 59, 59, 999999), 1),
    }


def test_priority_rank_nulls_first(spark):
    lines = [line("a", action="A"), line("b", action="N"), line("c", action="N"), line("d", action="U")]
    das = [
        dict(action="A", saletype="F", action_type="T", action_sale_type="A-F", priority=2),
        dict(action="N", saletype="F", action_type="T", action_sale_type="N-F", priority=1),
        dict(action="U", saletype="F", action_type="T", action_sale_type="U-F", priority=None),
    ]
    src = standard_inputs(spark, lines, action_sale_type=das)
    got = {r.order_line_id: r.rownum for r in stages.base_lines(src, *_day(), CFG).collect()}
    assert got == {"a": 4, "b": 2, "c": 3, "d": 1}


def test_sequence_rank_and_copies(spark):
    lines = [line("1", created=T0 + S), line("2", created=T0), line("2", created=T0)]
    src = standard_inputs(spark, lines[:2])
    src["order_line"] = src["order_line"].unionByName(src["order_line"].where(F.col("id") == "2"))
    rows = sorted((r.order_line_id, r.rownum, r.rownum2)
                  for r in stages.base_lines(src, *_day(), CFG).collect())
    # rownum orders by priority then line id; rownum2 by creation time. The two copies of line 2
    # pair their ranks in the same order: (2, 1) and (3, 2).
    assert rows == [("1", 1, 3), ("2", 2, 1), ("2", 3, 2)]


def _unit_inputs(spark, units, bridge=None, line_kw=None):
    lines = [line("1", **(line_kw or {}))]
    bridge = bridge if bridge is not None else [
        dict(portfolioproductid="PP1", priceableunitid=u["id"]) for u in units
    ]
    return standard_inputs(spark, lines, priceable_unit=units, unit_bridge=bridge)


def _candidates(spark, src):
    base = stages.base_lines(src, *_day(), CFG)
    cands = stages.unit_candidates(base, src, CFG)
    return base, cands


def test_unit_upper_bound_no_lower_bound(spark):
    units = [
        dict(id="u1", created=T0 - dt.timedelta(days=365), priceableunitreferenceid="11111-A"),
        dict(id="u2", created=T0 + 3 * S, priceableunitreferenceid="22222-A"),
        dict(id="u3", created=T0 + 3 * S + US, priceableunitreferenceid="33333-A"),
    ]
    _, cands = _candidates(spark, _unit_inputs(spark, units))
    assert sorted(r.id for r in cands.collect()) == ["u1", "u2"]


def test_backdated_line_loses_later_unit(spark):
    units = [dict(id="u1", created=T0, priceableunitreferenceid="C0002-X")]
    src = _unit_inputs(spark, units, line_kw=dict(effectivedate=T0 - dt.timedelta(days=1)))
    base, cands = _candidates(spark, src)
    assert cands.count() == 0
    enriched = stages.enriched_lines(base, stages.latest_unit(cands), src, CFG)
    assert [r.product_sk for r in enriched.collect()] == [1]


def test_unit_tie_goes_to_greatest_id(spark):
    units = [
        dict(id="u1", created=T0, priceableunitreferenceid="AAAAA-1"),
        dict(id="u2", created=T0, priceableunitreferenceid="BBBBB-2"),
    ]
    _, cands = _candidates(spark, _unit_inputs(spark, units))
    assert [r.cat_prod_id for r in stages.latest_unit(cands).collect()] == ["BBBBB"]


@pytest.mark.parametrize("ref,expected", [("12345-X", "12345"), ("12", "12"), ("", ""), (None, "?")])
def test_catalogue_id(spark, ref, expected):
    units = [dict(id="u1", created=T0, priceableunitreferenceid=ref)]
    _, cands = _candidates(spark, _unit_inputs(spark, units))
    assert [r.cat_prod_id for r in cands.collect()] == [expected]


def _enriched(spark, lines, **overrides):
    src = standard_inputs(spark, lines, **overrides)
    base = stages.base_lines(src, *_day(), CFG)
    latest = stages.latest_unit(stages.unit_candidates(base, src, CFG))
    return stages.enriched_lines(base, latest, src, CFG)


def test_product_key_override(spark):
    products = [
        dict(product_sk=1, fo_src_system_catalogue_id="C0001", description="Box", product_type="promo"),
        dict(product_sk=2, fo_src_system_catalogue_id="C0002", description="Box", product_type="Broadband"),
        dict(product_sk=9, fo_src_system_catalogue_id="UNIT9", description="Unit", product_type="TV"),
    ]
    lines = [line("1"), line("2"), line("3")]
    pps = [
        dict(id="PP1", portfolioid="P1", subscriptionid=None, catalogueproductid="C0001", logically_deleted=0),
        dict(id="PP2", portfolioid="P1", subscriptionid=None, catalogueproductid="C0001", logically_deleted=0),
        dict(id="PP3", portfolioid="P1", subscriptionid=None, catalogueproductid="C0002", logically_deleted=0),
    ]
    units = [dict(id="u1", created=T0, priceableunitreferenceid="UNIT9-x"),
             dict(id="u3", created=T0, priceableunitreferenceid="UNIT9-x")]
    bridge = [dict(portfolioproductid="PP1", priceableunitid="u1"),
              dict(portfolioproductid="PP3", priceableunitid="u3")]
    got = {r.order_line_id: r.product_sk for r in _enriched(
        spark, lines, product_dim=products, portfolio_product=pps, priceable_unit=units,
        unit_bridge=bridge).collect()}
    # Class type_73 with a unit product takes the unit's key; without a unit it keeps its own;
    # class type_01 keeps its own key.
    assert got == {"1": 9, "2": 1, "3": 2}


def test_type_value_listed_under_two_names_doubles(spark):
    from dataclasses import replace

    cfg = replace(CFG, product_type_classes=(("type_73", "promo"), ("type_74", "PROMO")))
    products = [dict(product_sk=1, fo_src_system_catalogue_id="C0001", description="Box", product_type="Promo")]
    src = standard_inputs(spark, [line("1")], product_dim=products)
    base = stages.base_lines(src, *_day(), cfg)
    latest = stages.latest_unit(stages.unit_candidates(base, src, cfg))
    assert stages.enriched_lines(base, latest, src, cfg).count() == 2


@pytest.mark.parametrize(
    "offset,deleted,action,flag",
    [
        (3 * S, 0, "A", 1), (-3 * S, 0, "A", 1), (3 * S + US, 0, "A", 0), (-3 * S - US, 0, "A", 0),
        (dt.timedelta(0), 1, "A", 0), (dt.timedelta(0), 0, "UK", 0), (dt.timedelta(0), 0, "uk", 1),
    ],
)
def test_subscription_added_flag(spark, offset, deleted, action, flag):
    das = [dict(action=action, saletype="F", action_type="T", action_sale_type="x", priority=1)]
    subs = [dict(id="S1", technologycode="FTTC", created=T0 + offset, logically_deleted=deleted)]
    rows = _enriched(spark, [line("1", action=action)], action_sale_type=das, subscription=subs).collect()
    assert [(r.bol_add_sub_flag, r.technology_code) for r in rows] == [
        (flag, None if deleted else "FTTC")
    ]


def _accounts(spark, lines, services, billing, **overrides):
    src = standard_inputs(spark, lines, service_instance=services, billing_account=billing, **overrides)
    base = stages.base_lines(src, *_day(), CFG)
    latest = stages.latest_unit(stages.unit_candidates(base, src, CFG))
    enriched = stages.enriched_lines(base, latest, src, CFG)
    return src, enriched, stages.account_lines(enriched, src, CFG)


_AUTO = object()


def _acct(id, si, portfolio="P1", lastupdate=T0, number=_AUTO, deleted=0, **kw):
    row = dict(id=id, accountnumber="N" + id if number is _AUTO else number, created=T0, customertypecode="RES",
               customersubtypecode="STD", serviceinstanceid=si, portfolioid=portfolio,
               currencycode="826", lastupdate=lastupdate, logically_deleted=deleted)
    row.update(kw)
    return row


def _chain(deleted=()):
    # root R <- c1 <- c2 <- c3 (depth 3)
    nodes = [("R", None), ("c1", "R"), ("c2", "c1"), ("c3", "c2")]
    return [dict(id=i, parentserviceinstanceid=p, logically_deleted=1 if i in deleted else 0) for i, p in nodes]


def test_hierarchy_depths(spark):
    lines = [line(str(i), serviceinstanceid=s) for i, s in enumerate(["R", "c1", "c2", "c3"])]
    billing = [_acct("onroot", "R", lastupdate=T0), _acct("fallback", "other", lastupdate=T0 + S)]
    _, _, acc = _accounts(spark, lines, _chain(), billing)
    got = {r.order_line_id: r.billing_account_id for r in acc.collect()}
    # Depth 0 to 2 reach the root's account; depth 3 stops at c1 and falls back to the portfolio.
    assert got == {"0": "onroot", "1": "onroot", "2": "onroot", "3": "fallback"}


def test_hierarchy_deleted_nodes(spark):
    lines = [line("1", serviceinstanceid="c1"), line("2", serviceinstanceid="c2")]
    billing = [_acct("a_c1", "c1"), _acct("a_c2", "c2"), _acct("a_c1b", "c1")]
    # c1 deleted: line 1 looks up its own id; line 2's parent is c1 (deleted), so its key is c1.
    _, _, acc = _accounts(spark, lines, _chain(deleted=("c1",)), billing)
    got = sorted((r.order_line_id, r.billing_account_id) for r in acc.collect())
    assert got == [("1", "a_c1"), ("1", "a_c1b"), ("2", "a_c1"), ("2", "a_c1b")]


def test_null_text_sentinel(spark):
    services = [dict(id="R", parentserviceinstanceid="NULL", logically_deleted=0)]
    # The root's pointer holds the text NULL, so the resolved key is 'NULL'; the account keyed
    # 'NULL' must not match it, and the portfolio's latest account is used instead.
    billing = [_acct("textnull", "NULL", lastupdate=T0 - S), _acct("fallback", "x", lastupdate=T0)]
    _, _, acc = _accounts(spark, [line("1", serviceinstanceid="R")], services, billing)
    assert [r.billing_account_id for r in acc.collect()] == ["fallback"]


def test_per_column_fallback_and_no_account(spark):
    billing = [
        _acct("svc", "R", customertypecode=None, currencycode="999"),
        _acct("port", "zz", customertypecode="X", currencycode="978"),
    ]
    services = [dict(id="R", parentserviceinstanceid=None, logically_deleted=0)]
    _, _, acc = _accounts(spark, [line("1", serviceinstanceid="R")], services, billing)
    r = acc.collect()[0]
    assert (r.billing_account_id, r.account_type_code, r.account_currency_code) == ("svc", "X", "EUR")
    _, _, none = _accounts(spark, [line("1", serviceinstanceid="R")], services, [])
    r = none.collect()[0]
    assert (r.billing_account_id, r.account_number, r.account_created_date) == (None, None, None)
    assert (r.account_currency_code, r.account_type_code, r.account_sub_type_code) == ("?", "?", "?")


def test_latest_account_skips_deleted_and_null_order(spark):
    billing = [
        _acct("new", "x", lastupdate=T0 + S, deleted=1),
        _acct("mid", "x", lastupdate=T0),
        _acct("nul", "x", lastupdate=None),
    ]
    _, _, acc = _accounts(spark, [line("1")], [], billing)
    assert [r.billing_account_id for r in acc.collect()] == ["mid"]


def _final(spark, lines, billing, register, services=()):
    src, enriched, acc = _accounts(spark, lines, list(services), billing, account_register=register)
    return stages.final_lines(acc, enriched, src, CFG)


def _svc(*ids):
    return [dict(id=i, parentserviceinstanceid=None, logically_deleted=0) for i in ids]


def test_conflict_ignores_null_numbers(spark):
    lines = [line("1", serviceinstanceid="s1"), line("2", serviceinstanceid="s2")]
    billing = [_acct("a", "s1", number="A"), _acct("b", "s2", number=None, lastupdate=T0 - S),
               _acct("p", "zz", number=None, lastupdate=T0 + S)]
    register = [dict(account_number="A", src_system_id="1", account_category="RESIDENTIAL")]
    got = sorted((r.order_line_id, r.account_number) for r in _final(spark, lines, billing, register, _svc("s1", "s2")).collect())
    assert got == [("1", "A"), ("2", None)]


def test_repair_takes_earliest_residential(spark):
    lines = [line("1", serviceinstanceid="s1"), line("2", serviceinstanceid="s2"), line("3", serviceinstanceid="s3")]
    billing = [
        _acct("a", "s1", number="A", lastupdate=T0), _acct("b", "s2", number="B", lastupdate=T0),
        _acct("n", "s3", number=None, lastupdate=T0 - dt.timedelta(days=9)),
        _acct("c", "zz", number="C", lastupdate=T0 - dt.timedelta(days=1)),
    ]
    register = [
        dict(account_number="C", src_system_id="9", account_category="Residential"),
        dict(account_number="A", src_system_id="1", account_category="residential "),
        dict(account_number="B", src_system_id="2", account_category="BUSINESS"),
    ]
    rows = _final(spark, lines, billing, register, _svc("s1", "s2", "s3")).collect()
    assert sorted((r.order_line_id, r.account_number, r.billing_account_id) for r in rows) == [
        ("1", "C", "a"), ("2", "C", "b"), ("3", "C", "n"),
    ]


def test_repair_without_residential_leaves_numbers(spark):
    lines = [line("1", serviceinstanceid="s1"), line("2", serviceinstanceid="s2")]
    billing = [_acct("a", "s1", number="A"), _acct("b", "s2", number="B")]
    rows = _final(spark, lines, billing, [], _svc("s1", "s2")).collect()
    assert sorted((r.order_line_id, r.account_number) for r in rows) == [("1", "A"), ("2", "B")]


def test_two_portfolios_give_two_numbers_and_double_rows(spark):
    lines = [line("1", serviceinstanceid="s1"), line("2", serviceinstanceid="s2", portfolioproductid="PPX")]
    pps = [
        dict(id="PP1", portfolioid="P1", subscriptionid=None, catalogueproductid="C0001", logically_deleted=0),
        dict(id="PPX", portfolioid="P2", subscriptionid=None, catalogueproductid="C0001", logically_deleted=0),
    ]
    billing = [
        _acct("a", "s1", number="A", portfolio="P1"), _acct("b", "s2", number="B", portfolio="P2"),
        _acct("c", "zz", number="C", portfolio="P1", lastupdate=T0 - S),
        _acct("d", "zz", number="D", portfolio="P2", lastupdate=T0 - S),
    ]
    register = [dict(account_number=n, src_system_id=n, account_category="RESIDENTIAL") for n in "CD"]
    src, enriched, acc = _accounts(spark, lines, _svc("s1", "s2"), billing, account_register=register,
                                   portfolio_product=pps)
    rows = stages.final_lines(acc, enriched, src, CFG).collect()
    assert sorted((r.order_line_id, r.account_number) for r in rows) == [
        ("1", "C"), ("1", "D"), ("2", "C"), ("2", "D"),
    ]


def test_large_group_of_copies_ranks_every_copy(spark):
    # Made-up extract where one line was delivered 25,003 times (more than two regeneration
    # chunks) next to a single other line of the same order.
    n = 25_003
    src = standard_inputs(spark, [line("1", created=T0 + S), line("2", created=T0)])
    one = src["order_line"].where(F.col("id") == "2")
    copies = one.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_k")
    src["order_line"] = src["order_line"].where(F.col("id") == "1").unionByName(copies)
    base = stages.base_lines(src, *_day(), CFG)
    rows = base.select("order_line_id", "rownum", "rownum2").collect()
    assert len(rows) == n + 1
    twos = sorted((r.rownum, r.rownum2) for r in rows if r.order_line_id == "2")
    assert twos == [(k + 1, k) for k in range(1, n + 1)]
    assert [(r.rownum, r.rownum2) for r in rows if r.order_line_id == "1"] == [(1, n + 1)]
