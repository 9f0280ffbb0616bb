"""Line and account reports against rows worked out by hand (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import T0, inputs, line
from linemart import jobs

DAY = dict(lower="05-Mar-2020 00:00:00", upper="05-Mar-2020 23:59:59")
SECOND = dt.timedelta(seconds=1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Order O1 touches two portfolios; O2 and O3 hold lines that the classification ignores or lacks."""
    later = T0 + 60 * SECOND
    lines = [
        line("1", serviceinstanceid="deep", retailproofofpurchaseid="r1", fulfilmentitemid="t1"),
        line("2", action="B", created=later, retailproofofpurchaseid="r2"),
        line("3", orderid="O2", action="C"), line("4", orderid="O2", action="Z"), line("5", orderid="O3", action="UK")]
    products = [dict(id=f"PP{k}", portfolioid="P2" if k == 2 else "P1", subscriptionid=f"S{k}", catalogueproductid="C0001",
                     logically_deleted=0) for k in range(1, 6)]
    subscriptions = [("S1", T0 + 3 * SECOND, 0), ("S2", later + 3.000001 * SECOND, 0), ("S3", T0, 1), ("S5", T0, 0)]
    services = [("top", "NULL", 0), ("mid", "top", 0), ("leaf", "mid", 0), ("deep", "leaf", 0), ("gone", "mid", 1)]
    accounts = [("a1", "N1", "P1", None, 0), ("a2", "N2", "P2", None, 0), ("a3", "N3", "P9", "top", 0), ("a4", "N4", "P9", "mid", 1)]
    tables = inputs(
        spark, order_line=lines, portfolio_product=products,
        action_sale_type=[dict(action=a, saletype="F", action_type=t, action_sale_type=f"{a}-F", priority=p)
                          for a, t, p in (("A", "T1", 1), ("B", "T1", 0), ("C", "Ignore", 0))],
        product_dim=[dict(product_sk=1, fo_src_system_catalogue_id="C0001", description="Box", product_type="TV")],
        subscription=[dict(id=i, technologycode="FTTC", created=c, logically_deleted=d) for i, c, d in subscriptions],
        service_instance=[dict(id=i, parentserviceinstanceid=p, logically_deleted=d) for i, p, d in services],
        billing_account=[dict(id=i, accountnumber=n, portfolioid=p, serviceinstanceid=s, created=T0, lastupdate=T0, logically_deleted=d)
                         for i, n, p, s, d in accounts],
        account_register=[dict(account_number=n, src_system_id=n, account_category="Residential") for n in ("N1", "N2")],
        purchase_proof=[dict(id="r1", retailerid="shop", logically_deleted=0), dict(id="r2", retailerid="kiosk", logically_deleted=1)],
        telephony_requirement=[dict(telephonyfulfilmentid="t1", ordertype=t, logically_deleted=0) for t in ("MOVE", "NEW")])
    folder = str(tmp_path_factory.mktemp("extract"))
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job,bounds,expected", [
    (jobs.classified_lines, {}, [("1", "T1", "A-F", 1), ("2", "T1", "B-F", 0)]),
    (jobs.unmatched_action_sale_types, {}, [("UK", "F", 1), ("Z", "F", 1)]),
    # The better priority ranks first, whatever the time; the sequence follows the time.
    (jobs.line_priority_rank, {}, [("1", 1, 2), ("2", 1, 1)]),
    (jobs.line_sequence_rank, {}, [("1", 1, 1), ("2", 1, 2)]),
    # Three seconds still count, a microsecond more does not, nor do exempt actions.
    (jobs.subscription_add_flag, {}, [("1", 1), ("2", 0), ("3", 0), ("4", 0), ("5", 0)]),
    (jobs.subscription_offset_histogram, {}, [(0, 1), (3, 2)]),
    (jobs.retailer_enrichment, {}, [("1", "shop"), ("2", None)]),
    (jobs.telephony_order_types, {}, [("1", "MOVE"), ("1", "NEW"), *((k, None) for k in "2345")]),
    (jobs.multi_portfolio_orders, {}, [("O1", 2)]),
    (jobs.service_account_key, {}, [("deep", "mid"), ("gone", "gone"), ("leaf", "top"), ("mid", "NULL"), ("top", "NULL")]),
    (jobs.service_billing_account, {}, [("deep", None), ("gone", None), ("leaf", "a3"), ("mid", None), ("top", None)]),
    (jobs.order_account_conflicts, DAY, [("O1", 2)]),
    (jobs.order_replacement_numbers, DAY, [("O1", "N1"), ("O1", "N2")]),
    # Line 1 has two telephony rows and, like line 2, two replacement numbers.
    (jobs.final_line_fanout, DAY, [("1", 4), ("2", 2)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report(spark, root, job, bounds, expected):
    assert sorted((tuple(r) for r in job(spark, root, **bounds).collect()), key=str) == sorted(expected, key=str)


def test_primary_lines_and_service_climbs(spark, root):
    primary = jobs.primary_line_per_order_product(spark, root, **DAY).collect()
    assert sorted((r.order_line_id, r.account_number) for r in primary) == [("2", "N1"), ("2", "N2")]
    missed = jobs.two_hop_resolution_misses(spark, root, **DAY).collect()
    assert [r.order_line_id for r in missed] == ["1"]
