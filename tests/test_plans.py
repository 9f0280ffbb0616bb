"""Plan shape of the mart stages: pushdown, pruning and no pair-producing joins or Python."""

from __future__ import annotations

import pytest

from linemart.config import DEFAULT_CONFIG
from linemart.functions.columns import parse_bounds
from linemart.plans import stages
from linemart.sources import load_inputs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def window(spark, data_dir):
    src = load_inputs(spark, str(data_dir / "sf0.01"))
    lo, hi = parse_bounds(spark, "07-Sep-2026 00:00:00", "07-Sep-2026 23:59:59.999999")
    return stages.window_stages(src, lo, hi, DEFAULT_CONFIG)


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("stage", ["base_lines", "unit_candidates", "latest_unit", "enriched_lines",
                                   "account_lines", "final_lines"])
def test_no_pairs_or_python(window, stage):
    plan = _plan(window[stage])
    for op in FORBIDDEN:
        assert op not in plan


def test_window_bounds_reach_the_scan(window):
    plan = _plan(window["base_lines"])
    assert "GreaterThanOrEqual(created,2026-09-07T00:00)" in plan
    assert "LessThanOrEqual(created,2026-09-07T23:59:59.999999)" in plan


def test_rankings_share_one_shuffle_on_order(window):
    import re

    plan = _plan(window["base_lines"])
    by_order = [l for l in plan.splitlines() if re.search(r"hashpartitioning\(orderid#\d+, \d+\)", l)]
    assert len(by_order) == 1
    assert "partial_count" in plan


def test_lines_without_a_class_are_dropped_before_they_are_moved(window):
    import re

    plan = re.sub(r"#\d+", "", window["base_lines"]._jdf.queryExecution().optimizedPlan().toString())
    # The plan's last steps are printed first.
    assert plan.index("portfolioproductid = pp_id") < plan.index("das_action = action")


def test_unit_scan_reads_only_needed_columns(window):
    plan = _plan(window["unit_candidates"])
    assert "ReadSchema: struct<id:string,created:timestamp_ntz,priceableunitreferenceid:string>" in plan
    assert "ReadSchema: struct<portfolioproductid:string,priceableunitid:string>" in plan


def test_history_scans_pruned_by_runtime_bloom_filter(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from linemart.sources import overwrite_table, read_stage

    src = load_inputs(spark, str(data_dir / "sf0.01"))
    lo, hi = parse_bounds(spark, "07-Sep-2026 00:00:00", "07-Sep-2026 23:59:59.999999")
    overwrite_table(stages.base_lines(src, lo, hi, DEFAULT_CONFIG), f"{scratch}/base")
    base = read_stage(spark, f"{scratch}/base").where(F.col("ol_created").between(lo, hi))
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    old = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        plan = _plan(stages.unit_candidates(base, src, DEFAULT_CONFIG))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert "might_contain" in plan and "bloom_filter_agg" in plan


PLAN_JOBS = [
    "window_extract", "valid_order_lines", "classified_lines", "corrected_line_times",
    "unit_catalogue_ids", "subscription_add_flag", "retailer_enrichment", "telephony_order_types",
    "product_type_classes", "excluded_product_filter", "order_line_redelivery_dedup",
    "late_arriving_lines", "redelivered_line_report", "void_line_report", "backdated_line_report",
    "unmatched_action_sale_types", "orphan_line_references", "late_window_restatement",
    "multi_portfolio_orders", "unit_reference_anomalies", "subscription_offset_histogram",
    "service_account_key", "service_billing_account", "portfolio_latest_account",
    "account_currency_decode", "residential_accounts", "portfolio_repair_account",
    "account_lastupdate_ties", "account_number_gaps", "service_hierarchy_anomalies",
    "line_priority_rank", "line_sequence_rank", "line_unit_asof_all", "product_key_corrections",
    "unit_time_tie_report", "order_account_conflicts", "order_replacement_numbers",
    "final_line_fanout", "primary_line_per_order_product", "unresolved_account_lines",
    "approx_distinct_agents_daily", "approx_arrival_lag_quantiles", "approx_top_agents",
    "sampled_line_audit",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_report_plans_have_no_pairs_or_python(spark, data_dir, name):
    from linemart import jobs

    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan


def test_stage_columns_in_declared_order(window):
    from linemart import schemas

    declared = {
        "base_lines": schemas.BASE_LINES_COLUMNS,
        "unit_candidates": schemas.UNIT_CANDIDATES_COLUMNS,
        "latest_unit": schemas.LATEST_UNIT_COLUMNS,
        "enriched_lines": schemas.ENRICHED_LINES_COLUMNS,
        "account_lines": schemas.ACCOUNT_LINES_COLUMNS,
        "final_lines": schemas.FINAL_LINES_COLUMNS,
    }
    for stage, columns in declared.items():
        assert window[stage].columns == columns, stage
