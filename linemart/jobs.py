"""Runnable jobs: one function per mart table or report, each taking ``(spark, root)``.

``root`` is the folder holding the raw inputs as ``<name>.parquet``. Jobs that write tables put
them in a fresh folder under the session's warehouse directory (``spark.sql.warehouse.dir``),
one folder per call, so concurrent or repeated calls never share state; pass ``out_dir`` to
choose the location. Run parameters default to the mart's standard daily window; every job
accepts them as keywords.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemart.config import DEFAULT_CONFIG
from linemart.functions.columns import parse_bounds
from linemart import streaming
from linemart.plans import accounts, catalog, erasure, estimates, lines, mart, month_reports, propensity, restatement
from linemart.plans import sales_history, sales_mart, sales_summaries, services, stage_reports, stages
from linemart.sources.sinks import overwrite_table, read_stage, table_exists
from linemart.sources.tables import input_load_check, load_inputs, table_path

DAY_LOWER = "07-Sep-2026 00:00:00"
DAY_UPPER = "07-Sep-2026 23:59:59.999999"
ALL_LOWER = "01-Jan-2000 00:00:00"
ALL_UPPER = "31-Dec-2099 23:59:59"
EMPTY_LOWER = "01-Jan-2030 00:00:00"
EMPTY_UPPER = "01-Jan-2030 23:59:59"
WEEKEND_LOWER = "11-Sep-2026 18:00:00"
WEEKEND_UPPER = "14-Sep-2026 05:59:59.999999"
MONTH = (2026, 9)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one call of ``job`` under the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{base}/linemart/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _stage_job(spark, root, stage, lower, upper, cfg, out_dir) -> DataFrame:
    """Build the window's six stage tables and return one of them."""
    src = load_inputs(spark, root)
    lo, hi = parse_bounds(spark, lower, upper, cfg.bound_format)
    tables = mart.build_stages(spark, src, out_dir or fresh_dir(spark, stage), lo, hi, cfg)
    return tables[stage]


# --- the six stages and the daily run ----------------------------------------------------------


def base_lines(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Build the window's stage tables and return base_lines."""
    return _stage_job(spark, root, "base_lines", lower, upper, cfg, out_dir)


def unit_candidates(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Build the window's stage tables and return unit_candidates."""
    return _stage_job(spark, root, "unit_candidates", lower, upper, cfg, out_dir)


def latest_unit(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Build the window's stage tables and return latest_unit."""
    return _stage_job(spark, root, "latest_unit", lower, upper, cfg, out_dir)


def enriched_lines(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Build the window's stage tables and return enriched_lines."""
    return _stage_job(spark, root, "enriched_lines", lower, upper, cfg, out_dir)


def account_lines(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Build the window's stage tables and return account_lines."""
    return _stage_job(spark, root, "account_lines", lower, upper, cfg, out_dir)


def final_lines(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Build the window's stage tables and return final_lines."""
    return _stage_job(spark, root, "final_lines", lower, upper, cfg, out_dir)


def order_mart_daily_run(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Parse the bounds, overwrite all six stage tables, log the status, return final lines."""
    return mart.run_daily(spark, lambda: load_inputs(spark, root), out_dir or fresh_dir(spark, "daily_run"),
                          lower, upper, cfg)


def order_mart_catalog_run(spark, root=None, lower=WEEKEND_LOWER, upper=WEEKEND_UPPER, cfg=DEFAULT_CONFIG,
                           input_db=None, output_db=None):
    """Run the mart on named tables: all six staging tables of the output database change, or none.

    ``input_db`` names the database of the twelve inputs; with ``root``, the files of that folder are
    registered there first. Databases that are not named are new ones.
    """
    new = f"linemart_{uuid.uuid4().hex[:8]}"
    input_db = input_db or f"{new}_inputs"
    if root:
        catalog.register_inputs(spark, root, input_db)
    return catalog.run_on_catalog(spark, input_db, output_db or f"{new}_mart", lower, upper, cfg)


def empty_window_run(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """The daily run for a window with no lines: six empty tables with their schemas."""
    return order_mart_daily_run(spark, root, EMPTY_LOWER, EMPTY_UPPER, cfg, out_dir)


def stage_row_reconciliation(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Run the window and count the rows of each stage table."""
    src = load_inputs(spark, root)
    lo, hi = parse_bounds(spark, lower, upper, cfg.bound_format)
    tables = mart.build_stages(spark, src, out_dir or fresh_dir(spark, "reconciliation"), lo, hi, cfg)
    return stage_reports.stage_row_reconciliation(tables)


# --- month backfills and merges ----------------------------------------------------------------


def month_days():
    """The days of the standard backfill month."""
    return mart.month_days(*MONTH)


def order_mart_backfill_month(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None, days_per_job=31):
    """Run the daily mart for every day of the month into run_date partitions."""
    src = load_inputs(spark, root)
    return mart.backfill(spark, src, mart_dir or fresh_dir(spark, "backfill"), month_days(), cfg,
                         days_per_job=days_per_job)


def final_lines_window_upsert(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """Merge each day's final lines, in day order, into the cumulative mart by line id.

    A mart that ``out_dir`` already holds keeps the lines that no day of the month contains.
    """
    src = load_inputs(spark, root)
    out = out_dir or fresh_dir(spark, "upsert")
    target = f"{out}/cumulative_final_lines"

    def merge(batches, accounts):
        # Every account line yields a final line of its day.
        merged = mart.latest_batch_wins(batches, "order_line_id", mart.RUN_COL, held=accounts)
        if table_exists(spark, target):
            merged = mart.upsert_by_key(read_stage(spark, target), merged, "order_line_id")
        overwrite_table(merged, target)

    mart.build_days(spark, src, f"{out}/_work", month_days(), cfg, write_final=merge)
    return read_stage(spark, target)


def _month_mart(spark, root, cfg, mart_dir=None) -> DataFrame:
    """The month's final lines from ``mart_dir`` (completed days are read, missing days are
    built), or from a fresh mart folder when none is given."""
    return order_mart_backfill_month(spark, root, cfg, mart_dir=mart_dir)


def mart_restatement_changes(spark, root, cfg=DEFAULT_CONFIG):
    """What late lines changed in each day's mart of the month since the night it was first built."""
    return restatement.restatement_changes(
        spark, load_inputs(spark, root), fresh_dir(spark, "restatement"), month_days(), cfg)


def daily_sales_by_product_type(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Distinct mart lines per day and catalogue product type over the backfilled month."""
    return month_reports.daily_sales_by_product_type(_month_mart(spark, root, cfg, mart_dir))


def agent_daily_sales(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Distinct mart lines per day and selling agent over the backfilled month."""
    return month_reports.agent_daily_sales(_month_mart(spark, root, cfg, mart_dir))


def retailer_daily_sales(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Distinct retail mart lines per day and retailer over the backfilled month."""
    return month_reports.retailer_daily_sales(_month_mart(spark, root, cfg, mart_dir))


def technology_mix_by_day(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Distinct mart lines per day and subscription technology over the backfilled month."""
    return month_reports.technology_mix_by_day(_month_mart(spark, root, cfg, mart_dir))


def systemfix_rate_by_day(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Per day of the backfilled month, lines, backdated lines and their share."""
    return month_reports.systemfix_rate_by_day(_month_mart(spark, root, cfg, mart_dir))


def subscription_add_reconciliation(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Per day of the backfilled month, lines and lines that added a subscription."""
    return month_reports.subscription_add_reconciliation(_month_mart(spark, root, cfg, mart_dir))


def action_sale_type_daily(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Distinct mart lines per day and business action-sale type over the backfilled month."""
    return month_reports.action_sale_type_daily(_month_mart(spark, root, cfg, mart_dir))


def bundle_line_counts(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Distinct mart lines per bundle over the backfilled month."""
    return month_reports.bundle_line_counts(_month_mart(spark, root, cfg, mart_dir))


def account_currency_mix(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Distinct mart lines per day and resolved account currency over the backfilled month."""
    return month_reports.account_currency_mix(_month_mart(spark, root, cfg, mart_dir))


# --- reports on window stages ------------------------------------------------------------------


def _window(spark, root, lower, upper, cfg, last):
    """The inputs and the stage tables of one window, written up to the stage ``last``.

    Later stages read the written ones, so each input is scanned once per stage that needs it.
    """
    src = load_inputs(spark, root)
    lo, hi = parse_bounds(spark, lower, upper, cfg.bound_format)
    return src, mart.build_stages(spark, src, fresh_dir(spark, last), lo, hi, cfg, last=last)


def line_priority_rank(spark, root, cfg=DEFAULT_CONFIG):
    """Priority rank of every base line (all dates) within order, product type and description."""
    _, t = _window(spark, root, ALL_LOWER, ALL_UPPER, cfg, "base_lines")
    return stage_reports.line_priority_rank(t["base_lines"])


def line_sequence_rank(spark, root, cfg=DEFAULT_CONFIG):
    """Creation-time number of every base line (all dates) within order and action type."""
    _, t = _window(spark, root, ALL_LOWER, ALL_UPPER, cfg, "base_lines")
    return stage_reports.line_sequence_rank(t["base_lines"])


def line_unit_asof_all(spark, root, cfg=DEFAULT_CONFIG):
    """Latest priceable unit within the tolerance for every base line, all dates."""
    src, t = _window(spark, root, ALL_LOWER, ALL_UPPER, cfg, "base_lines")
    return stages.latest_unit_asof(t["base_lines"], src, cfg)


def product_key_corrections(spark, root, cfg=DEFAULT_CONFIG):
    """Lines (all dates) whose product key the latest-unit override changes, old and new key."""
    src, t = _window(spark, root, ALL_LOWER, ALL_UPPER, cfg, "latest_unit")
    return stage_reports.product_key_corrections(t["base_lines"], t["latest_unit"], src, cfg)


def unit_time_tie_report(spark, root, cfg=DEFAULT_CONFIG):
    """Lines (all dates) whose newest candidate units tie on creation time."""
    _, t = _window(spark, root, ALL_LOWER, ALL_UPPER, cfg, "unit_candidates")
    return stage_reports.unit_time_tie_report(t["unit_candidates"])


def order_account_conflicts(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG):
    """Orders of the window whose lines hold more than one account number."""
    _, t = _window(spark, root, lower, upper, cfg, "account_lines")
    return stage_reports.order_account_conflicts(t["account_lines"])


def order_replacement_numbers(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG):
    """Replacement account numbers chosen for the window's conflicted orders."""
    src, t = _window(spark, root, lower, upper, cfg, "account_lines")
    return stages.replacement_numbers(t["account_lines"], t["enriched_lines"], src, cfg)


def final_line_fanout(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG):
    """Lines present more than once in the window's final lines, with their copy count."""
    _, t = _window(spark, root, lower, upper, cfg, "final_lines")
    return stage_reports.final_line_fanout(t["final_lines"])


def primary_line_per_order_product(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG):
    """The window's final lines ranked first in their order, product type and description."""
    _, t = _window(spark, root, lower, upper, cfg, "final_lines")
    return stage_reports.primary_line_per_order_product(t["final_lines"])


def unresolved_account_lines(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG):
    """Final lines of the window that no billing account could be found for."""
    _, t = _window(spark, root, lower, upper, cfg, "final_lines")
    return stage_reports.unresolved_account_lines(t["final_lines"])


def two_hop_resolution_misses(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG):
    """Window base lines whose two-hop service climb stops short of the tree's root."""
    src = load_inputs(spark, root)
    lo, hi = parse_bounds(spark, lower, upper, cfg.bound_format)
    return services.two_hop_resolution_misses(src, lo, hi, cfg)


# --- line-level extracts and checks ------------------------------------------------------------


def raw_input_load_check(spark, root):
    """Row count, schema conformance and first-column key health of the twelve inputs.

    Fails, naming the tables, when a schema does not conform; the report is logged first.
    """
    report = input_load_check(spark, root)
    wrong = report.where(~F.col("schema_ok")).collect()
    if wrong:
        logging.getLogger(__name__).error("input load check: %s", wrong)
        raise ValueError(f"inputs that do not match their declared schema: {', '.join(r.table_name for r in wrong)}")
    return report


def window_extract(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG):
    """Order lines created within the inclusive window."""
    src = load_inputs(spark, root, ["order_line"])
    lo, hi = parse_bounds(spark, lower, upper, cfg.bound_format)
    return lines.window_extract(src, lo, hi)


def valid_order_lines(spark, root, cfg=DEFAULT_CONFIG):
    """Order lines passing the mart's line rules, whole extract."""
    return lines.valid_order_lines(load_inputs(spark, root, ["order_line"]), cfg)


def classified_lines(spark, root, cfg=DEFAULT_CONFIG):
    """Valid lines with their business class; the ignored class dropped."""
    return lines.classified_lines(load_inputs(spark, root, ["order_line", "action_sale_type"]), cfg)


def corrected_line_times(spark, root):
    """Corrected creation time and backdating flag of every order line."""
    return lines.corrected_line_times(load_inputs(spark, root, ["order_line"]))


def unit_catalogue_ids(spark, root, cfg=DEFAULT_CONFIG):
    """Catalogue id leading each priceable unit's reference."""
    return lines.unit_catalogue_ids(load_inputs(spark, root, ["priceable_unit"]), cfg)


def subscription_add_flag(spark, root, cfg=DEFAULT_CONFIG):
    """Subscription-added flag of every line with a live portfolio product."""
    return lines.subscription_add_flag(load_inputs(spark, root), cfg)


def retailer_enrichment(spark, root):
    """Retailer of each live proof of purchase named by a line."""
    return lines.retailer_enrichment(load_inputs(spark, root, ["order_line", "purchase_proof"]))


def telephony_order_types(spark, root):
    """Order type of each live telephony requirement named by a line."""
    return lines.telephony_order_types(load_inputs(spark, root, ["order_line", "telephony_requirement"]))


def product_type_classes(spark, root, cfg=DEFAULT_CONFIG):
    """Product class of every product, by upper-case type."""
    return lines.product_type_classes(load_inputs(spark, root, ["product_dim"]), cfg)


def excluded_product_filter(spark, root, cfg=DEFAULT_CONFIG):
    """Products whose type is not excluded."""
    return lines.excluded_product_filter(load_inputs(spark, root, ["product_dim"]), cfg)


def order_line_redelivery_dedup(spark, root):
    """One row per order-line id."""
    return lines.redelivery_dedup(load_inputs(spark, root, ["order_line"]))


def order_line_current_state_merge(spark, root, out_dir=None):
    """Merge the extract into the current-state table keyed by line id and return it.

    The latest ``lastupdate`` wins; lines that only the stored table holds stay.
    """
    path = f"{out_dir or fresh_dir(spark, 'current_state')}/order_line_current"
    extract = load_inputs(spark, root, ["order_line"])
    if table_exists(spark, path):
        extract["order_line"] = extract["order_line"].unionByName(read_stage(spark, path))
    overwrite_table(lines.current_state_merge(extract), path)
    return read_stage(spark, path)


def late_arriving_lines(spark, root):
    """Lines that arrived more than a day after creation, with the lag in hours."""
    return lines.late_arriving_lines(load_inputs(spark, root, ["order_line"]))


def redelivered_line_report(spark, root):
    """Line ids delivered more than once, with their copy count."""
    return lines.redelivered_line_report(load_inputs(spark, root, ["order_line"]))


def void_line_report(spark, root, cfg=DEFAULT_CONFIG):
    """Per creation day, lines cancelled at or before creation."""
    return lines.void_line_report(load_inputs(spark, root, ["order_line"]), cfg)


def backdated_line_report(spark, root, cfg=DEFAULT_CONFIG):
    """Per creation day, valid lines and those backdated by the mart."""
    return lines.backdated_line_report(load_inputs(spark, root, ["order_line"]), cfg)


def unmatched_action_sale_types(spark, root, cfg=DEFAULT_CONFIG):
    """Action and sale type pairs of valid lines missing from the classification."""
    return lines.unmatched_action_sale_types(load_inputs(spark, root, ["order_line", "action_sale_type"]), cfg)


def orphan_line_references(spark, root):
    """Lines whose references name no row of the referenced table."""
    return lines.orphan_line_references(load_inputs(spark, root))


def multi_portfolio_orders(spark, root, cfg=DEFAULT_CONFIG):
    """Orders whose valid lines touch live products of several portfolios."""
    return lines.multi_portfolio_orders(load_inputs(spark, root, ["order_line", "portfolio_product"]), cfg)


def unit_reference_anomalies(spark, root, cfg=DEFAULT_CONFIG):
    """Priceable units whose reference cannot give a known catalogue id."""
    return lines.unit_reference_anomalies(load_inputs(spark, root, ["priceable_unit", "product_dim"]), cfg)


def subscription_offset_histogram(spark, root):
    """Lines per whole-second offset between line and live subscription."""
    return lines.subscription_offset_histogram(
        load_inputs(spark, root, ["order_line", "portfolio_product", "subscription"])
    )


def late_window_restatement(spark, root):
    """Per arrival day, earlier creation days that received lines."""
    return lines.late_window_restatement(load_inputs(spark, root, ["order_line"]))


def order_line_reject_reasons(spark, root, lower=DAY_LOWER, upper=DAY_UPPER, cfg=DEFAULT_CONFIG, out_dir=None):
    """Write the window's quarantine of dropped lines with their first failing rule."""
    src = load_inputs(spark, root)
    lo, hi = parse_bounds(spark, lower, upper, cfg.bound_format)
    path = f"{out_dir or fresh_dir(spark, 'quarantine')}/rejected_lines"
    overwrite_table(lines.reject_reasons(src, lo, hi, cfg), path)
    return read_stage(spark, path)


# --- accounts and services ---------------------------------------------------------------------


def service_account_key(spark, root):
    """Per service instance, the two-hop key that finds its billing account."""
    return accounts.service_account_key(load_inputs(spark, root, ["service_instance"]))


def service_billing_account(spark, root, cfg=DEFAULT_CONFIG):
    """Per service instance, the live accounts on its resolved key."""
    return accounts.service_billing_account(load_inputs(spark, root, ["service_instance", "billing_account"]), cfg)


def portfolio_latest_account(spark, root):
    """Per portfolio, the live account with the latest update time."""
    return accounts.latest_account_report(load_inputs(spark, root, ["billing_account"]))


def account_currency_decode(spark, root, cfg=DEFAULT_CONFIG):
    """Display text of each billing account's currency code."""
    return accounts.account_currency_decode(load_inputs(spark, root, ["billing_account"]), cfg)


def residential_accounts(spark, root, cfg=DEFAULT_CONFIG):
    """Live accounts registered under the residential category."""
    return accounts.residential_account_report(load_inputs(spark, root, ["billing_account", "account_register"]), cfg)


def portfolio_repair_account(spark, root, cfg=DEFAULT_CONFIG):
    """Per portfolio, the earliest-updated residential live account."""
    return accounts.repair_account_report(load_inputs(spark, root, ["billing_account", "account_register"]), cfg)


def account_lastupdate_ties(spark, root):
    """Portfolios whose latest live accounts tie on update time."""
    return accounts.account_lastupdate_ties(load_inputs(spark, root, ["billing_account"]))


def account_number_gaps(spark, root):
    """Live accounts with no number or an unregistered number."""
    return accounts.account_number_gaps(load_inputs(spark, root, ["billing_account", "account_register"]))


def service_hierarchy_anomalies(spark, root, cfg=DEFAULT_CONFIG):
    """Service instances with a text-NULL, dangling or deleted parent."""
    return accounts.service_hierarchy_anomalies(load_inputs(spark, root, ["service_instance"]), cfg)


def service_root_full_depth(spark, root, cfg=DEFAULT_CONFIG):
    """Per service instance, the root of its parent chain at any depth."""
    return services.service_root_full_depth(load_inputs(spark, root, ["service_instance"]), cfg)


def service_tree_sizes(spark, root, cfg=DEFAULT_CONFIG):
    """Per service-tree root, its node count and greatest depth."""
    return services.service_tree_sizes(service_root_full_depth(spark, root, cfg))


def linked_portfolio_groups(spark, root):
    """Portfolios grouped by orders that touch several of them, transitively."""
    return services.linked_portfolio_groups(load_inputs(spark, root, ["order_line", "portfolio_product"]))


# --- estimates ---------------------------------------------------------------------------------


def approx_distinct_agents_daily(spark, root, cfg=DEFAULT_CONFIG):
    """Estimated distinct agents per creation day among valid lines."""
    return estimates.approx_distinct_agents_daily(load_inputs(spark, root, ["order_line"]), cfg)


def approx_arrival_lag_quantiles(spark, root):
    """Approximate 50th, 90th and 99th percentile arrival lag per creation day."""
    return estimates.approx_arrival_lag_quantiles(load_inputs(spark, root, ["order_line"]))


def approx_top_agents(spark, root, cfg=DEFAULT_CONFIG):
    """The ten agents with the most distinct valid lines."""
    return estimates.approx_top_agents(load_inputs(spark, root, ["order_line"]), cfg)


def sampled_line_audit(spark, root, cfg=DEFAULT_CONFIG):
    """A one-percent Bernoulli sample of distinct valid lines."""
    return estimates.sampled_line_audit(load_inputs(spark, root, ["order_line"]), cfg)


def cancellation_propensity(spark, root, trained_before=dt.datetime(2026, 9, 21), cfg=DEFAULT_CONFIG):
    """Learn cancellation from the outcomes of lines created before ``trained_before``, score every
    valid line and log how well the scores rank later lines with a known outcome."""
    src = load_inputs(spark, root, ["order_line", "portfolio_product", "product_dim"])
    outcomes = spark.read.parquet(f"{root}/line_outcome.parquet")
    path = f"{fresh_dir(spark, 'propensity')}/scores"
    overwrite_table(propensity.cancellation_propensity(src, outcomes, cfg, trained_before), path)
    scores = read_stage(spark, path)
    quality = propensity.ranking_quality(scores, outcomes, trained_before)
    logging.getLogger(__name__).info("cancellation propensity: held-out ranking quality %s", quality)
    return scores


def sales_mart_orders(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None, out_dir=None):
    """Write the sales mart, one row per day and order of the month, and return it."""
    path = f"{out_dir or fresh_dir(spark, 'sales_mart')}/sales_mart_orders"
    overwrite_table(sales_mart.sales_mart_orders(_month_mart(spark, root, cfg, mart_dir)), path)
    return read_stage(spark, path)


def sales_mart_history(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """Write every state that the month's sales mart went through as lines arrived, and return them."""
    out = out_dir or fresh_dir(spark, "sales_history")
    path = f"{out}/sales_mart_history"
    overwrite_table(sales_history.sales_mart_history(spark, load_inputs(spark, root), f"{out}/_work", month_days(), cfg), path)
    return read_stage(spark, path)


def sales_cube(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Distinct lines, orders, agents and cancelled lines of the month at every level of its dimensions."""
    outcomes = spark.read.parquet(table_path(root, "line_outcome"))
    cancelled = sales_summaries.cancelled_line_ids(load_inputs(spark, root, ["order_line"])["order_line"], outcomes, cfg)
    return sales_summaries.sales_cube(_month_mart(spark, root, cfg, mart_dir), cancelled)


def products_sold_together(spark, root, cfg=DEFAULT_CONFIG, mart_dir=None):
    """Pairs of products that the month's orders hold together, against chance."""
    return sales_summaries.products_sold_together(_month_mart(spark, root, cfg, mart_dir))


def erase_portfolios(spark, root, portfolios=None, out_dir=None, cfg=DEFAULT_CONFIG):
    """Write all inputs without the given portfolios' data to ``out_dir`` and list what was erased.

    ``portfolios`` has the ids in its first column; by default, those whose accounts are all deleted.
    """
    src = {name: spark.read.parquet(table_path(root, name)) for name in erasure.ERASED_TABLES}
    chosen = erasure.closed_portfolios(src["billing_account"]) if portfolios is None else portfolios
    return erasure.erase_portfolios(spark, src, chosen, out_dir or fresh_dir(spark, "erasure"), cfg)


def portfolio_overview(spark, root):
    """Current account, live products, technologies and orders of every portfolio."""
    return sales_mart.portfolio_overview(
        load_inputs(spark, root, ["portfolio_product", "subscription", "billing_account", "order_line"]))


# --- streaming ---------------------------------------------------------------------------------


def stream_valid_lines(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """Stream the extract and keep the lines passing the line rules."""
    return streaming.valid_lines(spark, root, out_dir or fresh_dir(spark, "stream_valid"), cfg)


def stream_redelivery_dedup(spark, root, out_dir=None):
    """Stream the extract, emitting each line id once."""
    return streaming.redelivery_dedup(spark, root, out_dir or fresh_dir(spark, "stream_dedup"))


def stream_daily_line_counts(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """Stream the extract, maintaining distinct valid lines per creation day."""
    return streaming.daily_line_counts(spark, root, out_dir or fresh_dir(spark, "stream_daily"), cfg)


def stream_agent_hourly_counts(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """Stream the extract, maintaining distinct valid lines per agent and creation hour."""
    return streaming.agent_hourly_counts(spark, root, out_dir or fresh_dir(spark, "stream_agents"), cfg)


def stream_unit_asof_match(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """Stream the extract, matching each line to its latest priceable unit."""
    src = load_inputs(spark, root)
    return streaming.unit_asof_match(spark, root, src, out_dir or fresh_dir(spark, "stream_units"), cfg)


def stream_account_conflict_alerts(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """Stream the extract, alerting on orders that resolve to several account numbers."""
    src = load_inputs(spark, root)
    return streaming.account_conflict_alerts(
        spark, root, src, out_dir or fresh_dir(spark, "stream_conflicts"), cfg
    )


def stream_late_line_capture(spark, root, delay_hours=24, out_dir=None):
    """Stream the extract, diverting lines behind the creation-time watermark to a late table."""
    return streaming.late_line_capture(spark, root, out_dir or fresh_dir(spark, "stream_late"), delay_hours)


def stream_sales_lines(spark, root, cfg=DEFAULT_CONFIG, out_dir=None):
    """Stream order lines, bridge rows and units, keeping the month's sales lines current."""
    return streaming.sales_lines(spark, root, load_inputs(spark, root), out_dir or fresh_dir(spark, "stream_sales"), month_days(), cfg)
