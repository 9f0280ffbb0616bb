"""Running the mart: one window, many days, resumable backfills and merges.

A daily run parses its two text bounds, then builds and overwrites the six stage tables in
order, reading each written stage back for the next one. Writing and reading back cuts the
lineage and stops the three stages that are read twice from being recomputed.

A multi-day build runs many daily windows in one plan: every rank, group and line join also
keys on the run date, so the result equals the union of the daily runs while each stage
shuffles once for all days instead of once per day. Backfills run such builds in day chunks,
replace only the day partitions they produce, and log each finished chunk so a restart skips
completed days and rewrites any partially written one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemart.config import DEFAULT_CONFIG, MartConfig
from linemart.functions.columns import bound_literal, parse_bounds
from linemart.operators.filters import line_rules
from linemart.plans import stages
from linemart.schemas import FINAL_LINES_COLUMNS, STAGE_TABLES
from linemart.sources.sinks import (
    append_rows,
    complete_version,
    current_version,
    new_version,
    overwrite_folder,
    overwrite_partitions,
    overwrite_table,
    read_stage,
    remove_own,
    table_exists,
)

Inputs = Mapping[str, DataFrame]

RUN_COL = "run_date"
RUN_LOG_SCHEMA = (
    "lower_bound string, upper_bound string, status string, message string, "
    "final_rows bigint, finished_at timestamp"
)


def stage_paths(out_dir: str) -> dict[str, str]:
    return {t: f"{out_dir.rstrip('/')}/{t}" for t in STAGE_TABLES}


def build_stages(spark: SparkSession, src: Inputs, out_dir: str | None, lower, upper,
                 cfg: MartConfig, run_col: str | None = None,
                 write_final=None, last: str = "final_lines", store=None,
                 spread_copies: bool = True) -> dict[str, DataFrame]:
    """Build and overwrite the stage tables up to ``last`` for parsed bounds; return them read back.

    They go to folders of ``out_dir``, unless ``store(name, plan)`` writes them elsewhere and returns
    them read back.

    ``write_final(final_plan, accounts_table)``, when given, writes the final stage somewhere
    else (a partitioned mart) and returns what to expose as ``final_lines``.

    ``spread_copies`` is passed to ``stages.base_lines``.
    """
    out: dict[str, DataFrame] = {}

    def to_folder(name: str, df: DataFrame) -> DataFrame:
        overwrite_table(df, stage_paths(out_dir)[name])
        return read_stage(spark, stage_paths(out_dir)[name])

    def write(name: str, df: DataFrame) -> DataFrame:
        out[name] = (store or to_folder)(name, df)
        return out[name]

    # Stage tables read back carry no filter, so Spark would not build runtime Bloom filters
    # from them. Re-stating bounds every row already meets (the window on the raw creation
    # time; corrected times never exceed the upper bound) lets it prune the full-history scans
    # of bridges, units, subscriptions, services and accounts before they are shuffled.
    wanted = STAGE_TABLES[: STAGE_TABLES.index(last) + 1]
    base = write("base_lines", stages.base_lines(src, lower, upper, cfg, run_col, spread_copies))
    base_in = base.where(F.col("ol_created").between(lower, upper))
    if "unit_candidates" in wanted:
        near = stages.inputs_of_lines(base_in, src, unit_bridge=("portfolioproductid", "portfolio_product_id"))
        near = stages.inputs_of_lines(near["unit_bridge"], near, priceable_unit=("id", "priceableunitid"))
        cands = write("unit_candidates", stages.unit_candidates(base_in, near, cfg, run_col))
    if "latest_unit" in wanted:
        latest = write("latest_unit", stages.latest_unit(cands, run_col))
    if "enriched_lines" in wanted:
        near = stages.inputs_of_lines(
            base_in, src, subscription=("id", "subscription_id"), purchase_proof=("id", "retailproofofpurchaseid"),
            telephony_requirement=("telephonyfulfilmentid", "fulfilmentitemid"))
        enriched = write("enriched_lines", stages.enriched_lines(base_in, latest, near, cfg, run_col))
        enriched_in = enriched.where(F.col("olp_created_dt") <= upper)
    if "account_lines" in wanted:
        near = {**src, "service_instance": stages.services_of_lines(enriched_in, src["service_instance"])}
        accounts = write("account_lines", stages.account_lines(enriched_in, near, cfg, run_col))
    if "final_lines" in wanted:
        accounts_in = accounts.where(F.col("olp_created_dt") <= upper)
        final = stages.final_lines(accounts_in, enriched_in, src, cfg, run_col, written=True)
        if write_final is None:
            write("final_lines", final)
        else:
            out["final_lines"] = write_final(final, accounts)
    return out


def _log_run(spark: SparkSession, out_dir: str, lower: str, upper: str, status: str,
             message: str, final_rows: int | None) -> None:
    row = [(lower, upper, status, message, final_rows, dt.datetime.now())]
    append_rows(spark.createDataFrame(row, RUN_LOG_SCHEMA), f"{out_dir.rstrip('/')}/_run_log")


def _replace_stages(spark: SparkSession, src: Inputs, out_dir: str, lower, upper, cfg: MartConfig) -> dict[str, DataFrame]:
    """Build the six stage tables as one new version, which replaces the earlier six in one step."""
    version = new_version(spark, out_dir)
    try:
        tables = build_stages(spark, src, version, lower, upper, cfg)
        complete_version(spark, version)
    except Exception:
        remove_own(spark, version)
        raise
    return tables


def daily_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The six stage tables of the last successful daily run written to ``out_dir``."""
    paths = stage_paths(current_version(spark, out_dir) or out_dir)
    return {name: read_stage(spark, path) for name, path in paths.items()}


def run_daily(spark: SparkSession, src: Inputs | Callable[[], Inputs], out_dir: str, lower: str, upper: str,
              cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build all six stage tables for one window and return the final lines.

    Each table fully replaces its previous content, so a rerun of the same window gives the
    same tables and an empty window leaves six empty tables with their schemas. A run that fails
    leaves all six tables of the run before; read them with ``daily_tables``. ``src`` may be a function that loads the inputs, so
    that a failure to load them is logged too. The outcome
    (success with the final row count, or failure with the error) is appended to
    ``<out_dir>/_run_log``; a failure is re-raised.
    """
    try:
        lo, hi = parse_bounds(spark, lower, upper, cfg.bound_format)
        loaded = src() if callable(src) else src
        final = _replace_stages(spark, loaded, out_dir, lo, hi, cfg)["final_lines"]
        rows = final.count()
    except Exception as exc:
        _log_run(spark, out_dir, lower, upper, "failure", f"{type(exc).__name__}: {exc}", None)
        raise
    _log_run(spark, out_dir, lower, upper, "success", "", rows)
    return final


def run_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The status rows of all daily runs written to ``out_dir``."""
    return read_stage(spark, f"{out_dir.rstrip('/')}/_run_log")


# ---------------------------------------------------------------------------------------------
# Multi-day builds


def day_bounds(day: dt.date) -> tuple[str, str]:
    """Text bounds covering one calendar day, in the run bound pattern."""
    text = day.strftime("%d-%b-%Y")
    return f"{text} 00:00:00", f"{text} 23:59:59.999999"


def month_days(year: int, month: int) -> list[dt.date]:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return [first + dt.timedelta(days=i) for i in range((nxt - first).days)]


def build_days(spark: SparkSession, src: Inputs, work_dir: str, days: Sequence[dt.date],
               cfg: MartConfig = DEFAULT_CONFIG, write_final=None) -> DataFrame:
    """Final lines of many daily windows at once, each row tagged with its ``run_date``.

    Equal to the union of ``run_daily`` over ``days``: a line belongs to the day of its
    creation time, and every rank, conflict and repair is keyed by that day. Stage tables for
    the batch are written under ``work_dir``; ``write_final`` is passed to ``build_stages``.
    """
    days = sorted(set(days))
    lo_text = day_bounds(days[0])[0]
    hi_text = day_bounds(days[-1])[1]
    lo, hi = bound_literal(lo_text, cfg.bound_format), bound_literal(hi_text, cfg.bound_format)
    wanted = [F.lit(d) for d in days]
    if len(days) != (days[-1] - days[0]).days + 1:
        src = dict(src)
        src["order_line"] = src["order_line"].where(F.col("created").cast("date").isin(wanted))
    lines = src["order_line"].where(F.col("created").between(lo, hi))
    sold = stages.lines_of_classes(lines.where(line_rules(cfg)), src, cfg)
    src = stages.inputs_of_lines(sold, src, portfolio_product=("id", "portfolioproductid"))
    tables = build_stages(spark, src, work_dir, lo, hi, cfg, run_col=RUN_COL, write_final=write_final,
                          spread_copies=stages.many_copies(lines))
    return tables["final_lines"]


def completed_days(spark: SparkSession, mart_dir: str) -> set[dt.date]:
    """Days recorded as finished in the mart's completion log."""
    log = f"{mart_dir.rstrip('/')}/_completed_days"
    if not table_exists(spark, log):
        return set()
    latest = read_stage(spark, log).groupBy(RUN_COL).agg(F.max_by("complete", "logged_at").alias("complete"))
    return {r[RUN_COL] for r in latest.where("complete").collect()}


def _log_days(spark: SparkSession, mart_dir: str, days: Sequence[dt.date], complete: bool) -> None:
    rows = [(d, complete, dt.datetime.now()) for d in days]
    append_rows(spark.createDataFrame(rows, f"{RUN_COL} date, complete boolean, logged_at timestamp"),
                f"{mart_dir}/_completed_days")


def write_days(spark: SparkSession, final: DataFrame, mart_dir: str,
               days: Sequence[dt.date], produced: DataFrame | None = None) -> None:
    """Replace the ``run_date`` partitions of ``days`` in ``<mart_dir>/final_lines``.

    Days with rows are replaced in one dynamic-overwrite job. A day that produced no rows is
    written as an empty partition, so it too replaces whatever an earlier attempt left.
    ``produced`` is a cheaper table holding the same run dates as ``final`` (default ``final``).
    """
    target = f"{mart_dir.rstrip('/')}/final_lines"
    overwrite_partitions(final, target, [RUN_COL])
    source = final if produced is None else produced
    present = {r[RUN_COL] for r in source.select(RUN_COL).distinct().collect()}
    for day in sorted(set(days) - present):
        empty = final.where(F.lit(False)).drop(RUN_COL)
        overwrite_folder(empty, f"{target}/{RUN_COL}={day.isoformat()}")


def backfill(spark: SparkSession, src: Inputs, mart_dir: str, days: Sequence[dt.date],
             cfg: MartConfig = DEFAULT_CONFIG, days_per_job: int = 31,
             max_jobs: int | None = None) -> DataFrame:
    """Run the daily mart for ``days`` into day partitions, resumably.

    Days already in the completion log are skipped. The rest run in chunks of
    ``days_per_job``; each chunk replaces its day partitions and only then logs its days as
    complete, so a stop at any point loses nothing and a restart rewrites any partially
    written day. ``max_jobs`` bounds how many chunks this call runs (a planned stop).
    Returns the final lines of ``days`` read from the mart.
    """
    mart_dir = mart_dir.rstrip("/")
    done = completed_days(spark, mart_dir)
    todo = sorted(set(days) - done)
    chunks = [todo[i:i + days_per_job] for i in range(0, len(todo), days_per_job)]
    if max_jobs is not None:
        chunks = chunks[:max_jobs]
    for chunk in chunks:
        work = f"{mart_dir}/_work/{chunk[0].isoformat()}_{chunk[-1].isoformat()}"
        # The final stage goes straight into the chunk's day partitions; its run dates are
        # those of the written account stage, since every account row yields a final row.
        build_days(spark, src, work, chunk, cfg,
                   write_final=lambda final, accounts, c=chunk: write_days(spark, final, mart_dir, c, accounts))
        _log_days(spark, mart_dir, chunk, complete=True)
    return read_mart(spark, mart_dir, days)


def read_mart(spark: SparkSession, mart_dir: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The mart's final lines with ``run_date``, optionally only for ``days``."""
    df = spark.read.parquet(f"{mart_dir.rstrip('/')}/final_lines")
    df = df.select(*FINAL_LINES_COLUMNS, RUN_COL)
    if days is not None:
        df = df.where(F.col(RUN_COL).isin([F.lit(d) for d in sorted(set(days))]))
    return df


def restated_days(order_line: DataFrame, since: dt.datetime, days: Sequence[dt.date]) -> list[dt.date]:
    """Creation days among ``days`` that received at least one row updated at or after ``since``.

    The result is at most ``len(days)`` dates, so it is collected to plan the rerun.
    """
    since_lit = F.lit(since.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    wanted = [F.lit(d) for d in sorted(set(days))]
    rows = (
        order_line.where(F.col("lastupdate") >= since_lit)
        .select(F.col("created").cast("date").alias(RUN_COL))
        .where(F.col(RUN_COL).isin(wanted))
        .distinct()
        .collect()
    )
    return sorted(r[RUN_COL] for r in rows)


def restate(spark: SparkSession, src: Inputs, mart_dir: str, days: Sequence[dt.date],
            cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rerun exactly ``days`` and replace their partitions, leaving all other days untouched.

    The days count as open until they are replaced, so a backfill redoes them after a stop.
    """
    mart_dir = mart_dir.rstrip("/")
    days = sorted(set(days))
    if days:
        stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
        _log_days(spark, mart_dir, days, complete=False)
        build_days(spark, src, f"{mart_dir}/_work/restate_{stamp}", days, cfg,
                   write_final=lambda final, accounts: write_days(spark, final, mart_dir, days, accounts))
        _log_days(spark, mart_dir, days, complete=True)
    return read_mart(spark, mart_dir)


# ---------------------------------------------------------------------------------------------
# Merges by key


def upsert_by_key(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Delete the current rows of every key the batch holds, then insert the batch.

    Merging the same batch twice gives the same table. A null key is a key like any other.
    """
    keys = batch.select(F.col(key).alias("_batch_key")).distinct()
    return current.join(keys, F.col(key).eqNullSafe(F.col("_batch_key")), "left_anti").unionByName(batch)


def latest_batch_wins(batches: DataFrame, key: str, batch_col: str, held: DataFrame | None = None) -> DataFrame:
    """The table left by merging batches in ``batch_col`` order with ``upsert_by_key``.

    Each key keeps the rows of the last batch that held it, computed in one pass instead of one
    rewrite per batch. The last batch per key is a partial-then-final max, joined back on the
    key, so a key with very many rows is never gathered into one window partition.

    Only rows of keys that several batches hold can be replaced. If there are no such keys, which is looked up at
    once, no rows are moved. ``held`` is a cheaper table with the same keys and batches (default ``batches``).
    """
    held = batches if held is None else held
    last = held.groupBy(F.col(key).alias("_last_key")).agg(F.min(batch_col).alias("_first"), F.max(batch_col).alias("_last"))
    replaced = last.where(F.col("_first") < F.col("_last"))
    batches = batches.where(F.col(batch_col).isNotNull())
    if not replaced.head(1):
        return batches
    return batches.join(
        replaced, F.col(key).eqNullSafe(F.col("_last_key")) & (F.col(batch_col) < F.col("_last")), "left_anti")


def current_state(extract: DataFrame, key: str, version: str) -> DataFrame:
    """Apply an extract to a keyed current-state table: per key the row with the greatest
    ``version`` wins (an equal version does not replace). Re-applying a batch changes nothing.

    Uses a partial-then-final max over a struct, so a key with very many copies is reduced on
    the map side before its single group is formed.
    """
    cols = [c for c in extract.columns if c not in (key, version)]
    packed = F.struct(F.col(version), *[F.col(c) for c in cols])
    return (
        extract.groupBy(key)
        .agg(F.max(packed).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in [version, *cols]])
        .select(*extract.columns)
    )
