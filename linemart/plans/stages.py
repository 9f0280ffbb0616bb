"""The six stages of the order-line mart, as DataFrame plans.

Each stage takes the inputs (a name-to-DataFrame mapping) and earlier stage tables, and returns
its table with columns in the mart's fixed order. ``run_col`` names an optional batch column
(the run date of a multi-day build) that every rank, group and line-level join also keys on, so
building many daily windows in one plan gives exactly the union of the daily runs. Order lines that
already have the column keep its values, so a plan can hold several builds of one day.

Scale notes: the time window is pushed into the order-line scan; the two line rankings share a
single shuffle on the order id; dimension tables are left to adaptive execution, which
broadcasts them only when their measured size is under the broadcast threshold; lookups built
from configuration are broadcast explicitly because their size is the configuration's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemart.config import MartConfig
from linemart.functions.columns import (
    catalogue_id,
    corrected_time,
    seconds,
    systemfix_flag,
    upper_not_in,
    within_tolerance,
)
from linemart.operators.aggregates import conflicting_groups
from linemart.operators.filters import exclude_keep_null, line_rules, live_rows
from linemart.operators.joins import (
    asof_join,
    attach,
    casefold_class_join,
    code_text,
    lookup_frame,
    probably_in,
    rare_left_join,
    resolve_account_key,
    spread_left_join,
)
from linemart.operators.windows import latest_by_max
from linemart.plans.accounts import portfolio_latest_account, portfolio_repair_account
from linemart.schemas import (
    ACCOUNT_LINES_COLUMNS,
    ENRICHED_LINES_COLUMNS,
    FINAL_LINES_COLUMNS,
    LATEST_UNIT_COLUMNS,
)

Inputs = Mapping[str, DataFrame]

# Largest number of copies of one row regenerated by a single output row of the explode.
COPY_CHUNK = 10_000


def _runs(run_col: str | None) -> list[str]:
    return [run_col] if run_col else []


def sellable_products(product_dim: DataFrame, cfg: MartConfig) -> DataFrame:
    """Products whose type is not excluded; a NULL type is dropped (NOT IN is unknown)."""
    return product_dim.where(upper_not_in(F.col("product_type"), cfg.excluded_product_types))


def lines_of_classes(lines: DataFrame, src: Inputs, cfg: MartConfig) -> DataFrame:
    """Lines joined to their business class; those without one and the ignored class are dropped, a NULL class kept."""
    das = src["action_sale_type"].select(
        F.col("action").alias("das_action"), F.col("saletype").alias("das_saletype"),
        "action_type", "action_sale_type", "priority",
    )
    joined = lines.join(das, (F.col("das_action") == F.col("action")) & (F.col("das_saletype") == F.col("saletype")), "inner")
    return exclude_keep_null(joined, "action_type", cfg.ignored_action_type)


def classified_lines(lines: DataFrame, src: Inputs, cfg: MartConfig) -> DataFrame:
    """Valid lines joined to their live portfolio product, business class and sellable product.

    Unmatched lines vanish at each inner join; the ignored class is dropped, a NULL class kept. The few classes
    come first, so lines that they drop needn't be moved to their product.
    Returns the line columns prefixed ``bol_``-free as read, plus the joined attributes.
    """
    pp = live_rows(src["portfolio_product"]).select(
        F.col("id").alias("pp_id"), "portfolioid", "subscriptionid", "catalogueproductid"
    )
    pd = sellable_products(src["product_dim"], cfg).select(
        "product_sk", "fo_src_system_catalogue_id", "description", "product_type"
    )
    return (
        lines_of_classes(lines, src, cfg)
        .join(pp, F.col("portfolioproductid") == F.col("pp_id"), "inner")
        .join(pd, F.col("catalogueproductid") == F.col("fo_src_system_catalogue_id"), "inner")
    )


def base_lines(src: Inputs, lower: Column, upper: Column, cfg: MartConfig,
               run_col: str | None = None, spread_copies: bool = True) -> DataFrame:
    """Stage 1: the window's valid, classified lines with corrected time and two rankings.

    ``spread_copies=False`` saves a shuffle where no line has more than ``COPY_CHUNK`` copies; the rows are the same.
    """
    ol = src["order_line"].where(F.col("created").between(lower, upper))
    if run_col and run_col not in ol.columns:
        ol = ol.withColumn(run_col, F.col("created").cast("date"))
    lines = ol.where(line_rules(cfg))
    rows = classified_lines(lines, src, cfg)
    runs = _runs(run_col)
    # Identical rows (re-delivered copies of a line) are collapsed to one row with a copy count
    # before any shuffle: the count is combined map-side, so even a group of copies holding a
    # large share of the batch reaches the rankings as a single row.
    kept = [*runs, "orderid", "id", "portfolioid", "createdby", "created", "effectivedate",
            "salespeed", "interestsourceid", "subscriptionid", "description", "product_sk",
            "product_type", "action_type", "action_sale_type", "priority", "serviceinstanceid",
            "retailproofofpurchaseid", "fulfilmentitemid", "action", "bundleid", "pp_id"]
    distinct = rows.groupBy(*kept).agg(F.count(F.lit(1)).alias("_copies"))
    # Both rankings partition by the order id (plus their own keys), so one hash shuffle on the
    # order id satisfies both windows.
    distinct = distinct.repartition(F.col("orderid"))
    w1 = Window.partitionBy(*runs, "orderid", "product_type", "description").orderBy(
        F.col("priority").asc_nulls_first(), F.col("id").asc(), F.col("product_sk").asc()
    )
    w2 = Window.partitionBy(*runs, "orderid", "action_type").orderBy(
        F.col("created").asc(), F.col("id").asc(), F.col("product_sk").asc()
    )

    def copies_before(w: Window) -> Column:
        earlier = w.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_copies").over(earlier), F.lit(0))

    ranked = distinct.withColumn("_before1", copies_before(w1)).withColumn("_before2", copies_before(w2))
    # Copies are regenerated in chunks of at most COPY_CHUNK, spread over tasks by chunk, so no
    # task or row holds more than one chunk of a large group. Copy k of a row takes rank
    # before + k in both rankings, so the two rankings pair their copies the same way.
    last_chunk = ((F.col("_copies") - 1) / F.lit(COPY_CHUNK)).cast("long")
    chunks = ranked.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    if spread_copies:
        chunks = chunks.repartition(F.col("orderid"), F.col("id"), F.col("_chunk"))
    first = F.col("_chunk") * F.lit(COPY_CHUNK) + F.lit(1)
    last = F.least(F.col("_copies"), (F.col("_chunk") + F.lit(1)) * F.lit(COPY_CHUNK))
    rows = chunks.withColumn("_copy", F.explode(F.sequence(first, last)))
    rows = rows.withColumn("rownum", (F.col("_before1") + F.col("_copy")).cast("int")).withColumn(
        "rownum2", (F.col("_before2") + F.col("_copy")).cast("int")
    )
    return rows.select(
        F.col("orderid").alias("order_id"),
        F.col("id").alias("order_line_id"),
        F.col("portfolioid").alias("portfolio_id"),
        F.col("createdby").alias("agent_id"),
        corrected_time(F.col("created"), F.col("effectivedate")).alias("olp_created_dt"),
        systemfix_flag(F.col("created"), F.col("effectivedate")).alias("systemfix_flag"),
        "salespeed",
        F.col("interestsourceid").alias("interest_source"),
        F.col("subscriptionid").alias("subscription_id"),
        F.col("description").alias("prod_desc"),
        "product_sk",
        F.col("product_type").alias("cat_prod_type_desc"),
        F.col("action_type").alias("bol_action_type"),
        F.col("action_sale_type").alias("bol_action_sale_type"),
        F.col("priority").alias("saletyperanking"),
        "rownum",
        "rownum2",
        F.col("serviceinstanceid").alias("service_instance_id"),
        "retailproofofpurchaseid",
        "fulfilmentitemid",
        F.col("action").alias("ol_action"),
        F.col("created").alias("ol_created"),
        F.col("bundleid").alias("ol_bundle_id"),
        F.col("pp_id").alias("portfolio_product_id"),
        *runs,
    )


def many_copies(order_line: DataFrame) -> bool:
    """Whether a line may have more than ``COPY_CHUNK`` copies; never False when one has.

    Lines are counted in a fixed number of groups, so each task sends on a bounded number of counts.
    """
    group = F.pmod(F.xxhash64("id"), F.lit(1 << 16))
    return bool(order_line.groupBy(group).count().where(F.col("count") > COPY_CHUNK).head(1))


def inputs_of_lines(lines: DataFrame, src: Inputs, **keys: tuple[str, str]) -> dict[str, DataFrame]:
    """The inputs, with those named in ``keys`` cut to the rows that ``lines`` can look up.

    ``keys`` gives an input's column and the column of ``lines`` that names its rows. What the lines find
    doesn't change, but the rest of a long history needn't be moved. ``lines`` should be cheap to read.
    """
    return {**src, **{name: probably_in(src[name], key, lines.select(column)) for name, (key, column) in keys.items()}}


def services_of_lines(lines: DataFrame, services: DataFrame) -> DataFrame:
    """The services of ``lines`` and their parents, and a few others."""
    own = lines.select("service_instance_id")
    parents = probably_in(services, "id", own).select("parentserviceinstanceid")
    return probably_in(services, "id", own.union(parents))


def unit_candidates(base: DataFrame, src: Inputs, cfg: MartConfig,
                    run_col: str | None = None) -> DataFrame:
    """Stage 2: every priceable unit of each base line created up to the tolerance after the
    line's corrected time (no lower bound). Units and bridge rows carry no deletion test."""
    runs = _runs(run_col)
    lines = base.select("order_line_id", "portfolio_product_id", "olp_created_dt", *runs)
    bridge = src["unit_bridge"].select(
        F.col("portfolioproductid").alias("_b_pp"), F.col("priceableunitid").alias("_b_unit")
    )
    units = src["priceable_unit"].select(
        F.col("id").alias("unit_id"), F.col("created").alias("unit_created"), "priceableunitreferenceid"
    )
    joined = lines.join(bridge, F.col("portfolio_product_id") == F.col("_b_pp"), "inner").join(
        units,
        (F.col("unit_id") == F.col("_b_unit"))
        & (F.col("unit_created") <= F.col("olp_created_dt") + seconds(cfg.unit_tolerance_seconds)),
        "inner",
    )
    return joined.select(
        "order_line_id",
        F.col("unit_id").alias("id"),
        F.col("unit_created").alias("created"),
        catalogue_id(F.col("priceableunitreferenceid"), cfg.catalogue_prefix_length, cfg.unknown_value)
        .alias("cat_prod_id"),
        *runs,
    )


def latest_unit(candidates: DataFrame, run_col: str | None = None) -> DataFrame:
    """Stage 3: per line, the catalogue id of the newest candidate; ties go to the greatest id."""
    runs = _runs(run_col)
    best = latest_by_max(candidates, [*runs, "order_line_id"], ["created", "id"], ["cat_prod_id"])
    return best.select(*LATEST_UNIT_COLUMNS, *runs)


def latest_unit_asof(base: DataFrame, src: Inputs, cfg: MartConfig) -> DataFrame:
    """The rows of ``latest_unit`` without its candidates: lines and units are merged in time order.

    This suits long spans of lines, whose products have many units each. One window's few lines are
    better served by ``unit_candidates``, which reads only the units of their products.
    """
    lines = base.select(
        "order_line_id", "portfolio_product_id",
        (F.col("olp_created_dt") + seconds(cfg.unit_tolerance_seconds)).alias("until")).distinct()
    units = src["priceable_unit"].select("id", "created", "priceableunitreferenceid").join(
        src["unit_bridge"], F.col("id") == F.col("priceableunitid")
    ).select(
        F.col("portfolioproductid").alias("unit_product"), "created", "id",
        catalogue_id(F.col("priceableunitreferenceid"), cfg.catalogue_prefix_length, cfg.unknown_value)
        .alias("cat_prod_id"))
    matches = asof_join(lines, units, "portfolio_product_id", "unit_product", "until", "created",
                        ["id", "cat_prod_id"], "order_line_id", counted=base)
    # Versions of a line can differ in product or time.
    return latest_by_max(matches, ["order_line_id"], ["created", "id"], ["cat_prod_id"]).select(*LATEST_UNIT_COLUMNS)


def enriched_lines(base: DataFrame, latest: DataFrame, src: Inputs, cfg: MartConfig,
                   run_col: str | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stage 4: subscription, retailer and telephony attributes, the subscription-added flag and
    the product key taken from the latest unit for the override classes.

    All joins are left joins with the right side filtered first, so a deleted or missing match
    gives NULLs and keeps the line; repeated right keys multiply lines. ``carry`` names extra
    columns of ``base`` to pass through after the stage columns.
    """
    runs = _runs(run_col)
    spark = base.sparkSession
    subs = live_rows(src["subscription"]).select(
        F.col("id").alias("_s_id"), "technologycode", F.col("created").alias("_s_created")
    )
    lu = latest.select(
        F.col("order_line_id").alias("_lu_line"), F.col("cat_prod_id").alias("_lu_cat"),
        *[F.col(r).alias("_lu_run") for r in runs],
    )
    unit_pd = sellable_products(src["product_dim"], cfg).select(
        F.col("fo_src_system_catalogue_id").alias("_upd_cat"), F.col("product_sk").alias("_upd_sk")
    )
    proofs = live_rows(src["purchase_proof"]).select(F.col("id").alias("_rp_id"), "retailerid")
    tel = live_rows(src["telephony_requirement"]).select("telephonyfulfilmentid", "ordertype")
    classes = lookup_frame(spark, cfg.product_type_classes, ("column_name", "column_value"))

    lu_cond = F.col("order_line_id") == F.col("_lu_line")
    if run_col:
        lu_cond = lu_cond & (F.col(run_col) == F.col("_lu_run"))
    # Only the keys travel from lookup to lookup; the lines join what was found in one step.
    keys = [*runs, "order_line_id", "subscription_id", "retailproofofpurchaseid", "fulfilmentitemid"]
    found = (
        base.select(*keys).distinct()
        .join(subs, F.col("subscription_id") == F.col("_s_id"), "left")
        .join(lu, lu_cond, "left")
        .join(unit_pd, F.col("_lu_cat") == F.col("_upd_cat"), "left")
    )
    # Most lines have no proof of purchase and no telephony requirement.
    found = spread_left_join(found, proofs, "retailproofofpurchaseid", "_rp_id", "order_line_id", frequent=0)
    found = spread_left_join(found, tel, "fulfilmentitemid", "telephonyfulfilmentid", "order_line_id", frequent=0)
    found = found.select(*keys, "technologycode", "_s_created", "_upd_sk", "retailerid", "ordertype")
    df = casefold_class_join(attach(base, found, keys), classes, "cat_prod_type_desc", "column_value", "_class")
    product_sk = F.when(
        F.col("_class").isin(list(cfg.override_classes)), F.coalesce("_upd_sk", "product_sk")
    ).otherwise(F.col("product_sk"))
    add_flag = (
        F.when(F.col("ol_action").isin(list(cfg.subscription_exempt_actions)), F.lit(0))
        .when(within_tolerance(F.col("_s_created"), F.col("ol_created"), cfg.subscription_tolerance_seconds), F.lit(1))
        .otherwise(F.lit(0))
    )
    named = {
        "rpop_retailer_id": F.col("retailerid"),
        "technology_code": F.col("technologycode"),
        "product_sk": product_sk,
        "telephony_order_type": F.col("ordertype"),
        "bol_add_sub_flag": add_flag,
        "bundle_id": F.col("ol_bundle_id"),
    }
    return df.select(
        *[named.get(c, F.col(c)).alias(c) for c in ENRICHED_LINES_COLUMNS], *runs, *carry
    )


def account_lines(enriched: DataFrame, src: Inputs, cfg: MartConfig,
                  run_col: str | None = None) -> DataFrame:
    """Stage 5: six account attributes from the service's account, else the portfolio's latest.

    The service climb stops after two hops. Each attribute falls back on its own, so one row
    may mix two accounts; currency falls back on the decoded text.
    """
    runs = _runs(run_col)
    ba = live_rows(src["billing_account"])
    bas = ba.where(F.col("serviceinstanceid") != F.lit(cfg.null_key_text)).select(
        *[F.col(c).alias(f"_bas_{c}") for c in
          ("id", "accountnumber", "created", "customertypecode", "customersubtypecode",
           "serviceinstanceid", "currencycode")]
    )
    # Rank only the accounts of portfolios this batch touches: portfolio is the ranking's
    # partition key, so the semi-join cannot change any chosen account, and the shuffle and sort
    # cover the batch's portfolios instead of the whole account history.
    batch_portfolios = enriched.select(F.col("portfolio_id").alias("portfolioid")).distinct()
    accounts_in_batch = src["billing_account"].join(batch_portfolios, "portfolioid", "left_semi")
    bap = portfolio_latest_account(accounts_in_batch).select(
        *[F.col(c).alias(f"_bap_{c}") for c in
          ("id", "accountnumber", "created", "customertypecode", "customersubtypecode",
           "portfolioid", "currencycode")]
    )
    # Accounts are looked up once per service and portfolio; the lines join what was found in one step.
    keys = ["service_instance_id", "portfolio_id"]
    found = resolve_account_key(enriched.select(*keys).distinct(), src["service_instance"], "service_instance_id", "_account_key")
    found = found.join(bas, F.col("_bas_serviceinstanceid") == F.col("_account_key"), "left")
    # A very large customer's services all belong to one portfolio.
    found = spread_left_join(found, bap, "portfolio_id", "_bap_portfolioid", "service_instance_id", counted=enriched)
    unknown = F.lit(cfg.unknown_value)
    named = {
        "billing_account_id": F.coalesce("_bas_id", "_bap_id"),
        "account_number": F.coalesce("_bas_accountnumber", "_bap_accountnumber"),
        "account_created_date": F.coalesce(
            F.col("_bas_created").cast("date"), F.col("_bap_created").cast("date")
        ),
        "account_currency_code": F.coalesce(
            code_text(F.col("_bas_currencycode"), cfg.currency_codes),
            code_text(F.col("_bap_currencycode"), cfg.currency_codes),
            unknown,
        ),
        "account_type_code": F.coalesce("_bas_customertypecode", "_bap_customertypecode", unknown),
        "account_sub_type_code": F.coalesce("_bas_customersubtypecode", "_bap_customersubtypecode", unknown),
    }
    found = found.select(*keys, *[value.alias(name) for name, value in named.items()])
    return attach(enriched, found, keys).select(*ACCOUNT_LINES_COLUMNS, *runs)


def conflicted_orders(accounts: DataFrame, run_col: str | None = None) -> DataFrame:
    """Orders whose lines hold more than one distinct non-NULL account number."""
    return conflicting_groups(accounts, [*_runs(run_col), "order_id"], "account_number", "numbers")


def replacement_numbers(accounts: DataFrame, enriched: DataFrame, src: Inputs, cfg: MartConfig,
                        run_col: str | None = None) -> DataFrame:
    """Distinct (order, replacement number) pairs: for conflicted orders, the repair account
    number of each portfolio on the order's enriched lines."""
    runs = _runs(run_col)
    conflicted = conflicted_orders(accounts, run_col).select(*runs, "order_id")
    lines = enriched.select(*runs, "order_id", "portfolio_id").join(conflicted, [*runs, "order_id"], "left_semi")
    # Only portfolios of conflicted orders need a repair account (portfolio is the ranking key).
    wanted = lines.select(F.col("portfolio_id").alias("portfolioid")).distinct()
    candidates = src["billing_account"].join(wanted, "portfolioid", "left_semi")
    repair = portfolio_repair_account(candidates, src["account_register"], cfg).select(
        F.col("portfolioid").alias("_rep_portfolio"), F.col("accountnumber").alias("account_number")
    )
    return (
        lines
        .join(repair, F.col("portfolio_id") == F.col("_rep_portfolio"), "inner")
        .select(*runs, "order_id", "account_number")
        .distinct()
    )


def final_lines(accounts: DataFrame, enriched: DataFrame, src: Inputs, cfg: MartConfig,
                run_col: str | None = None, written: bool = False) -> DataFrame:
    """Stage 6: conflicted orders take their portfolios' repair numbers; other columns unchanged.

    Every line joins each replacement pair of its order, so an order with two pairs doubles. If ``accounts`` is
    a ``written`` table, it is read twice, and only lines whose order may have a pair are moved.
    """
    runs = _runs(run_col)
    pairs = replacement_numbers(accounts, enriched, src, cfg, run_col).select(
        *[F.col(r).alias(f"_p_{r}") for r in runs],
        F.col("order_id").alias("_p_order"),
        F.col("account_number").alias("_p_number"),
    )
    cond = F.col("order_id") == F.col("_p_order")
    for r in runs:
        cond = cond & (F.col(r) == F.col(f"_p_{r}"))
    df = rare_left_join(accounts, pairs, cond, "order_id", "_p_order") if written else accounts.join(pairs, cond, "left")
    named = {"account_number": F.coalesce("_p_number", "account_number")}
    return df.select(*[named.get(c, F.col(c)).alias(c) for c in FINAL_LINES_COLUMNS], *runs)


def window_stages(src: Inputs, lower: Column, upper: Column, cfg: MartConfig,
                  run_col: str | None = None) -> dict[str, DataFrame]:
    """All six stages for one window as lazy plans, without writing them."""
    base = base_lines(src, lower, upper, cfg, run_col)
    cands = unit_candidates(base, src, cfg, run_col)
    latest = latest_unit(cands, run_col)
    enriched = enriched_lines(base, latest, src, cfg, run_col)
    accounts = account_lines(enriched, src, cfg, run_col)
    final = final_lines(accounts, enriched, src, cfg, run_col)
    return {
        "base_lines": base, "unit_candidates": cands, "latest_unit": latest,
        "enriched_lines": enriched, "account_lines": accounts, "final_lines": final,
    }
