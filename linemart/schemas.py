"""Declared schemas of the twelve raw inputs and of the mart's stage tables.

Inputs are checked against these schemas when loaded; stage tables take their column order
from the lists below, which every stage selects in exactly this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "order_line": _struct(
        ("id", S), ("orderid", S), ("portfolioproductid", S), ("createdby", S),
        ("created", TS), ("effectivedate", TS), ("salespeed", S), ("interestsourceid", S),
        ("serviceinstanceid", S), ("retailproofofpurchaseid", S), ("fulfilmentitemid", S),
        ("action", S), ("bundleid", S), ("orderlinetype", S), ("status", S),
        ("statuschangeddate", TS), ("saletype", S), ("logically_deleted", I), ("lastupdate", TS),
    ),
    "portfolio_product": _struct(
        ("id", S), ("portfolioid", S), ("subscriptionid", S), ("catalogueproductid", S),
        ("logically_deleted", I),
    ),
    "subscription": _struct(
        ("id", S), ("technologycode", S), ("created", TS), ("logically_deleted", I),
    ),
    "priceable_unit": _struct(("id", S), ("created", TS), ("priceableunitreferenceid", S)),
    "unit_bridge": _struct(("portfolioproductid", S), ("priceableunitid", S)),
    "service_instance": _struct(
        ("id", S), ("parentserviceinstanceid", S), ("logically_deleted", I),
    ),
    "billing_account": _struct(
        ("id", S), ("accountnumber", S), ("created", TS), ("customertypecode", S),
        ("customersubtypecode", S), ("serviceinstanceid", S), ("portfolioid", S),
        ("currencycode", S), ("lastupdate", TS), ("logically_deleted", I),
    ),
    "account_register": _struct(("account_number", S), ("src_system_id", S), ("account_category", S)),
    "purchase_proof": _struct(("id", S), ("retailerid", S), ("logically_deleted", I)),
    "telephony_requirement": _struct(
        ("telephonyfulfilmentid", S), ("ordertype", S), ("logically_deleted", I),
    ),
    "action_sale_type": _struct(
        ("action", S), ("saletype", S), ("action_type", S), ("action_sale_type", S), ("priority", I),
    ),
    "product_dim": _struct(
        ("product_sk", L), ("fo_src_system_catalogue_id", S), ("description", S), ("product_type", S),
    ),
}

INPUT_TABLES: tuple[str, ...] = tuple(INPUT_SCHEMAS)

BASE_LINES_COLUMNS = [
    "order_id", "order_line_id", "portfolio_id", "agent_id", "olp_created_dt", "systemfix_flag",
    "salespeed", "interest_source", "subscription_id", "prod_desc", "product_sk",
    "cat_prod_type_desc", "bol_action_type", "bol_action_sale_type", "saletyperanking", "rownum",
    "rownum2", "service_instance_id", "retailproofofpurchaseid", "fulfilmentitemid", "ol_action",
    "ol_created", "ol_bundle_id", "portfolio_product_id",
]

UNIT_CANDIDATES_COLUMNS = ["order_line_id", "id", "created", "cat_prod_id"]

LATEST_UNIT_COLUMNS = ["order_line_id", "cat_prod_id"]

ENRICHED_LINES_COLUMNS = [
    "order_id", "order_line_id", "portfolio_id", "agent_id", "olp_created_dt", "systemfix_flag",
    "rpop_retailer_id", "salespeed", "interest_source", "technology_code", "subscription_id",
    "prod_desc", "product_sk", "cat_prod_type_desc", "bol_action_type", "bol_action_sale_type",
    "saletyperanking", "rownum", "rownum2", "service_instance_id", "telephony_order_type",
    "bol_add_sub_flag", "bundle_id",
]

ACCOUNT_LINES_COLUMNS = [
    "order_id", "order_line_id", "portfolio_id", "agent_id", "olp_created_dt", "systemfix_flag",
    "rpop_retailer_id", "salespeed", "interest_source", "technology_code", "subscription_id",
    "prod_desc", "product_sk", "cat_prod_type_desc", "bol_action_type", "bol_action_sale_type",
    "saletyperanking", "rownum", "rownum2", "telephony_order_type", "billing_account_id",
    "account_number", "account_created_date", "account_currency_code", "account_type_code",
    "account_sub_type_code", "bol_add_sub_flag", "bundle_id",
]

FINAL_LINES_COLUMNS = list(ACCOUNT_LINES_COLUMNS)

STAGE_TABLES: tuple[str, ...] = (
    "base_lines", "unit_candidates", "latest_unit", "enriched_lines", "account_lines", "final_lines",
)
