"""Erasing customer portfolios from the raw inputs, as a customer may ask.

What belongs to the portfolios goes, together with what only they used. What another customer still
uses stays. Deletion flags play no part: a row flagged as deleted still holds a customer's data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemart.config import DEFAULT_CONFIG, MartConfig
from linemart.plans.services import service_root_full_depth
from linemart.sources.sinks import complete_version, new_version, read_stage, remove_own

Inputs = Mapping[str, DataFrame]

#: Tables that belong to a portfolio: the table and column through which, and their own column for it.
OWNED = {
    "billing_account": (None, None, "portfolioid"),
    "portfolio_product": (None, None, "portfolioid"),
    "order_line": ("portfolio_product", "id", "portfolioproductid"),
    "unit_bridge": ("portfolio_product", "id", "portfolioproductid"),
    "line_outcome": ("order_line", "id", "orderlineid"),
}
#: Tables that customers can share: their key, and the table and column that name it.
SHARED = {
    "subscription": ("id", "portfolio_product", "subscriptionid"),
    "priceable_unit": ("id", "unit_bridge", "priceableunitid"),
    "purchase_proof": ("id", "order_line", "retailproofofpurchaseid"),
    "telephony_requirement": ("telephonyfulfilmentid", "order_line", "fulfilmentitemid"),
    "account_register": ("account_number", "billing_account", "accountnumber"),
}
ERASED_TABLES = (*OWNED, *SHARED, "service_instance")


def closed_portfolios(billing_account: DataFrame) -> DataFrame:
    """Portfolios whose accounts are all flagged as deleted."""
    closed = F.bool_and(F.coalesce(F.col("logically_deleted") == 1, F.lit(False)))
    return billing_account.groupBy("portfolioid").agg(closed.alias("closed")).where("closed").select("portfolioid")


def _named(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()


def erase_portfolios(spark: SparkSession, src: Inputs, portfolios: DataFrame, target: str,
                     cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write all eleven tables without the rows of ``portfolios``, and list what was erased.

    ``portfolios`` has the ids in its first column. The remaining rows go to a new version of
    ``target``, a folder with one ``<name>.parquet`` per table like the inputs'. It becomes current
    only when all tables are written, so a failure leaves the version before; see ``remaining_inputs``.
    Earlier versions and the inputs themselves are not touched: removing them completes an erasure.

    Returns one row per table and key (the text of the table's first column) with the number of rows erased.
    """
    version = new_version(spark, target)
    erased: dict[str, DataFrame] = {}
    remaining: dict[str, DataFrame] = {}

    def split(name: str, column: str, keys: DataFrame) -> None:
        rows, matches = src[name], F.col(column) == F.col("_key")
        # Few rows, read by several later tables; kept, so that this table isn't searched again for each of them.
        erased[name] = rows.join(keys, matches, "left_semi").persist()
        rows.join(keys, matches, "left_anti").write.parquet(f"{version}/{name}.parquet")
        remaining[name] = spark.read.parquet(f"{version}/{name}.parquet")

    try:
        for name, (owner, owner_key, column) in OWNED.items():
            split(name, column, _named(erased[owner], owner_key) if owner else _named(portfolios, portfolios.columns[0]))
        for name, (key, user, column) in SHARED.items():
            split(name, key, _named(erased[user], column).join(_named(remaining[user], column), "_key", "left_anti"))

        # A service tree is used as a whole, through any of its nodes.
        roots = service_root_full_depth(src, cfg).where(F.col("root_id").isNotNull()).select("service_instance_id", "root_id")
        trees = lambda tables: _named(
            _named(tables["order_line"], "serviceinstanceid").union(_named(tables["billing_account"], "serviceinstanceid"))
            .join(roots, F.col("_key") == F.col("service_instance_id")), "root_id")
        unused = trees(erased).join(trees(remaining), "_key", "left_anti")
        nodes = roots.join(unused, F.col("root_id") == F.col("_key"), "left_semi")
        split("service_instance", "id", _named(nodes, "service_instance_id"))

        listed = [rows.groupBy(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("row_key"))
                  .agg(F.count(F.lit(1)).alias("erased_rows")) for name, rows in erased.items()]
        reduce(DataFrame.unionByName, listed).write.parquet(f"{version}/erased_rows.parquet")
        complete_version(spark, version)
    except Exception:
        remove_own(spark, version)
        raise
    finally:
        for rows in erased.values():
            rows.unpersist()
    return read_stage(spark, f"{version}/erased_rows.parquet")
