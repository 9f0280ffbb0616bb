"""Build small input tables with the declared schemas from a few hand-written rows.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from linemart.schemas import INPUT_SCHEMAS

T0 = dt.datetime(2020, 3, 5, 10, 0, 0)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = INPUT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def line(id: str, **kw) -> dict:
    row = dict(
        id=id, orderid="O1", portfolioproductid="PP" + id, createdby="AG1", created=T0,
        effectivedate=T0, salespeed="STANDARD", interestsourceid="1", serviceinstanceid=None,
        retailproofofpurchaseid=None, fulfilmentitemid=None, action="A", bundleid="B1",
        orderlinetype="PRODUCT", status="OPEN", statuschangeddate=T0 + dt.timedelta(days=2),
        saletype="F", logically_deleted=0, lastupdate=T0,
    )
    row.update(kw)
    return row


def inputs(spark: SparkSession, **tables_rows) -> dict[str, DataFrame]:
    """All twelve inputs; tables not given are empty, ``order_line`` rows get defaults for
    the portfolio product, classification and product they need."""
    out = {n: table(spark, n, tables_rows.get(n, [])) for n in INPUT_SCHEMAS}
    return out


def standard_inputs(spark: SparkSession, lines: list[dict], **overrides) -> dict[str, DataFrame]:
    """Inputs where every line has a live portfolio product in portfolio P1, catalogue C0001,
    a class for (A, F) and a sellable product, unless overridden."""
    pps = [
        dict(id=l["portfolioproductid"], portfolioid="P1", subscriptionid="S" + l["id"],
             catalogueproductid="C0001", logically_deleted=0)
        for l in lines if l.get("portfolioproductid")
    ]
    rows = dict(
        order_line=lines,
        portfolio_product=pps,
        action_sale_type=[
            dict(action="A", saletype="F", action_type="T1", action_sale_type="A-F", priority=1),
        ],
        product_dim=[
            dict(product_sk=1, fo_src_system_catalogue_id="C0001", description="Box", product_type="TV"),
        ],
    )
    rows.update(overrides)
    return inputs(spark, **rows)
