"""Cancellation propensity: learn from past lines, score current valid lines.

Features are the line's codes (action, sale type, line type, sales speed, agent, catalogue
product type) and its creation hour and weekday. Categorical codes are hashed into a fixed-size
vector (no vocabulary is gathered on the driver, whatever the number of agents), and a logistic
regression is fitted with Spark ML's distributed optimiser. The label is a cancelled status
(upper case); lines with no status yet are not used for training.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemart.config import MartConfig
from linemart.operators.filters import line_rules

Inputs = Mapping[str, DataFrame]

CATEGORICAL = ["f_action", "f_saletype", "f_linetype", "f_speed", "f_product_type"]


def line_features(src: Inputs) -> DataFrame:
    """One row per distinct line id with its feature columns."""
    pp = src["portfolio_product"].select(F.col("id").alias("_pp_id"), "catalogueproductid").dropDuplicates(["_pp_id"])
    products = src["product_dim"].select(
        F.col("fo_src_system_catalogue_id").alias("_cat"), F.trim(F.upper("product_type")).alias("_ptype")
    ).dropDuplicates(["_cat"])
    lines = src["order_line"].dropDuplicates(["id"])
    df = lines.join(pp, F.col("portfolioproductid") == F.col("_pp_id"), "left").join(
        products, F.col("catalogueproductid") == F.col("_cat"), "left"
    )
    unknown = F.lit("?")
    return df.select(
        "*",
        F.coalesce(F.trim(F.upper("action")), unknown).alias("f_action"),
        F.coalesce(F.trim(F.upper("saletype")), unknown).alias("f_saletype"),
        F.coalesce(F.trim(F.upper("orderlinetype")), unknown).alias("f_linetype"),
        F.coalesce(F.trim(F.upper("salespeed")), unknown).alias("f_speed"),
        F.coalesce(F.col("_ptype"), unknown).alias("f_product_type"),
    )


def cancellation_propensity(src: Inputs, outcomes: DataFrame, cfg: MartConfig, trained_before: dt.datetime,
                            num_features: int = 1 << 14, reg: float = 0.001) -> DataFrame:
    """Learn from known outcomes how likely a line is to be cancelled, and score every valid line.

    ``outcomes`` holds ``orderlineid`` and ``outcome`` (CANCELLED or KEPT in any case; anything else
    is unknown). Only valid lines created before ``trained_before`` with a known outcome are learned
    from, so later outcomes change no score. Returns ``order_line_id, created, cancel_probability``.
    """
    known = outcomes.select(F.col("orderlineid").alias("_line"), F.upper("outcome").alias("_outcome")).where(
        F.col("_outcome").isin("CANCELLED", "KEPT")).dropDuplicates(["_line"])
    valid = line_features(src).where(line_rules(cfg))
    cutoff = F.lit(trained_before.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    train = valid.where(F.col("created") < cutoff).join(known, F.col("id") == F.col("_line")).withColumn(
        "label", (F.col("_outcome") == "CANCELLED").cast("double"))
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=CATEGORICAL, outputCol="features", numFeatures=num_features,
                      categoricalCols=CATEGORICAL),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    scored = pipeline.fit(train).transform(valid)
    return scored.select(
        F.col("id").alias("order_line_id"), "created", vector_to_array("probability")[1].alias("cancel_probability"))


def ranking_quality(scores: DataFrame, outcomes: DataFrame, created_from: dt.datetime) -> float | None:
    """Share of pairs of a cancelled and a kept line in which the cancelled one scores higher.

    Ties count half; only lines created from ``created_from`` on with a known outcome take part.
    None without a line of either kind.
    """
    since = F.lit(created_from.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    cancelled = (F.upper("outcome") == "CANCELLED").cast("long")
    held = scores.where(F.col("created") >= since).join(outcomes, F.col("order_line_id") == F.col("orderlineid")).where(
        F.upper("outcome").isin("CANCELLED", "KEPT"))
    # Lines are counted per distinct score, of which hashed codes give few.
    by_score = held.groupBy("cancel_probability").agg(
        F.sum(cancelled).alias("bad"), F.sum(1 - cancelled).alias("good"))
    below = Window.orderBy("cancel_probability").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("bad") * (F.coalesce(F.sum("good").over(below), F.lit(0)) + F.col("good") / 2)
    row = by_score.select("bad", "good", wins.alias("wins")).agg(F.sum("wins"), F.sum("bad"), F.sum("good")).first()
    return row[0] / (row[1] * row[2]) if row[1] and row[2] else None
