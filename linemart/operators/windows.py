"""Top-1 per group, in the two shapes the mart needs.

``top_per_group`` is ``row_number() == 1``; Spark plans it with a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most one row per group. ``latest_by_max`` picks
the row with the greatest ordering struct through a hash aggregate with map-side combine, which
suits unbounded candidate sets: a hot key is reduced per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "_rank") -> DataFrame:
    """Keep the first row of each group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def latest_by_max(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """Per group, the ``values`` of the row with the greatest ``order`` tuple (all descending).

    Ordering fields must be non-NULL for a strict "greatest first" reading.
    """
    packed = F.struct(*[F.col(c) for c in [*order, *values]])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_best"))
        .select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])
    )
