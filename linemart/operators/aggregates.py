"""Grouped counts used by the conflict repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact count of distinct non-NULL values of ``col`` per group (partial, then final)."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).cast("bigint").alias(name))


def conflicting_groups(df: DataFrame, keys: Sequence[str], col: str,
                       name: str = "numbers") -> DataFrame:
    """Groups holding more than one distinct non-NULL value of ``col``."""
    return count_distinct_by(df, keys, col, name).where(F.col(name) > 1)
