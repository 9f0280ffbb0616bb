"""Row filters: soft deletes, the mart's line rules and class exclusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemart.config import MartConfig
from linemart.functions.columns import upper_not_in, void_line


def live_rows(df: DataFrame, flag: str = "logically_deleted") -> DataFrame:
    """Keep rows whose soft-delete flag is 0; a NULL flag is not live."""
    return df.where(F.col(flag) == 0)


def line_rules(cfg: MartConfig, prefix: str = "") -> Column:
    """The mart's per-line predicate, in three-valued logic (a NULL outcome drops the line).

    Live flag, line type not excluded, action not excluded (a NULL type or action drops), and
    not cancelled at or before creation.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return (
        (c("logically_deleted") == 0)
        & upper_not_in(c("orderlinetype"), cfg.excluded_line_types)
        & upper_not_in(c("action"), cfg.excluded_actions)
        & ~void_line(c("status"), c("statuschangeddate"), c("created"), cfg.cancelled_status)
    )


def valid_lines(order_line: DataFrame, cfg: MartConfig) -> DataFrame:
    """Order lines that pass the line rules; repeated rows are kept."""
    return order_line.where(line_rules(cfg))


def exclude_keep_null(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows whose value equals ``value`` in upper case; rows with NULL stay."""
    return df.where(~F.upper(F.col(col)).eqNullSafe(F.lit(value)))
