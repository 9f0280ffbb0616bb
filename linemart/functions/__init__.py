"""Column-level rules of the mart, each a composition of Spark built-in expressions."""

from linemart.functions.columns import (
    BoundParseError,
    bound_literal,
    catalogue_id,
    corrected_time,
    day_start,
    lag_seconds,
    parse_bounds,
    seconds,
    systemfix_flag,
    upper_is,
    upper_not_in,
    void_line,
    within_tolerance,
)

__all__ = [
    "BoundParseError",
    "bound_literal",
    "catalogue_id",
    "corrected_time",
    "day_start",
    "lag_seconds",
    "parse_bounds",
    "seconds",
    "systemfix_flag",
    "upper_is",
    "upper_not_in",
    "void_line",
    "within_tolerance",
]
