"""Reusable table operators of the mart, each a plan of Spark DataFrame operations."""

from linemart.operators.aggregates import conflicting_groups, count_distinct_by
from linemart.operators.filters import exclude_keep_null, live_rows, valid_lines
from linemart.operators.joins import (
    asof_join,
    casefold_class_join,
    code_text,
    lookup_frame,
    resolve_account_key,
)
from linemart.operators.windows import latest_by_max, top_per_group

__all__ = [
    "asof_join",
    "casefold_class_join",
    "code_text",
    "conflicting_groups",
    "count_distinct_by",
    "exclude_keep_null",
    "latest_by_max",
    "live_rows",
    "lookup_frame",
    "resolve_account_key",
    "top_per_group",
    "valid_lines",
]
