"""Structured Streaming versions of the line rules, de-duplication, counts, matching and sales lines."""
from linemart.streaming.sales_lines import sales_lines

__all__ = [
    "sales_lines",
]
