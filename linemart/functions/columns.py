"""Scalar rules as Spark Columns.

All of these stay inside whole-stage codegen: none is a Python UDF. Timestamps stay zone-less
(``timestamp_ntz``) throughout, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linemart.config import DEFAULT_CONFIG


class BoundParseError(ValueError):
    """A run bound that does not match the bound pattern."""


def bound_literal(text: str, fmt: str = DEFAULT_CONFIG.bound_format) -> Column:
    """A text bound parsed to a zone-less timestamp; Catalyst folds it to a literal."""
    return F.to_timestamp_ntz(F.lit(text), F.lit(fmt))


def parse_bounds(spark: SparkSession, lower: str, upper: str,
                 fmt: str = DEFAULT_CONFIG.bound_format) -> tuple[Column, Column]:
    """Validate both text bounds up front and return them as timestamp literals.

    Parsing happens once, on a one-row local relation, so a bad bound fails the run before any
    table is read or written.
    """
    row = spark.range(1).select(
        F.try_to_timestamp(F.lit(lower), F.lit(fmt)).isNotNull().alias("lo_ok"),
        F.try_to_timestamp(F.lit(upper), F.lit(fmt)).isNotNull().alias("hi_ok"),
    ).first()
    bad = [t for t, ok in ((lower, row.lo_ok), (upper, row.hi_ok)) if not ok]
    if bad:
        raise BoundParseError(f"run bound does not parse with {fmt!r}: {bad}")
    return bound_literal(lower, fmt), bound_literal(upper, fmt)


def seconds(n: int) -> Column:
    """A day-time interval of ``n`` whole seconds."""
    return F.make_dt_interval(secs=F.lit(n))


def day_start(ts: Column) -> Column:
    """Midnight of the calendar day of a zone-less timestamp."""
    return ts.cast("date").cast("timestamp_ntz")


def systemfix_flag(created: Column, effective: Column) -> Column:
    """1 when the effective time is before midnight of the creation day, else 0 (NULL included)."""
    return F.when(effective < day_start(created), F.lit(1)).otherwise(F.lit(0))


def corrected_time(created: Column, effective: Column) -> Column:
    """The effective time for a backdated line, else the creation time."""
    return F.when(effective < day_start(created), effective).otherwise(created)


def upper_not_in(col: Column, values) -> Column:
    """Case-insensitive NOT IN; unknown (so dropped by a filter) for a NULL value."""
    return ~F.upper(col).isin(list(values))


def upper_is(col: Column, value: str) -> Column:
    """Case-insensitive equality with a literal; unknown for NULL."""
    return F.upper(col) == F.lit(value)


def void_line(status: Column, changed: Column, created: Column, cancelled: str) -> Column:
    """A line cancelled at or before its creation, in three-valued logic."""
    return (F.upper(status) == F.lit(cancelled)) & (changed <= created)


def catalogue_id(reference: Column, length: int, unknown: str) -> Column:
    """Leading catalogue id of a unit reference; NULL becomes ``unknown``, short text stays whole."""
    return F.coalesce(F.substring(reference, 1, length), F.lit(unknown))


def within_tolerance(ts: Column, anchor: Column, secs: int) -> Column:
    """Inclusive symmetric window of ``secs`` seconds around ``anchor``."""
    return ts.between(anchor - seconds(secs), anchor + seconds(secs))


def lag_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)
