"""Order-line sales mart built from Spark DataFrame operators.

The package turns operational order, product, subscription and billing tables into the
order-line base of a sales mart, window by window. Subpackages:

- ``sources``: reading the raw inputs against declared schemas, writing stage tables.
- ``functions``: column-level rules (bound parsing, time correction, catalogue ids).
- ``operators``: reusable table operators (line rules, as-of matching, hierarchy climbs,
  top-1 per group, conflict detection, graph climbs and components).
- ``plans``: the six mart stages, the daily run, month backfills and the reports built on them.
- ``streaming``: Structured Streaming versions of the line rules and counts.
"""

from linemart.config import MartConfig

__all__ = ["MartConfig"]
