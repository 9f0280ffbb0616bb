"""Service-tree and portfolio-graph reports built on the iterative graph operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemart.config import MartConfig
from linemart.operators.graph import climb_to_root, connected_components
from linemart.plans import stages
from linemart.plans.accounts import service_account_key

Inputs = Mapping[str, DataFrame]


def service_root_full_depth(src: Inputs, cfg: MartConfig) -> DataFrame:
    """Per service instance, the root of its parent chain at any depth and the hops taken.

    Pointers are followed through nodes of any deletion flag while they are non-NULL, not the
    text NULL, and name an existing id; a cycle gives NULL root and depth.
    """
    roots = climb_to_root(
        src["service_instance"], "id", "parentserviceinstanceid", null_texts=(cfg.null_key_text,)
    )
    return roots.select(F.col("node").alias("service_instance_id"), "root_id", "depth")


SERVICE_ROOT_FULL_DEPTH_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM service_instance),
step AS (
  SELECT s.id AS node,
         CASE WHEN s.parentserviceinstanceid IS NOT NULL AND s.parentserviceinstanceid <> 'NULL'
               AND s.parentserviceinstanceid IN (SELECT id FROM ids)
              THEN s.parentserviceinstanceid END AS nxt
    FROM service_instance s),
climb(start, cur, depth) AS (
  SELECT node, node, 0 FROM step
  UNION ALL
  SELECT c.start, st.nxt, c.depth + 1
    FROM climb c JOIN step st ON st.node = c.cur
   WHERE st.nxt IS NOT NULL AND c.depth < (SELECT count(*) FROM ids)),
last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM climb GROUP BY start)
SELECT l.start AS service_instance_id,
       CASE WHEN st.nxt IS NULL THEN l.cur END AS root_id,
       CASE WHEN st.nxt IS NULL THEN l.depth END::INTEGER AS depth
  FROM last l JOIN step st ON st.node = l.cur
"""


def service_tree_sizes(roots: DataFrame) -> DataFrame:
    """Per root, the number of distinct nodes whose chain reaches it and the deepest of them."""
    return (
        roots.where(F.col("root_id").isNotNull())
        .groupBy("root_id")
        .agg(F.count_distinct("service_instance_id").alias("nodes"), F.max("depth").alias("max_depth"))
    )


SERVICE_TREE_SIZES_SQL = f"""
WITH r AS ({SERVICE_ROOT_FULL_DEPTH_SQL})
SELECT root_id, count(DISTINCT service_instance_id) AS nodes, max(depth) AS max_depth
  FROM r WHERE root_id IS NOT NULL GROUP BY root_id
"""


def linked_portfolio_groups(src: Inputs) -> DataFrame:
    """Portfolios connected through orders whose lines touch several of them, transitively.

    Each order links its portfolios to the order's smallest portfolio (a star, never all
    pairs); components are then labelled with their smallest portfolio.
    """
    pp = src["portfolio_product"].select(F.col("id").alias("_pp_id"), "portfolioid")
    touches = (
        src["order_line"].select("orderid", "portfolioproductid")
        .join(pp, F.col("portfolioproductid") == F.col("_pp_id"), "inner")
        .select("orderid", "portfolioid")
        .where(F.col("portfolioid").isNotNull())
        .distinct()
    )
    hub = touches.where(F.col("orderid").isNotNull()).groupBy("orderid").agg(F.min("portfolioid").alias("hub"))
    edges = touches.join(hub, "orderid", "inner").where(F.col("portfolioid") != F.col("hub")).select(
        F.col("portfolioid").alias("src"), F.col("hub").alias("dst")
    )
    nodes = touches.select(F.col("portfolioid").alias("node"))
    groups = connected_components(edges, nodes, "src", "dst", "node")
    return groups.select(F.col("node").alias("portfolioid"), F.col("label").alias("group_id"))


LINKED_PORTFOLIO_GROUPS_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT ol.orderid, pp.portfolioid
    FROM order_line ol JOIN portfolio_product pp ON ol.portfolioproductid = pp.id
   WHERE pp.portfolioid IS NOT NULL),
e AS (
  SELECT DISTINCT a.portfolioid AS x, b.portfolioid AS y
    FROM t a JOIN t b ON a.orderid = b.orderid),
reach(x, y) AS (
  SELECT x, y FROM e
  UNION
  SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x)
SELECT x AS portfolioid, min(y) AS group_id FROM reach GROUP BY x
"""


def two_hop_resolution_misses(src: Inputs, lower: Column, upper: Column, cfg: MartConfig) -> DataFrame:
    """Window base lines whose service sits deeper than two hops below its tree's root, with the
    two-hop key the mart uses and the true root."""
    base = stages.base_lines(src, lower, upper, cfg).select("order_line_id", "service_instance_id")
    roots = service_root_full_depth(src, cfg).where(F.col("depth") > 2).select(
        F.col("service_instance_id").alias("_r_id"), "root_id", "depth"
    )
    keys = service_account_key(src).select(F.col("service_instance_id").alias("_k_id"), "account_key")
    return (
        base.join(roots, F.col("service_instance_id") == F.col("_r_id"), "inner")
        .join(keys, F.col("service_instance_id") == F.col("_k_id"), "left")
        .select(
            "order_line_id", "service_instance_id",
            F.coalesce("account_key", "service_instance_id").alias("key2"), "root_id", "depth",
        )
    )


