"""Iterative graph operators on DataFrames: root climbing and connected components.

Both iterate joins until a fixpoint. Each iteration's state is checkpointed to the session's
reliable checkpoint directory (``spark.checkpoint.dir``, a shared folder on a cluster), which
cuts the growing lineage and lets a lost executor recompute only the current iteration. The
number of iterations grows with the logarithm of the tree depth (climb) or the component
diameter (components), not with the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CheckpointDirMissing(RuntimeError):
    """Raised when an iterative operator runs without ``spark.checkpoint.dir``."""


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory; iterative operators need one."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return path


def climb_to_root(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent",
                  null_texts: tuple[str, ...] = ()) -> DataFrame:
    """For every node, the root its parent chain reaches and the number of hops taken.

    A pointer is followed while it is non-NULL, not one of ``null_texts`` and names an existing
    node (whatever that node's other attributes). Pointer jumping doubles the distance covered
    each iteration: a pending node looks up the state of the node it points at and either
    finishes (that node knows its root) or adopts that node's pointer. Nodes whose chain never
    reaches a root (a cycle, or a chain into one) end with NULL root and depth, as does a node without
    id or parent.

    Returns ``node, root_id, depth``.
    """
    spark = nodes.sparkSession
    require_checkpoint_dir(spark)
    ids = nodes.select(F.col(id_col).alias("_pid")).distinct()
    raw = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("_parent"))
    valid = F.col("_parent").isNotNull()
    for text in null_texts:
        valid = valid & (F.col("_parent") != F.lit(text))
    with_parent = raw.join(ids, F.col("_parent") == F.col("_pid"), "left")
    has_parent = valid & F.col("_pid").isNotNull()
    state = with_parent.select(
        "node",
        F.when(has_parent, F.col("_parent")).alias("ptr"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(has_parent, F.lit(None).cast("string")).otherwise(F.col("node")).alias("root"),
    ).checkpoint(eager=True)
    climbing = F.col("root").isNull() & F.col("ptr").isNotNull()
    pending = state.where(climbing).count()
    while pending:
        target = state.select(
            F.col("node").alias("_t_node"), F.col("ptr").alias("_t_ptr"),
            F.col("dist").alias("_t_dist"), F.col("root").alias("_t_root"),
        )
        done = state.where(~climbing)
        stepped = (
            state.where(climbing)
            .join(target, F.col("ptr") == F.col("_t_node"), "inner")
            .select(
                "node",
                F.when(F.col("_t_root").isNull(), F.col("_t_ptr")).alias("ptr"),
                (F.col("dist") + F.col("_t_dist")).alias("dist"),
                F.col("_t_root").alias("root"),
            )
        )
        state = done.unionByName(stepped).checkpoint(eager=True)
        still = state.where(climbing).count()
        if still == pending:
            break
        pending = still
    return state.select(
        "node",
        F.col("root").alias("root_id"),
        F.when(F.col("root").isNotNull(), F.col("dist")).cast("int").alias("depth"),
    )


def _hook_to_least(edges: DataFrame) -> DataFrame:
    """One contraction of edges ``a > b``: neighbours beyond a node, then its nearer ones, move
    to the least node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    far = both.where(F.col("b") > F.col("a")).join(least, "a").select(
        F.col("b").alias("a"), F.least("a", "m").alias("b")
    ).distinct()
    nearest = far.groupBy("a").agg(F.min("b").alias("m"))
    moved = far.join(nearest, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    )
    return moved.unionByName(nearest.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame, src: str = "src",
                         dst: str = "dst", node_col: str = "node") -> DataFrame:
    """Label each node with the smallest node of its connected component.

    Alternating large-star and small-star steps: every step points edges at the least node seen
    nearby, until each component is a star around its minimum. The number of rounds grows with
    the logarithm of the component size, whatever its shape or the order of its ids. Edges are
    undirected; nodes without edges are their own component.

    Returns ``node, label``.
    """
    require_checkpoint_dir(nodes.sparkSession)
    state = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct()
    seen = None
    while True:
        state = state.checkpoint(eager=True)
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or not now[0]:
            break
        seen, state = now, _hook_to_least(state)
    own = nodes.select(F.col(node_col).alias("node")).distinct()
    return own.join(state, F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("b", "node").alias("label")
    )
