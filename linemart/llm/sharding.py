"""Sharding by a hierarchical weighted hash tree of regions, racks and shards.

A document descends the tree: at every level each child draws an exponential waiting time from a
hash of the document's id and the child's name, divided by the child's total weight, and the
shortest wait wins. A draw depends on nothing but that child, so changing a weight moves documents
only into or out of the subtrees whose weights changed. Placement needs no state and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemart.llm.store import staged

#: A tree is nested mappings of names; its leaves are (shard number, weight).
Tree = Mapping[str, "Tree | tuple[int, float]"]

#: Slots are counted in SLOT_CELLS cells per shard, which bounds the broadcast table of offsets.
SLOT_CELLS = 2048


def shard_tree(shards: int, racks: int = 2, per_rack: int = 2, weight: float = 1.0) -> dict:
    """Shards numbered from 0, ``per_rack`` to a rack and ``racks`` racks to a region."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = tree.setdefault(f"region{rack // racks}", {})
        region.setdefault(f"rack{rack}", {})[f"shard{shard}"] = (shard, weight)
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard in a region of its own, which takes documents only into itself."""
    name = f"region-of-{shard}"
    return {**tree, name: {f"rack-of-{shard}": {f"shard{shard}": (shard, weight)}}}


def _weight(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_weight, node.values()))


def place(key: Column, tree: Tree | tuple[int, float], path: str = "") -> Column:
    """The shard number of ``key``. Children of weight 0 receive nothing."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    children = [(name, child) for name, child in tree.items() if _weight(child) > 0]
    if not children:
        raise ValueError("a shard tree needs a shard of positive weight")
    if len(children) == 1:
        return place(key, children[0][1], f"{path}/{children[0][0]}")
    waits = []
    for k, (name, child) in enumerate(children):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        wait = -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(_weight(child)))
        waits.append(F.struct(wait.alias("wait"), F.lit(k).alias("child")))
    winner = F.least(*waits)["child"]
    chosen = F.when(winner == 0, place(key, children[0][1], f"{path}/{children[0][0]}"))
    for k, (name, child) in enumerate(children[1:], 1):
        chosen = chosen.when(winner == k, place(key, child, f"{path}/{name}"))
    return chosen


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Place every row of ``docs`` in a shard and number the rows of each shard from 0.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, size,
    text_crc32, shard, slot, grown_shard``: the size is the text's UTF-8 bytes plus 1, null counts
    as no bytes, and ``grown_shard`` is the shard under the tree ``grown`` (null without one).
    Rows without an id are placed together as one key; rows that repeat an id share its shard and
    get slots of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    later = place(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")
    placed = staged(
        sized.select("*", place(F.col("doc_id"), tree).alias("shard"), later.alias("grown_shard"),
                     F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_CELLS)).alias("cell")),
        "placed-documents")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("rows"))
    offsets = counts.select(
        "shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size"))
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(offsets), ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"),
                "grown_shard")
    )
