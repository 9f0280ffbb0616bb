"""Exact duplicates through an extendible-hash index kept as files in the shared folder.

Texts are addressed by a 64-bit hash. A directory over the leading hash bits doubles wherever a
bucket would hold more than its capacity of keys, so buckets stay even however the texts are spread.
A key that occurs once enters its bucket without its text. Texts that share a key are sent to the
key's bucket and form a chain there, whose members are told apart by their bytes. Copies are combined
before they are shuffled, so a text that fills a third of the table costs each task one entry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemart.llm.store import shared_folder, staged

#: The directory has at most 2**DIRECTORY_BITS entries, which bounds its broadcast.
DIRECTORY_BITS = 14
BUCKET_ENTRIES = 250_000
#: Leading bits of the hash that make a key. Fewer bits give longer chains and the same result.
KEY_BITS = 64


def _addressed(docs: DataFrame, key_bits: int) -> DataFrame:
    """``doc_id``, the bytes to compare, their key, and the length that decides which copy stays."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        "doc_id", F.char_length(text).alias("points"),
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bytes"),
    ).withColumn("key", F.shiftleft(F.shiftrightunsigned(F.xxhash64("bytes"), 64 - key_bits), 64 - key_bits))


def _entries(docs: DataFrame, key_bits: int) -> DataFrame:
    """Key, digest and length of every row's text, written so that texts are hashed only once."""
    return staged(
        _addressed(docs, key_bits).select("doc_id", "points", "key", F.sha2("bytes", 256).alias("text_sha256")),
        "text-keys")


def _cell() -> F.Column:
    return F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).alias("cell")


def split_directory(keys: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Directory entries ``cell, bucket`` over the leading bits of ``key``.

    Starting from one bucket, every bucket with more than ``capacity`` entries splits in two, down
    to single cells of ``DIRECTORY_BITS`` bits. Bucket numbers hold the depth and the prefix.
    """
    cells = keys.groupBy(_cell()).agg(F.count(F.lit(1)).alias("entries"))
    depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS)))).withColumn(
        "bucket", F.expr(f"shiftleft(1L, depth) + shiftright(cell, {DIRECTORY_BITS} - depth)"))
    loads = depths.groupBy("bucket").agg(F.sum("entries").alias("load"))
    fits = (F.col("load") <= capacity) | (F.col("depth") == DIRECTORY_BITS)
    return depths.join(F.broadcast(loads), "bucket").where(fits).groupBy("cell").agg(F.min("bucket").alias("bucket"))


def build_index(docs: DataFrame, entries: DataFrame, capacity: int = BUCKET_ENTRIES,
                key_bits: int = KEY_BITS) -> DataFrame:
    """The index of the distinct texts of ``docs``, written to bucket files and read back.

    One row per text: ``bucket, key, text_sha256, keep_id, group_size``. Of a text's rows the one
    with the most code points before white space was removed stays, then the smallest id.
    """
    keys = staged(
        entries.groupBy("key").agg(
            F.count(F.lit(1)).alias("group_size"), F.min("doc_id").alias("keep_id"),
            F.min("text_sha256").alias("text_sha256")),
        "index-keys")
    directory = F.broadcast(staged(split_directory(keys, capacity), "index-directory"))
    columns = ["bucket", "key", "text_sha256", "keep_id", "group_size"]
    alone = keys.where("group_size = 1").withColumn("cell", _cell()).join(directory, "cell").select(*columns)

    # Only texts whose key repeats are sent to their bucket. Written first, the repeated keys have a
    # known size, by which Spark decides whether to broadcast them.
    repeated = staged(keys.where("group_size > 1").select("key"), "repeated-keys")
    sent = (_addressed(docs, key_bits).join(repeated, "key", "left_semi")
            .withColumn("cell", _cell()).join(directory, "cell"))
    # There the rows of one key form a chain, whose members are told apart by their bytes.
    members = sent.groupBy("bucket", "key", "bytes", "points").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    best = F.min(F.struct(F.isnull("first_id"), -F.col("points"), "first_id"))["first_id"]
    chained = (
        members.select("bucket", "key", F.sha2("bytes", 256).alias("text_sha256"), "points", "first_id", "copies")
        .groupBy("bucket", "key", "text_sha256")
        .agg(best.alias("keep_id"), F.sum("copies").alias("group_size")).select(*columns))

    index = alone.unionByName(chained)
    path = f"{shared_folder(docs.sparkSession)}/text-index-{uuid.uuid4().hex}"
    index.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.partitionBy(
        "bucket").parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def exact_duplicate_groups(docs: DataFrame, capacity: int = BUCKET_ENTRIES,
                           key_bits: int = KEY_BITS) -> DataFrame:
    """For each row of ``docs``, the row that stays among those with the same text.

    Texts are equal when they are identical without the characters ``[\\x20\\x09-\\x0D]``; null
    counts as empty. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.

    A row without an id stays only if no copy has one. Rows that repeat both id and text share
    their result but only one of them is marked kept. An empty table gives an empty result.
    """
    entries = _entries(docs, key_bits)
    index = build_index(docs, entries, capacity, key_bits)
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy(F.desc("points")))
    return (
        entries.withColumn("repeat", repeat)
        .join(index, ["key", "text_sha256"])
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stay = build_index(docs, _entries(docs, KEY_BITS), capacity).select(
        F.col("keep_id").alias("_keep_id"), F.col("text_sha256").alias("_sha"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    columns = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns]
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("doc_id").alias("_id"),
        F.char_length(text).alias("_points"),
        F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256).alias("_sha"))
    same = packed["_id"].eqNullSafe(stay["_keep_id"]) & (packed["_sha"] == stay["_sha"])
    kept = packed.join(stay, same, "left_semi")
    repeat = F.row_number().over(Window.partitionBy("_id", "_sha").orderBy(F.desc("_points")))
    return kept.withColumn("_repeat", repeat).where("_repeat = 1").select(*columns)
