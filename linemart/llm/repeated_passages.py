"""Removing passages that an earlier document holds already.

A passage is any ``width`` consecutive words. To bring equal passages together, each is filed under its
anchor: of all short word runs inside it, the one with the smallest hash. Neighbouring passages mostly
share their anchor and travel as one segment. Only anchors that occur in two documents can belong to a
repeated passage; a bit map of those is sent to the tasks, so most texts are never moved.

The segments are dealt into shards by anchor. Each shard has a compressed full-text index; searching its
own segments there gives, for every passage, the least document that has it too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.llm.bit_filter import build_filter, may_hold
from linemart.llm.store import staged, text_slices
from linemart.llm.word_index import WordIndex
from linemart.llm.words import WHITE_SPACE, Words, mix, scan_words

WIDTH = 50
ANCHOR_WORDS = 10
#: More passages than this with the same anchor in a row are cut into several segments.
SEGMENT_PASSAGES = 64
SHARD_SEGMENTS = 8_000
#: An anchor with more different segments than this has its passages dealt one by one.
CROWD = 2_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACES = bytes(0x20 if b in WHITE_SPACE else b for b in range(256))


def anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, anchor) of every passage of each text."""
    run, size = words.hashes, min(ANCHOR_WORDS, width)
    first = np.arange(len(run))
    whole = first + width <= np.repeat(words.bounds[1:], np.diff(words.bounds))
    for k in range(1, size):
        run = mix(run[:-1] * _STEP + words.hashes[k:])
    # Minima over ever longer stretches, the last one overlapping.
    span, covered = width - size + 1, 1
    while covered < span:
        ahead = min(covered, span - covered)
        run = np.minimum(run[: max(len(run) - ahead, 0)], run[ahead:])
        covered += ahead
    first = first[whole]
    return first, run[first]


def _segments(words: Words, width: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, end, anchor) of each stretch of neighbouring passages with one shared anchor."""
    first, anchor = anchors(words, width)
    likely = may_hold(shared, anchor)
    first, anchor = first[likely], anchor[likely]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(first) != 1))[: len(first)]
    start = np.flatnonzero(new)
    place = np.arange(len(first)) - np.repeat(start, np.diff(np.append(start, len(first))))
    start = np.flatnonzero(place % SEGMENT_PASSAGES == 0)
    last = np.append(start[1:], len(first)) - 1
    return first[start], first[last] + width, anchor[start]


def _cut_segments(texts: DataFrame, width: int, shared: np.ndarray) -> DataFrame:
    """All segments of ``texts`` (doc_id, text_key, text) whose anchor may be shared."""
    sent = texts.sparkSession.sparkContext.broadcast(shared)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = scan_words(batch["text"].to_pylist(), WHITE_SPACE, fold_case=False)
            first, end, anchor = _segments(words, width, sent.value)
            plain, starts = words.buffer.tobytes().translate(_SPACES), np.append(words.starts, len(words.buffer))
            segments = [b" ".join(plain[a:b].split()) for a, b in zip(starts[first].tolist(), starts[end].tolist())]
            owner = np.searchsorted(words.bounds, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), batch["doc_id"].take(pa.array(owner)), batch["text_key"].take(pa.array(owner)),
                 pa.array(first - words.bounds[owner]), pa.array(segments, pa.binary())],
                names=["anchor", "doc_id", "text_key", "first", "segment"])

    return texts.mapInArrow(cut, "anchor long, doc_id long, text_key long, first long, segment binary")


def _single_passages(segments: DataFrame, width: int) -> DataFrame:
    """The passages of crowded segments, each as a segment of its own with its hash as anchor."""
    words = segments.withColumn("words", F.split(F.col("segment").cast("string"), " "))
    single = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - width)))
    return single.withColumn("segment", F.array_join(F.slice("words", F.col("at") + 1, width), " ").cast("binary")).withColumn(
        "anchor", F.xxhash64("segment")).drop("words")


def _search_shards(distinct: DataFrame, shards: int, width: int) -> DataFrame:
    """For each distinct segment, the least document of each of its passages, if that helps any document."""

    def search(shard: pa.Table) -> pa.Table:
        texts = shard["segment"].combine_chunks().cast(pa.string()).to_pylist()
        words = scan_words(texts, WHITE_SPACE, fold_case=False)
        index = WordIndex(words.hashes, words.bounds, shard["least"].to_numpy(), width)
        found = index.least_owners()
        most, least = shard["most"].to_numpy(), []
        for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            own = found[a : b - width + 1]
            least.append(own if own.min() < most[k] else None)
        kept = pa.array([own is not None for own in least])
        return pa.table({"anchor": shard["anchor"].filter(kept), "segment_key": shard["segment_key"].filter(kept),
                         "least": pa.array([own for own in least if own is not None], pa.list_(pa.int64()))})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(search, "anchor long, segment_key long, least array<long>")


def _earlier_passages(texts: DataFrame, width: int, crowd: int) -> DataFrame:
    """Per text with repeated passages, its ``found`` segments: first word and least document of each passage."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = scan_words(batch["text"].to_pylist(), WHITE_SPACE, fold_case=False)
            first, anchor = anchors(words, width)
            owner = np.searchsorted(words.bounds, first, side="right") - 1
            new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[: len(first)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[new].view(np.int64)), batch["doc_id"].take(pa.array(owner[new]))], names=["anchor", "doc_id"])

    filed = texts.mapInArrow(file, "anchor long, doc_id long").groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    shared = build_filter(filed.where("least < most").select(F.shiftrightunsigned("anchor", 36).alias("place")))
    segments = staged(_cut_segments(texts, width, shared), "segments").withColumn("segment_key", F.xxhash64("segment"))
    ends = [F.min("least").alias("least"), F.max("most").alias("most")]
    distinct = staged(
        segments.select("anchor", "segment_key", "segment", F.col("doc_id").alias("least"), F.col("doc_id").alias("most"))
        .groupBy("anchor", "segment_key", "segment").agg(*ends), "distinct-segments")
    crowded = staged(distinct.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded-anchors")
    # Of crowded anchors, only passages that occur in two documents go on.
    single = _single_passages(distinct.join(crowded, "anchor", "left_semi"), width).drop("segment_key")
    repeated = single.groupBy("anchor").agg(*ends).where("least < most").select("anchor")
    single = single.join(repeated, "anchor", "left_semi").withColumn("segment_key", F.xxhash64("segment")).groupBy(
        "anchor", "segment_key", "segment").agg(*ends)
    searched = distinct.join(crowded, "anchor", "left_anti").unionByName(single)
    shards = distinct.count() // SHARD_SEGMENTS + 1
    matches = staged(_search_shards(searched, shards, width), "matches")
    own = segments.select("anchor", "segment_key", "doc_id", "text_key", "first")
    crowded_own = _single_passages(segments.join(crowded, "anchor", "left_semi"), width).select(
        "anchor", F.xxhash64("segment").alias("segment_key"), "doc_id", "text_key", (F.col("first") + F.col("at")).alias("first"))
    found = own.unionByName(crowded_own).join(matches, ["anchor", "segment_key"]).where(
        F.array_min("least") < F.col("doc_id"))
    return found.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "least")).alias("found"))


def drop_repeated_passages(docs: DataFrame, width: int = WIDTH, crowd: int = CROWD) -> DataFrame:
    """Remove every word of ``docs`` within ``width`` words that also occur in a document with a smaller id.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. Words are separated by
    white space and compared as they are. Returns one row for each row of ``docs``: ``doc_id, n_words,
    n_removed`` and ``kept``, the words that stay, joined by one space. Rows with the same id count as
    one document. A row without an id loses nothing and takes nothing from others. Null and blank texts
    have no words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    found = _earlier_passages(texts.where("doc_id is not null"), width, crowd)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n_words, n_removed, kept = [], [], []
            for doc_id, text, matches in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "found"))):
                words = text.encode("utf-8", "replace").split()  # splits at exactly this white space
                change = np.zeros(len(words) + 1, np.int64)
                for match in matches or ():
                    at = match["first"] + np.flatnonzero(np.array(match["least"]) < doc_id)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + width, -1)
                stay = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                n_words.append(len(words))
                n_removed.append(len(words) - len(stay))
                kept.append(b" ".join(words if len(stay) == len(words) else [words[k] for k in stay.tolist()]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(found, ["doc_id", "text_key"], "left").select("doc_id", "text", "found")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
