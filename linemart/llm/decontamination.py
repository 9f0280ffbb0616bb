"""Benchmark decontamination with a positional inverted index over the training documents.

Benchmark items are cut into phrases of consecutive words. Each phrase is looked up by its rarest
words: the index stores the positions of those words in every document, the lists are shifted by
the words' places in the phrase and intersected. Where all lists meet in one position the phrase
may occur, which its whole word sequence confirms; where they meet within a few words of each other
the document holds the phrase in altered form, a near match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemart.llm.store import staged, text_slices
from linemart.llm.words import PUNCTUATION, hashed_words, mix

PHRASE_WORDS = 10
#: Rarest words of a phrase whose position lists are intersected.
ANCHORS = 3
#: Words by which the anchors of a near match may be displaced.
SLACK = 5
#: Terms up to this number are sent to every task (8 bytes each); more are matched by a join.
BROADCAST_TERMS = 2_000_000
_STEP = np.uint64(0xA0761D6478BD642F)


def word_count(text: Column) -> Column:
    """The number of words in a text; null counts as empty."""
    words = F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.size(F.filter(words, lambda w: w != ""))


def _phrase_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words."""
    out = np.full(len(starts), length, dtype=np.uint64)
    for k in range(length):
        out = mix(out * _STEP + words[starts + k])
    return out


def benchmark_phrases(items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """``item_id, phrase, terms``: every run of ``length`` words of an item, or all its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, bounds = hashed_words(batch["text"].to_pylist(), PUNCTUATION)
            ids, phrases, terms = [], [], []
            for item, lo, hi in zip(batch["item_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                size = min(length, hi - lo)
                starts = np.arange(lo, hi - size + 1) if size else np.arange(0)
                ids += [item] * len(starts)
                phrases += _phrase_hashes(words, starts, size).view(np.int64).tolist()
                terms += [words[s : s + size].view(np.int64).tolist() for s in starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(phrases, pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                names=["item_id", "phrase", "terms"])

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        cut, "item_id string, phrase long, terms array<long>")


def _known_terms(terms: DataFrame) -> np.ndarray | None:
    """The sorted terms if they are few enough to send to every task, else None."""
    if terms.count() > BROADCAST_TERMS:
        return None
    return np.sort(np.array([r[0] for r in terms.collect()], dtype=np.int64))


def _among(words: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """Which words are known; all of them when the known terms are matched by a join instead."""
    if known is None or not len(known):
        return np.full(len(words), known is None)
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, uses``: how often each of ``terms`` occurs in all documents."""
    known = _known_terms(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = hashed_words(batch["text"].to_pylist(), PUNCTUATION)[0].view(np.int64)
            found, uses = np.unique(words[_among(words, known)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses)], names=["term", "uses"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "term long, uses long")
    counted = counted if known is not None else counted.join(terms, "term", "left_semi")
    return counted.groupBy("term").agg(F.sum("uses").alias("uses"))


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Each document's length in words and its positions of ``terms``.

    Returns ``row, n_words, postings`` with postings ``term, position``.
    """
    known = _known_terms(terms)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, bounds = hashed_words(batch["text"].to_pylist(), PUNCTUATION)
            words = words.view(np.int64)
            at = np.flatnonzero(_among(words, known))
            ends = np.searchsorted(at, bounds)
            place = at - np.repeat(bounds[:-1], np.diff(ends))
            postings = pa.StructArray.from_arrays(
                [pa.array(words[at]), pa.array(place, pa.int32())], names=["term", "position"])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), postings)],
                names=["row", "n_words", "postings"])

    return _identified(docs).mapInArrow(
        post, f"row {_ROW}, n_words long, postings array<struct<term: long, position: int>>")


#: A row is known by its id and a hash of its text, so that rows sharing an id stay apart.
_ROW = "struct<doc_id: long, version: long>"


def _identified(docs: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(F.struct(doc_id, F.xxhash64("doc_id", "text").alias("version")).alias("row"),
                       F.col("text").cast("string"))


def _anchors(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrase, length, anchor, term, offset`` for the rarest terms of phrases that can occur."""
    placed = phrases.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    used = placed.join(counts, "term", "left")
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.coalesce("uses", F.lit(0)), "offset"))
    ranked = used.withColumn("anchor", rank - 1).where(F.col("anchor") < ANCHORS)
    absent = ranked.where(F.col("uses").isNull()).select("phrase").distinct()
    return ranked.join(absent, "phrase", "left_anti").select("phrase", "length", "anchor", "term", "offset")


def _meetings(index: DataFrame, anchors: DataFrame, slack: int) -> DataFrame:
    """Where the shifted lists of a phrase's anchors meet: ``start`` and their ``spread`` in words."""
    postings = index.select("row", F.explode("postings").alias("p")).select("row", "p.term", "p.position")
    shifted = postings.join(anchors, "term").withColumn("start", F.col("position") - F.col("offset"))
    upto = Window.partitionBy("row", "phrase").orderBy("start").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = [
        F.when(F.least("length", F.lit(ANCHORS)) > k,
               F.coalesce(F.max(F.when(F.col("anchor") == k, F.col("start"))).over(upto), F.lit(-(1 << 30))))
        .otherwise(F.col("start")) for k in range(ANCHORS)]
    spread = (F.col("start") - F.least(*latest)).alias("spread")
    return shifted.select("row", "phrase", "length", "start", spread).where(
        F.col("spread") <= slack).distinct()


def _confirmed(docs: DataFrame, meetings: DataFrame) -> DataFrame:
    """Per document with exact occurrences: the words they cover and their phrases."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, bounds = hashed_words(batch["text"].to_pylist(), PUNCTUATION)
            hits, phrases = [], []
            for row, lo, hi in zip(batch["places"], bounds[:-1].tolist(), bounds[1:].tolist()):
                start, length, phrase = (row.values.field(k).to_numpy() for k in range(3))
                fits = (start >= 0) & (start + length <= hi - lo)
                right = np.zeros(len(start), dtype=bool)
                for size in np.unique(length[fits]).tolist():
                    same = np.flatnonzero(fits & (length == size))
                    right[same] = _phrase_hashes(words, lo + start[same], size).view(np.int64) == phrase[same]
                change = np.zeros(hi - lo + 1, dtype=np.int64)
                np.add.at(change, start[right], 1)
                np.add.at(change, start[right] + length[right], -1)
                hits.append(int(np.count_nonzero(np.cumsum(change))))
                phrases.append(np.unique(phrase[right]).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(hits, pa.int64()), pa.array(phrases, pa.list_(pa.int64()))],
                names=["row", "n_hit", "phrases"])

    places = meetings.where(F.col("spread") == 0).groupBy("row").agg(
        F.collect_list(F.struct("start", "length", "phrase")).alias("places"))
    return _identified(docs).join(places, "row").select("row", "text", "places").mapInArrow(
        confirm, f"row {_ROW}, n_hit long, phrases array<long>").distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS,
                      slack: int = SLACK) -> DataFrame:
    """How much of each document occurs in the benchmark ``items``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored. Words are runs of a-z, 0-9 and characters beyond ASCII after lower-casing A-Z. A
    phrase is ``length`` consecutive words of an item; an item of fewer words is one phrase.

    Returns one row per row of ``docs``: ``doc_id, n_words, n_hit`` (words inside any occurrence of a
    phrase), ``items`` (sorted ids of the items whose phrases occur) and ``near_items`` (ids of those
    whose phrases occur exactly or with their rarest words displaced by up to ``slack`` words).
    Null, empty and wordless texts have no words and no hits; items like that match nothing. Items
    that share an id are one item. An empty table on either side gives no hits.
    """
    phrases = staged(benchmark_phrases(items, length), "benchmark-phrases")
    distinct = phrases.dropDuplicates(["phrase"])
    terms = distinct.select(F.explode("terms").alias("term")).distinct()
    anchors = staged(_anchors(distinct, term_counts(docs, terms)), "phrase-anchors")
    index = staged(index_terms(docs, anchors.select("term").distinct()), "anchor-postings")
    meetings = staged(_meetings(index, anchors, slack), "anchor-meetings")
    exact = staged(_confirmed(docs, meetings), "phrase-occurrences")
    owners = phrases.select("phrase", "item_id").distinct()

    def named(found: DataFrame, name: str) -> DataFrame:
        return found.join(owners, "phrase").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias(name))

    whole = named(exact.select("row", F.explode("phrases").alias("phrase")), "items")
    near = named(meetings.select("row", "phrase").distinct(), "near_items")
    none = F.array().cast("array<string>")
    return (
        index.select("row", "n_words").join(exact.select("row", "n_hit"), "row", "left")
        .join(whole, "row", "left").join(near, "row", "left")
        .select("row.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
    )
