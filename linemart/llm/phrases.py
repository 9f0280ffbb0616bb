"""Mining collocations: phrases whose words occur together far more often than apart.

Two passes over the texts. The first finds out which phrases may be frequent: the hashes of all
phrases are dealt by their leading bits, and each part keeps a Misra-Gries summary, which holds a
bounded number of counters and lowers all of them when there are too many. A part with m
occurrences keeps more than m / threshold counters, so all decrements together stay below the
threshold and every frequent phrase survives. Summaries of single slices of text merge in any
order. The second pass counts the survivors exactly, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemart.llm.bit_filter import build_filter, leading_bits, may_hold
from linemart.llm.store import staged, text_slices
from linemart.llm.words import Words, mix, scan_words

LONGEST = 4
LEAST_COUNT = 30
KEEP = 2000
#: A phrase is left out if a longer one that holds it has this share of its occurrences, in percent.
ABSORBED_FROM = 80
UNKNOWN_LANGUAGE = "und"

_ENDS = b".,;:!?\n\x0b\x0c\r"
_SEPARATORS = _ENDS + b" \t"
_IS_END = np.isin(np.arange(256), np.frombuffer(_ENDS, np.uint8))
_PLAIN = bytes(0x20 if b in _SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Counters that one part of the hashes is meant to need; the number of parts follows from it.
PART_COUNTERS = 1 << 18
#: Summaries are merged whenever this many counters wait.
WAITING_COUNTERS = 1 << 20
MOST_PART_BITS = 24


def _phrases(words: Words, languages: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of words, hashes with the language, first words) of all runs of 1 to LONGEST words.

    No punctuation and no line end interrupts a run.
    """
    piece = np.cumsum(_IS_END[words.buffer], dtype=np.int32)[words.starts]
    seeds = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(languages)}
    seed = np.array([seeds[lang] for lang in languages], dtype=np.uint64)
    run = mix(words.hashes + np.repeat(seed, np.diff(words.bounds)))
    yield 1, run, np.arange(len(run))
    for n in range(2, LONGEST + 1):
        run = mix(run[:-1] * _STEP + words.hashes[n - 1 :])
        whole = np.flatnonzero(piece[n - 1 :] == piece[: len(run)])
        yield n, run[whole], whole


def _planes(values: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then their next ones and so on; high bytes, mostly zero, compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def merge_counters(cells: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Add up the counters of equal cells; with more than ``capacity`` of them, lower all by the next largest.

    Returns the remaining cells (sorted), their counters and by how much they were lowered.
    """
    order = np.argsort(cells, kind="stable")
    cells, counts = cells[order], counts[order]
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
    cells, counts = cells[starts], np.add.reduceat(counts, starts) if len(starts) else counts
    if len(cells) <= capacity:
        return cells, counts, 0
    lowered = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    left = counts > lowered
    return cells[left], counts[left] - lowered, lowered


class _Summary:
    """The Misra-Gries summary of one part, for a known number of occurrences."""

    def __init__(self, mass: int, least: int):
        self.capacity, self.least, self.lowered = mass // max(least - 1, 1) + 1, least, 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, cells: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((cells, counts))
        if sum(len(c) for c, _ in self.waiting[1:]) > WAITING_COUNTERS:
            self._merge()

    def _merge(self) -> None:
        cells, counts, lowered = merge_counters(*map(np.concatenate, zip(*self.waiting)), self.capacity)
        self.lowered += lowered
        self.waiting = [(cells, counts)]

    def survivors(self) -> np.ndarray:
        """All cells that may have reached the least count."""
        self._merge()
        cells, counts = self.waiting[0]
        return cells[counts + self.lowered >= self.least]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))


def _survivors(texts: DataFrame, least: int, part_counters: int) -> np.ndarray:
    """The bit map of all phrases that may occur ``least`` times."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes two bytes with its separator, and LONGEST phrases at most begin with it.
    needed = size // 2 * LONGEST // max(least - 1, 1) // part_counters
    bits = min(needed.bit_length(), MOST_PART_BITS)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = scan_words(batch["text"].to_pylist(), _SEPARATORS)
            for _, keys, _ in _phrases(words, batch["lang"].to_pylist()):
                cells, counts = np.unique(keys >> np.uint64(32 - bits), return_counts=True)
                parts, starts = np.unique(cells >> np.uint64(32), return_index=True)
                own = [slice(a, b) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(cells)])]
                low, none = cells.astype(np.uint32), [None] * len(own)
                masses = np.add.reduceat(counts, starts) if len(starts) else counts
                # A part's masses sort before its counters, so its capacity is known when they arrive.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(parts, 2).astype(np.int64)), pa.array(np.concatenate([masses, 0 * masses])),
                     pa.array(none + [_planes(np.diff(low[s], prepend=np.uint32(0))) for s in own], pa.binary()),
                     pa.array(none + [_planes(counts[s]) for s in own], pa.binary())],
                    names=["part", "mass", "gaps", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def places() -> pa.RecordBatch:
            cells = (np.uint64(part) << np.uint64(32)) + summary.survivors()
            return pa.RecordBatch.from_arrays(
                [pa.array(np.unique(leading_bits(cells << np.uint64(32 - bits))).astype(np.int64))], names=["place"])

        for batch in batches:
            for row in range(batch.num_rows):
                here, added, gaps, counts = (batch.column(k)[row].as_py() for k in range(4))
                if here != part:
                    if summary:
                        yield places()
                    part, mass, summary = here, 0, None
                mass += added
                if gaps is not None:
                    summary = summary or _Summary(mass, least)
                    summary.add(np.cumsum(_from_planes(gaps), dtype=np.uint32), _from_planes(counts).astype(np.int64))
        if summary:
            yield places()

    summaries = texts.mapInArrow(summarise, "part long, mass long, gaps binary, counts binary")
    return build_filter(summaries.repartition("part").sortWithinPartitions("part", F.col("gaps").isNotNull()).mapInArrow(
        merge, "place long"))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, part_counters: int = PART_COUNTERS) -> DataFrame:
    """Exact occurrences of all phrases of 1 to LONGEST words that occur ``least`` times in a language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Words are whatever lies between
    white space and ``.,;:!?``, with A-Z lower-cased; no phrase crosses one of these marks or a line
    end. Null texts count as empty and null languages as ``und``. Returns ``lang, phrase, size,
    count``, with the words joined by one space. The empty phrase of size 0 counts all words.
    """
    texts = _texts(docs)
    survivors = docs.sparkSession.sparkContext.broadcast(_survivors(texts, least, part_counters))

    names = ["lang", "phrase", "size", "count"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            languages = batch["lang"].to_pylist()
            words = scan_words(batch["text"].to_pylist(), _SEPARATORS)
            plain, ends = words.buffer.tobytes().translate(_PLAIN), np.append(words.starts, len(words.buffer))
            per_text = np.diff(words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([""] * len(per_text), pa.string()), pa.array(0 * per_text, pa.int32()),
                 pa.array(per_text)], names=names)
            for size, keys, first in _phrases(words, languages):
                likely = np.flatnonzero(may_hold(survivors.value, keys))
                _, at, counts = np.unique(keys[likely], return_index=True, return_counts=True)
                first = first[likely[at]]
                phrases = [b" ".join(plain[a:b].split()).decode("utf-8", "replace")
                           for a, b in zip(ends[first].tolist(), ends[first + size].tolist())]
                owner = np.searchsorted(words.bounds, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(owner)), pa.array(phrases, pa.string()),
                     pa.array(np.full(len(phrases), size, np.int32)), pa.array(counts)], names=names)

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, count long")
    totals = counted.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))
    return totals.where((F.col("count") >= least) | (F.col("size") == 0))


def _part(first, count):
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, keep: int = KEEP,
                 part_counters: int = PART_COUNTERS) -> DataFrame:
    """The ``keep`` strongest collocations of each language.

    A phrase of two words or more is cut in two where its parts are most common by themselves. With
    ``a`` occurrences of the phrase and ``l`` and ``r`` of the parts, its score is two million times
    ``a / (l + r)``, rounded down: one million if the parts never occur apart. A phrase that mostly
    occurs within a longer one is left out. Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is
    the number of words of the language. A corpus without frequent phrases gives no rows. See
    ``phrase_counts`` for what counts as a word and for nulls.
    """
    counts = staged(phrase_counts(docs, least, part_counters), "phrase-counts")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    # From each longer phrase, all shorter ones of two words or more inside it.
    inside = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda k: _part(k, n))))
    longer = phrases.where("size > 2").select("lang", F.explode(inside).alias("phrase"), F.col("count").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    absorbed = F.expr(f"100BD * longer >= {ABSORBED_FROM}BD * count")
    own = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    cuts = own.select("lang", "phrase", "count", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "count", "cut", _part(F.lit(1), F.col("cut")).alias("left"),
                       _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
        cuts = cuts.join(part, ["lang", side])
    # Products may pass 64 bits, so they are decimals.
    score = F.expr("(2000000BD * cast(count as decimal(19,0))) div (cast(l as decimal(19,0)) + r)")
    best = cuts.groupBy("lang", "phrase", F.col("count").alias("a")).agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    words = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= keep).join(words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
