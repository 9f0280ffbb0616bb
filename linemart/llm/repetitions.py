"""Finding periodic runs: stretches of a text that repeat one sequence of words over and over.

In a run of period p, the suffixes of the text that begin at its start and p words later agree on all
but p words of the run, and no suffix between them agrees as far. So suffixes are united into classes,
those with the longest common prefix first, and each class keeps its positions in order. When two
classes meet, every position that gets a new neighbour at most the common prefix away seeds a run.
This finds each run once, and no stretch that is not one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.llm.store import text_slices

LEAST_WORDS = 12


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(all suffixes in order, the rank of each position), by sorting ever longer prefixes."""
    rank, length, n = ids.astype(np.int64), 1, len(ids)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.append(False, ordered[1:] != ordered[:-1])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if new[1:].all():
            return order, rank
        length *= 2


def _common_prefixes(ids: list[int], order: list[int], rank: list[int]) -> list[int]:
    """For each rank from 1 on, how many words the suffix shares with the one ranked before it."""
    common, length, n = [0] * len(ids), 0, len(ids)
    for position, place in enumerate(rank):
        if place == 0:
            length = 0
            continue
        other = order[place - 1]
        end = n - max(position, other)
        while length < end and ids[position + length] == ids[other + length]:
            length += 1
        common[place] = length
        length -= length > 0
    return common


def _seeds(order: list[int], common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(position, distance to the next one, common prefix) of newly adjacent positions that close."""
    places = np.flatnonzero(common >= least)
    places = places[np.argsort(-common[places], kind="stable")]
    # A class is a range of ranks; its set is found from both ends of the range.
    sets: dict[int, list[int]] = {}
    far: dict[int, int] = {}
    for place, shared in zip(places.tolist(), common[places].tolist()):
        low, high = far.pop(place - 1, place - 1), far.pop(place, place)
        left, right = sets.pop(low, None) or [order[low]], sets.pop(place, None) or [order[place]]
        if len(left) < len(right):
            left, right = right, left
        slots = [bisect_left(left, position) for position in right]
        for k, (position, slot) in enumerate(zip(right, slots)):
            if slot and (k == 0 or slots[k - 1] < slot) and position - left[slot - 1] <= shared:
                yield left[slot - 1], position - left[slot - 1], shared
            if slot < len(left) and (k + 1 == len(right) or slots[k + 1] > slot) and left[slot] - position <= shared:
                yield position, left[slot] - position, shared
        if len(right) * 8 < len(left):
            for position, slot in zip(reversed(right), reversed(slots)):
                left.insert(slot, position)
        else:
            left = sorted(left + right)
        sets[low], far[low], far[high] = left, high, low


def periodic_runs(words: list, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a word list as rows of (start, length, period), by start and then period.

    A run repeats its smallest period at least twice, has ``least_words`` words or more, and no
    neighbouring word continues it.
    """
    # Both suffixes of a run share at least half of it.
    half = (least_words + 1) // 2
    nothing = np.empty((0, 3), np.int64)
    if len(words) < max(least_words, 2):
        return nothing
    numbers: dict = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    if len(numbers) == len(words):
        return nothing
    window, mask = ids[: len(ids) - half + 1].astype(np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for k in range(1, half):
        window = window * mask + ids[k : len(ids) - half + 1 + k].astype(np.uint64)
    window.sort()
    if not (window[1:] == window[:-1]).any():
        return nothing
    order, rank = _suffixes(ids)
    places = order.tolist()
    common = np.array(_common_prefixes(ids.tolist(), places, rank.tolist()), dtype=np.int64)
    seeds = np.array([*_seeds(places, common, half)], dtype=np.int64).reshape(-1, 3)
    start, period, length = seeds[:, 0], seeds[:, 1], seeds[:, 2] + seeds[:, 1]
    # Where the word before agrees too, another pair of positions seeds the same run from its start.
    first = (start == 0) | (ids[start - 1] != ids[start + period - 1])
    runs = np.stack([start, length, period], axis=1)[first & (length >= least_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay if each run keeps its first period only."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every row of ``docs``, and its text without the repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are separated by white
    space (space, tab to carriage return). Returns ``doc_id``, ``runs`` (start, length and period of
    each in words, by start and then period) and ``collapsed``, the words outside of repeats joined by
    one space. A null, empty or blank text has no runs and an empty collapsed text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in text_slices(batches):
            found, collapsed = [], []
            for text in batch["text"].to_pylist():
                words = (text or "").encode("utf-8", "replace").split()  # splits at exactly this white space
                runs = periodic_runs(words, least_words)
                if len(runs):
                    words = [words[k] for k in np.flatnonzero(without_repeats(len(words), runs)).tolist()]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
                collapsed.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, kind), pa.array(collapsed, pa.string())],
                names=["doc_id", "runs", "collapsed"])

    kept = docs.select("doc_id", F.col("text").cast("string"))
    doc_id = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(
        find, f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one and digests of all runs and of the collapsed text.

    Of runs with equal length, the first counts, then the one with the smallest period. Without a run
    its four columns are null.
    """
    order = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return repeated_runs(docs).withColumn("best", order).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
