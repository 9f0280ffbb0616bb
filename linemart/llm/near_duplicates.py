"""Near duplicates by one-permutation hashing, verified on whole shingle sets.

Each document's set of word shingles is hashed once. The hash range is cut into bins and every
bin keeps its least value; empty bins borrow from a filled bin chosen by the bin's own sequence
of random probes, so that equal sets borrow alike and similar sets mostly do. Runs of bins form
bands, and documents that agree on a whole band share a bucket.

Buckets yield star-shaped candidate edges: one centre is compared with the members that are not
yet in its component, then leaves the bucket. Once a bucket holds a single component nothing is
left to compare, so a group of thousands of copies costs about one comparison for each copy
rather than one for each pair, and still no link between components is missed.

A crowded bucket that its first centre leaves open holds documents that are alike, yet not alike
enough. They are dealt anew by how they differ from that centre: two of them can only be similar if
they share some of these differences, and rarely do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemart.llm.store import staged, text_slices
from linemart.llm.words import WHITE_SPACE, hashed_words, mix, shingle_sets
from linemart.operators.graph import connected_components

#: 32 bands of 5 bins: two documents of similarity 0.8 share none with a chance of 3 in a million.
BANDS, ROWS = 32, 5
PROBES = 256
#: Longs of the parity sketch that rules out most dissimilar pairs before their sets are compared.
SKETCH = 8
#: Buckets with more members than this are dealt anew after their first centre; in smaller ones a
#: look at the sketches of all pairs costs less.
CROWD = 1000
_SKETCH_FIELDS = [f"s{k}" for k in range(SKETCH)]
_STEP = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _probes(bins: int) -> np.ndarray:
    """For each attempt and bin, the bin to borrow from; then the bins to the right in turn."""
    seeds = np.arange(PROBES * bins, dtype=np.uint64).reshape(PROBES, bins)
    drawn = (mix((seeds + np.uint64(1)) * _STEP) >> np.uint64(33)) % np.uint64(bins)
    right = (np.arange(bins) + np.arange(1, bins)[:, None]) % bins
    return np.concatenate([drawn.astype(np.int64), right])


def bin_minima(sets: np.ndarray, ends: np.ndarray, bins: int) -> np.ndarray:
    """(texts, bins) least hash in each bin, densified; a text without shingles has zeros.

    ``sets`` holds each text's sorted distinct hashes, so a bin's first hash is its least.
    """
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts), np.diff(ends))
    slot = owner * bins + (((sets >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
    first = np.append(True, slot[1:] != slot[:-1])[: len(slot)]
    least = np.zeros(texts * bins, dtype=np.uint64)
    filled = np.zeros(texts * bins, dtype=bool)
    least[slot[first]] = sets[first]
    filled[slot[first]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(ends) > 0, bins))
    for probe in _probes(bins):
        if not len(empty):
            break
        donor = empty - empty % bins + probe[empty % bins]
        found = filled[donor]
        least[empty[found]] = least[donor[found]]
        empty = empty[~found]
    return least.reshape(texts, bins)


def band_keys(least: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """(texts, bands) bucket keys: one hash over a band's bins and the band's number."""
    grouped = least.reshape(len(least), bands, -1)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64) * _STEP), grouped.shape[:2])
    for k in range(grouped.shape[2]):
        keys = mix(keys * _STEP + grouped[:, :, k])
    return keys


def parity_sketches(sets: np.ndarray, ends: np.ndarray, longs: int = SKETCH) -> np.ndarray:
    """(texts, longs) bits, each telling whether an odd number of the text's hashes falls on it.

    A hash that two sets share changes the same bit in both, so their sketches differ in no more bits
    than the sets differ in hashes.
    """
    bits = longs * 64
    at = np.repeat(np.arange(len(ends) - 1), np.diff(ends)) * bits + (sets % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(at, minlength=(len(ends) - 1) * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(-1, longs)


def _sketches_allow(percent: int) -> F.Column:
    """Whether ``sketch`` and ``own_sketch`` differ by no more than similar sets of these sizes do."""
    differing = (F.bit_count(F.col(f"sketch.{s}").bitwiseXOR(F.col(f"own_sketch.{s}"))) for s in _SKETCH_FIELDS)
    apart = sum(differing, F.lit(0))
    return apart * (100 + percent) <= (F.col("size") + F.col("extent")) * (100 - percent)


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, its sketch, and its bucket keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, ends = shingle_sets(*hashed_words(batch["text"].to_pylist(), WHITE_SPACE), width)
            keys = band_keys(bin_minima(sets, ends, BANDS * ROWS)).view(np.int64)
            totals = np.zeros((2, len(sets) + 1), dtype=np.uint64)
            np.cumsum([mix(sets), mix(sets ^ _STEP)], axis=1, out=totals[:, 1:])
            digest = (totals[:, ends[1:]] - totals[:, ends[:-1]]).view(np.int64)
            sketch = parity_sketches(sets, ends)
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(ends)), pa.array(digest[0]), pa.array(digest[1]),
                 pa.StructArray.from_arrays([pa.array(sketch[:, k]) for k in range(SKETCH)], _SKETCH_FIELDS),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "sketch", "buckets"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        profile, "doc_id long, n_shingles long, digest_a long, digest_b long, "
        f"sketch struct<{', '.join(f'{s}: long' for s in _SKETCH_FIELDS)}>, buckets array<long>")


def _whole_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the documents named in ``nodes``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, ends = shingle_sets(*hashed_words(batch["text"].to_pylist(), WHITE_SPACE), width)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sets.view(np.int64)))],
                names=["node", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).join(
        nodes, "node", "left_semi")
    return wanted.mapInArrow(hashed, "node long, shingles array<long>")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared, union``: how many shingles the whole sets of each pair share, and hold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"),
                (F.size("left") + F.size("right")).alias("both"))
        .select("a", "b", "shared", (F.col("both") - F.col("shared")).alias("union"))
    )


def _candidates(members: DataFrame, centres: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(pairs to compare, this round's centres by bucket).

    Centres come from the components with the fewest members in the bucket, so that a few
    stragglers are compared with a large component rather than the other way round. Distance, one
    less the similarity, obeys the triangle inequality: two members whose distances from the
    bucket's first centre differ by more than the allowed distance cannot be similar.
    """
    share = members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("share"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("share", "node"))
    chosen = (
        members.join(share, ["bucket", "label"])
        .withColumn("rank", rank).where(F.col("rank") <= centres)
        .select("bucket", F.col("node").alias("centre"), F.col("label").alias("own"),
                F.col("size").alias("extent"), F.col("sketch").alias("own_sketch"),
                F.col("least").alias("own_least"), F.col("most").alias("own_most"))
    )
    near_size = F.least("size", "extent") * 100 >= F.greatest("size", "extent") * percent
    apart = F.greatest(F.col("least") - F.col("own_most"), F.col("own_least") - F.col("most"))
    pairs = (
        members.join(chosen, "bucket")
        .where((F.col("label") != F.col("own")) & near_size & (apart * 100 <= 100 - percent + 1e-6)
               & _sketches_allow(percent))
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct()
    )
    return pairs, chosen.select("bucket", "centre", "extent")


def _measured(members: DataFrame, centres: DataFrame, compared: DataFrame) -> DataFrame:
    """Members with the least and most possible distance from their bucket's centre.

    Pairs that were not compared differ too much in size, which gives the least distance.
    """
    placed = members.drop("least", "most").join(centres, "bucket").withColumn(
        "a", F.least("node", "centre")).withColumn("b", F.greatest("node", "centre"))
    known = 1 - F.col("shared") / F.col("union")
    by_size = 1 - F.least("size", "extent") / F.greatest("size", "extent")
    return placed.join(compared, ["a", "b"], "left").select(
        "bucket", "node", "size", "sketch", "label", F.coalesce(known, by_size).alias("least"),
        F.coalesce(known, F.lit(1.0)).alias("most"))


def _open_buckets(members: DataFrame) -> DataFrame:
    """Members of the buckets that still hold more than one component."""
    several = members.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi")
    return members.join(several.select("bucket"), "bucket", "left_semi")


def _split_by_difference(members: DataFrame, centres: DataFrame, sets: DataFrame, percent: int,
                         crowd: int) -> DataFrame:
    """Deal the members of crowded buckets anew, by their differences from the bucket's centre.

    A member's differences are the shingles that only it or only the centre C has. Let x lack r(x) of
    C's shingles and add a(x). Then x and y are similar only if they share at least
    ``(100 r(x) + 100 r(y) + percent (a(x) + a(y)) - (100 - percent) |C|) / (100 + percent)``
    differences, and this is positive unless both are similar to C and so in one component already.
    With all differences in one order, rarest first, such a pair shares one among the first
    ``differences - least shared + 1`` of each. A member joins one bucket for each of those.
    """
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd)
    placed = members.join(crowded.join(centres, "bucket").select("bucket", "centre", "extent"), "bucket").drop(
        "bucket").dropDuplicates(["centre", "node"])
    of_centre = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("left"))
    differing = placed.join(of_centre, "centre").join(sets, "node").select(
        "centre", "node", "size", "sketch", "label", "least", "most", "extent",
        F.array_except("left", "shingles").alias("lacks"), F.array_except("shingles", "left").alias("adds"))
    own = 100 * F.size("lacks") + percent * F.size("adds")
    spare = (100 - percent) * F.col("extent")
    shared = F.greatest(F.ceil(F.when(own > spare, own - spare).otherwise(own + 1) / (100 + percent)), F.lit(1))
    differences = staged(
        differing.withColumn("first", F.size("lacks") + F.size("adds") - shared + 1).where("first > 0").select(
            "centre", "node", "size", "sketch", "label", "least", "most", "first",
            F.concat("lacks", "adds").alias("differences")),
        "centre-differences")
    single = differences.select("centre", "node", F.explode("differences").alias("difference"))
    common = single.groupBy("centre", "difference").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    # Differences of one member alone come first in the order and need no bucket.
    ordered = single.join(common, ["centre", "difference"]).groupBy("centre", "node").agg(
        F.array_sort(F.collect_list(F.struct("uses", "difference"))).alias("common"))
    places = F.col("first") - F.size("differences") + F.size("common")
    dealt = differences.join(ordered, ["centre", "node"]).where(places > 0).select(
        "centre", "node", "size", "sketch", "label", "least", "most",
        F.explode(F.slice("common", F.lit(1), places)).alias("d"))
    columns = ["node", "size", "sketch", "label", "least", "most"]
    return members.join(crowded.select("bucket"), "bucket", "left_anti").select("bucket", *columns).unionByName(
        dealt.select(F.xxhash64("centre", "d.difference").alias("bucket"), *columns))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          crowd: int = CROWD) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar, transitively.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are separated by
    white space, A-Z is lower-cased. Returns ``doc_id, n_shingles, component_id, kept`` with one
    row per input row: the group is named by its smallest id, and that document is kept.

    A text of fewer words has one shingle; null, empty and blank texts have none and form groups
    of their own. Rows that share an id are one document. A row without an id joins no group: its
    component is null and it is kept. An empty table gives an empty result. ``crowd`` (see ``CROWD``)
    affects the speed, not the result.
    """
    profiles = staged(_profiles(docs, width), "shingle-profiles")
    filled = profiles.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    digest = ["digest_a", "digest_b"]
    firsts = filled.groupBy(*digest).agg(F.min("doc_id").alias("node"))
    labelled = filled.join(firsts, digest)
    buckets = labelled.where(F.col("doc_id") == F.col("node")).select(
        "node", F.col("n_shingles").alias("size"), "sketch", F.explode("buckets").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
    members = staged(
        buckets.join(crowded.select("bucket"), "bucket", "left_semi").select(
            "bucket", "node", "size", "sketch", F.col("node").alias("label"),
            F.lit(0.0).alias("least"), F.lit(1.0).alias("most")),
        "shared-buckets")
    nodes = members.select("node").distinct()
    sets = staged(_whole_sets(docs, nodes, width), "shingle-sets")
    links, seen, labels, centres = None, None, None, 1
    while not members.isEmpty():
        pairs, chosen = _candidates(members, centres, percent)
        chosen = staged(chosen, "bucket-centres")
        pairs = pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti")
        compared = staged(_compared(pairs, sets), "compared-pairs")
        found = compared.where(F.col("shared") * 100 >= F.col("union") * percent).select("a", "b")
        opening = links is None
        if opening:
            members, links, seen = _measured(members, chosen, compared), found, compared.select("a", "b")
        else:
            links, seen = links.unionByName(found), seen.unionByName(compared.select("a", "b"))
        labels = staged(connected_components(links, nodes, "a", "b"), "group-labels")
        done = chosen.select("bucket", F.col("centre").alias("node"))
        relabelled = members.join(done, ["bucket", "node"], "left_anti").drop("label").join(labels, "node")
        members = staged(_open_buckets(relabelled), "shared-buckets")
        if opening:
            split = _split_by_difference(members, chosen, sets, percent, crowd)
            members = staged(_open_buckets(split), "split-buckets")
        centres *= 16
    same_text = firsts if labels is None else firsts.join(labels, "node", "left")
    group = F.col("node") if labels is None else F.coalesce("label", "node")
    groups = same_text.select(*digest, group.alias("group"))
    empty = F.col("n_shingles") == 0
    component = F.when(F.col("doc_id").isNotNull(), F.when(empty, F.col("doc_id")).otherwise(F.col("group")))
    return (
        profiles.join(groups, digest, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
