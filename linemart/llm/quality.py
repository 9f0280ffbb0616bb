"""Document quality by a factorisation machine.

A document's features are its distinct words, hashed, statistics of its structure, and its lengths.
Every feature has a weight and a short vector; two features interact by the product of their vectors.
All pairs together cost no more than one pass over the features, since the sum over pairs is half
the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.llm.store import text_slices
from linemart.llm.words import PUNCTUATION, WHITE_SPACE, hashed_words, scan_words, shingle_sets

WORD_BUCKETS = 1 << 14
FACTORS = 8
#: Share of each of these byte classes in a text.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'", b"!?", b"|<>{}[]=/\\_", b"@#$%^&*~+", b"\n", b" \t")
SLICE_TEXTS = 500


class QualityModel(NamedTuple):
    """Parameters of the machine; structure features come first, then the word buckets."""

    centre: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


class Features(NamedTuple):
    """Structure statistics of each text, and its words' buckets from ends[i] up to ends[i + 1]."""

    structure: np.ndarray
    buckets: np.ndarray
    ends: np.ndarray


def text_features(texts: Sequence[str | None]) -> Features:
    """The features of some texts; a text without words has only its structure."""
    words = scan_words(texts, PUNCTUATION)
    sets, ends = shingle_sets(words.hashes, words.bounds, 1)
    size = np.diff(words.offsets).astype(np.float64)  # one more than the bytes of the text
    columns = [np.log(size)]
    for members in BYTE_CLASSES:
        inside = np.isin(np.arange(256), np.frombuffer(members, np.uint8))
        columns.append(np.add.reduceat(inside[words.buffer], words.offsets[:-1], dtype=np.int64) / size)
    tokens, token_bounds = hashed_words(texts, WHITE_SPACE)
    count = np.maximum(np.diff(token_bounds), 1)
    same = np.append(tokens[1:] == tokens[:-1], False)
    repeats = np.append(0, np.cumsum(same))
    lines, line_bounds = hashed_words(texts, b"\n")
    distinct_lines = np.diff(shingle_sets(lines, line_bounds, 1)[1])
    columns += [
        np.log(size / count),  # length of a word
        (repeats[token_bounds[1:]] - repeats[token_bounds[:-1]]) / count,
        np.diff(ends) / np.maximum(np.diff(words.bounds), 1),
        np.log(count / np.maximum(np.diff(line_bounds), 1)),  # words in a line
        distinct_lines / np.maximum(np.diff(line_bounds), 1),
    ]
    return Features(np.stack(columns, axis=1), (sets >> np.uint64(50)).astype(np.int64) % WORD_BUCKETS, ends)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each text's rows, also for texts without any."""
    total = np.zeros((len(ends) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(ends) > 0)
    if len(filled):
        total[filled] = np.add.reduceat(values, ends[:-1][filled], axis=0)
    return total


def _forward(model: QualityModel, features: Features) -> tuple[np.ndarray, ...]:
    """(score before the logistic, structure inputs, value of a word, sums of the vectors)."""
    fixed = np.clip((features.structure - model.centre) / model.scale, -5, 5)
    split = fixed.shape[1]
    value = 1 / np.sqrt(np.maximum(np.diff(features.ends), 1))
    word_vectors = model.vectors[split:][features.buckets]
    totals = fixed @ model.vectors[:split] + value[:, None] * _sums(word_vectors, features.ends)
    squares = fixed**2 @ model.vectors[:split] ** 2 + value[:, None] ** 2 * _sums(word_vectors**2, features.ends)
    linear = fixed @ model.weights[:split] + value * _sums(model.weights[split:][features.buckets], features.ends)
    return model.bias + linear + 0.5 * (totals**2 - squares).sum(axis=1), fixed, value, totals


def score_quality(texts: Sequence[str | None], model: QualityModel) -> np.ndarray:
    """The chance, from 0 to 1, that each text is of good quality."""
    return 1 / (1 + np.exp(-np.clip(_forward(model, text_features(texts))[0], -30, 30)))


def fit_quality(texts: Sequence[str | None], good: Sequence[int], epochs: int = 30, batch: int = 200) -> QualityModel:
    """Learn the machine from labelled texts by stochastic gradient steps of adapted size."""
    label = np.asarray(good, dtype=np.float64)
    parts = [text_features(texts[at : at + SLICE_TEXTS]) for at in range(0, len(label), SLICE_TEXTS)]
    split = len(BYTE_CLASSES) + 6
    random = np.random.default_rng(7)
    size = split + WORD_BUCKETS
    if not parts:
        return QualityModel(np.zeros(split), np.ones(split), 0.0, np.zeros(size), np.zeros((size, FACTORS)))
    structure = np.concatenate([p.structure for p in parts])
    words = [w for p in parts for w in np.split(p.buckets, p.ends[1:-1])]
    rate = np.clip(label.mean(), 0.001, 0.999)
    bias, weights = np.array([np.log(rate / (1 - rate))]), np.zeros(size)
    vectors = random.normal(0, 0.01, (size, FACTORS))
    centre, scale = structure.mean(axis=0), structure.std(axis=0) + 1e-3
    past = [np.full(1, 1e-6), np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)]
    for _ in range(epochs):
        order = random.permutation(len(label))
        for rows in np.split(order, range(batch, len(order), batch)):
            own = [words[r] for r in rows]
            features = Features(structure[rows], np.concatenate(own), np.cumsum([0, *map(len, own)]))
            model = QualityModel(centre, scale, float(bias[0]), weights, vectors)
            score, fixed, value, totals = _forward(model, features)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label[rows]) / len(rows)
            owner = np.repeat(np.arange(len(rows)), np.diff(features.ends))
            each = (error * value)[owner]
            slope_w = 1e-4 * weights
            slope_w[:split] += fixed.T @ error
            slope_w[split:] += np.bincount(features.buckets, weights=each, minlength=WORD_BUCKETS)
            slope_v = 1e-4 * vectors
            slope_v[:split] += fixed.T @ (error[:, None] * totals) - (fixed**2).T @ error[:, None] * vectors[:split]
            pushed = each[:, None] * (totals[owner] - value[owner, None] * vectors[split:][features.buckets])
            for k in range(FACTORS):
                slope_v[split:, k] += np.bincount(features.buckets, weights=pushed[:, k], minlength=WORD_BUCKETS)
            for parameter, slope, seen in zip((bias, weights, vectors), (error.sum(keepdims=True), slope_w, slope_v), past):
                seen += slope**2
                parameter -= 0.05 * slope / np.sqrt(seen)
    return QualityModel(centre, scale, float(bias[0]), weights, vectors)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null counts as empty; an empty
    text is scored by its structure alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = score_quality(batch["text"].to_pylist(), sent.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    kept = docs.select("doc_id", F.col("text").cast("string"))
    return kept.mapInArrow(score, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, score double")
