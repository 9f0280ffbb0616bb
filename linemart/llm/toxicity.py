"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's score comes from its words and, so that inflected forms count together, from the stems
of longer words. A document is toxic if any of its sentences is: its score is the noisy-or of one
background term and of what toxic words and stems add to it, so a text without them scores the same at
any length.
Training sees only the documents' labels and thereby learns which sentences must have caused them,
which then locates the offending sentences of any document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.llm.store import staged, text_slices
from linemart.llm.words import PUNCTUATION, Words, scan_words

FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6, 7, 8)
#: A feature is used if it divides toxic from clean documents by this many standard errors.
LEAST_EVIDENCE = 4.0
REJECT_FROM = 0.7
#: Bytes of text learned from or scored at a time; each takes some 30 bytes of memory.
SCORED_BYTES = 1 << 20
_ENDINGS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


class ToxicityModel(NamedTuple):
    """Weight of each hashed feature, and the log-odds of a document without any."""

    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentences of some texts in order, each with its text's number and byte range."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray  # the sentence of each word


def _features(words: Words) -> np.ndarray:
    """(1 + stems, words) feature numbers; 0 stands for none."""
    every = np.concatenate([words.hashes[None, :], words.stems])
    return (every >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _sentences(words: Words) -> Sentences:
    """Cut texts after full stops, question and exclamation marks and line ends.

    Every text has a last sentence, which may be empty; its end also ends the text.
    """
    cuts = np.flatnonzero(_ENDINGS[words.buffer]) + 1  # each text is followed by a line end
    owner = np.searchsorted(words.offsets, cuts - 1, side="right") - 1
    start = np.append(0, cuts[:-1])
    return Sentences(owner, start, cuts, np.searchsorted(cuts, words.starts, side="right"))


def _added(evidence: np.ndarray, bias: float) -> np.ndarray:
    """What sentences add to a document's -log chance of being clean; nothing without toxic evidence."""
    return np.maximum(np.logaddexp(0, bias + evidence) - np.logaddexp(0, bias), 0)


def _feature_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents, and how many toxic ones, have each feature; partial counts."""
    uses, bad = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int32)
    for batch in text_slices(batches, size=SCORED_BYTES):
        label = batch["label"].to_numpy()
        words = scan_words(batch["text"].to_pylist(), PUNCTUATION, STEM_BYTES)
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        seen = np.unique((text << FEATURE_BITS) + _features(words))
        feature = seen & ((1 << FEATURE_BITS) - 1)
        np.add.at(uses, feature, 1)
        np.add.at(bad, feature, label[seen >> FEATURE_BITS].astype(np.int32))
    used = np.flatnonzero(uses)
    for part in np.array_split(used, len(used) // 10_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(uses[part]), pa.array(bad[part])],
                                         names=["feature", "uses", "bad"])


def _telling_sentences(sample: DataFrame, useful: np.ndarray) -> DataFrame:
    """``doc_id, label, found`` of each document: the (sentence, position in ``useful``) of its features."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
        number[useful] = np.arange(len(useful))
        for batch in text_slices(batches, size=SCORED_BYTES):
            words = scan_words(batch["text"].to_pylist(), PUNCTUATION, STEM_BYTES)
            sentences, numbers = _sentences(words), number[_features(words)]
            row, column = np.nonzero(numbers >= 0)
            places = np.unique(sentences.word[column] * len(number) + numbers[row, column])
            sentence, feature = np.divmod(places, len(number))
            ends = np.searchsorted(sentences.owner[sentence], np.arange(batch.num_rows + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(sentence), pa.array(feature)], names=["sentence", "feature"])
            # Sentences are numbered within their slice; only which of them are the same matters.
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.ListArray.from_arrays(pa.array(ends), pairs)],
                names=["doc_id", "label", "found"])

    kinds = ", ".join(f"{c} {sample.schema[c].dataType.simpleString()}" for c in ("doc_id", "label"))
    return sample.mapInArrow(find, f"{kinds}, found array<struct<sentence: bigint, feature: bigint>>")


def fit_toxicity(sample: DataFrame, steps: int = 400) -> ToxicityModel:
    """Learn sentence scores from whole documents: rows of ``doc_id, text, label`` (0 or 1).

    Texts are read by tasks. The driver receives the features that tell toxic documents from clean
    ones, and where they occur.
    """
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    sample = staged(sample.select("doc_id", "text", "label"), "labelled-texts")
    count, rate = sample.agg(F.count("label"), F.avg("label")).first()
    if not count or rate in (0, 1):
        return ToxicityModel(weights, 5.0 if count and rate else -5.0)
    # Which features occur in more toxic documents than chance explains?
    totals = sample.mapInArrow(_feature_uses, "feature bigint, uses int, bad int").groupBy("feature").agg(
        F.sum("uses").alias("uses"), F.sum("bad").alias("bad"))
    evidence = (F.col("bad") - F.col("uses") * rate) / F.sqrt(F.col("uses") * (rate * (1 - rate)))
    telling = totals.where((F.col("feature") > 0) & (F.col("bad") >= 3) & (evidence >= LEAST_EVIDENCE))
    useful = np.sort(telling.select("feature").toArrow()["feature"].to_numpy())
    documents = _telling_sentences(sample, useful).orderBy("doc_id", "label", "found").toArrow()
    label = documents["label"].to_numpy().astype(np.float64)
    found = documents["found"].combine_chunks()
    sizes = found.value_lengths().to_numpy()
    sentence, feature = (found.flatten().field(k).to_numpy() for k in (0, 1))
    own, at = np.unique((np.repeat(np.arange(len(label)), sizes) << 40) + sentence, return_inverse=True)
    owner = own >> 40  # the document of each sentence with features
    w, bias = np.zeros(len(useful)), -6.0
    moments = np.zeros((2, len(useful) + 1))
    for step in range(1, steps + 1):
        evidence = np.bincount(at, weights=w[feature], minlength=len(owner))
        z = bias + evidence
        p, p_background = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-bias))
        clean = np.bincount(owner, weights=_added(evidence, bias), minlength=len(label))
        clean = np.maximum(clean + np.logaddexp(0, bias), 1e-9)  # -log of the chance of no toxic sentence
        push = np.where(label == 1, -1 / np.expm1(np.minimum(clean, 50)), 1.0)
        by_sentence = push[owner] * (evidence >= 0)
        slope = np.append(
            np.bincount(feature, weights=(by_sentence * p)[at], minlength=len(w)) + 0.3 * w,
            (by_sentence * (p - p_background)).sum() + push.sum() * p_background)
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        change = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w, bias = w - change[:-1], float(np.clip(bias - change[-1], -12, 0))
    weights[useful] = w
    return ToxicityModel(weights, bias)


def score_sentences(texts: Sequence[str | None], model: ToxicityModel) -> tuple[np.ndarray, Sentences, np.ndarray, Words]:
    """(score of each text, its sentences, their scores, its words)."""
    words = scan_words(texts, PUNCTUATION, STEM_BYTES)
    sentences = _sentences(words)
    told = model.weights[_features(words)].sum(axis=0, dtype=np.float64)
    evidence = np.bincount(sentences.word, weights=told, minlength=len(sentences.owner))
    clean = np.bincount(sentences.owner, weights=_added(evidence, model.bias), minlength=len(texts))
    clean += np.logaddexp(0, model.bias)
    return 1 - np.exp(-clean), sentences, 1 / (1 + np.exp(-model.bias - evidence)), words


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every row of ``docs`` and the sentences behind it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, score`` (0 to
    1) and ``offending``: the sentences with a score of 0.5 or more, each with its text and score.
    Null counts as empty, and an empty text has the score of any text without toxic words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SCORED_BYTES):
            total, sentences, own, words = score_sentences(batch["text"].to_pylist(), sent.value)
            found: list[list[dict]] = [[] for _ in total]
            for k in np.flatnonzero(own >= 0.5).tolist():
                text = words.buffer[sentences.start[k] : sentences.end[k]].tobytes().decode("utf-8", "replace")
                found[sentences.owner[k]].append({"sentence": text.strip(), "score": float(own[k])})
            kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total), pa.array(found, kind)], names=["doc_id", "score", "offending"])

    kept = docs.select("doc_id", F.col("text").cast("string"))
    doc_id = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(
        score, f"doc_id {doc_id}, score double, offending array<struct<sentence: string, score: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows of ``docs`` whose score is below ``reject_from``, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SCORED_BYTES):
            score = score_sentences(batch["text"].to_pylist(), sent.value)[0]
            yield batch.filter(pa.array(score < reject_from))

    return docs.mapInArrow(keep, docs.schema)
