"""Choosing the labelled documents that a classifier learns from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most this many labelled documents are learned from, whatever the size of the corpus.
TRAINING_DOCUMENTS = 6000


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id written as text (null ids fall in fold 0)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)), F.lit(0))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                  limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id, text, label`` (0 or 1) of up to ``limit`` labelled documents outside the held-out fold.

    The choice depends on a hash of the ids alone, so it is the same on every run.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (
        fold(F.col("doc_id"), folds) != held_out)).select("doc_id", F.col(label).alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id", F.lit(label)), "doc_id").limit(limit)
    # The broadcast has at most `limit` rows of two numbers.
    return docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    limit: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """The training rows in the driver's memory, ordered by id."""
    return training_rows(docs, labels, label, folds, held_out, limit).orderBy("doc_id", "text").toPandas()
