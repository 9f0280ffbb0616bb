"""Token counts of a corpus for every context limit, from one exact histogram of lengths.

Documents are counted by their encoded length. Running sums from the longest length down then give
for any limit, without another pass over the texts, how many documents exceed it and how many tokens
remain if every document is cut there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemart.llm.store import staged, text_slices

#: How byte-level vocabularies cut text into words before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    """One encoding for each worker process."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def encoded_lengths(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``length, documents``: partial counts of the documents of each encoded length."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for batch in text_slices(batches):
            lengths = [len(encoding.encode_ordinary(t or "")) for t in batch["text"].to_pylist()]
            length, documents = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(documents)], names=["length", "documents"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "length long, documents long")


def length_histogram(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row for each encoded length that occurs, with the answers for a context of that length.

    ``docs`` needs ``text``; other columns are ignored. Returns ``length, documents, tokens`` (of
    documents of that length), ``longer`` (documents beyond it), ``quantile`` (share of documents up
    to it), ``kept_tokens`` (tokens left if all documents are cut at this length) and
    ``corpus_tokens``. Null and empty texts have length 0. An empty table has no rows.

    The sums run over distinct lengths, of which there are at most as many as the longest document
    has tokens, however many documents there are.
    """
    counts = staged(
        encoded_lengths(docs, rank_file, pattern).groupBy("length").agg(F.sum("documents").alias("documents")),
        "length-histogram").withColumn("tokens", F.col("length") * F.col("documents"))
    beyond = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    longer = F.coalesce(F.sum("documents").over(beyond), F.lit(0))
    longer_tokens = F.coalesce(F.sum("tokens").over(beyond), F.lit(0))
    return counts.select(
        "length", "documents", "tokens", longer.alias("longer"), longer_tokens.alias("longer_tokens"),
        F.sum("documents").over(every).alias("all_documents"), F.sum("tokens").over(every).alias("corpus_tokens"),
    ).select(
        "length", "documents", "tokens", "longer",
        (1 - F.col("longer") / F.col("all_documents")).alias("quantile"),
        (F.col("corpus_tokens") - F.col("longer_tokens") + F.col("longer") * F.col("length")).alias("kept_tokens"),
        "corpus_tokens")
