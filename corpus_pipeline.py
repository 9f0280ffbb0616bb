"""The corpus pipeline: from raw documents to encoded, clean and distinct training text.

Every stage is a function of ``(spark, docs, root)`` and works on all that the stage before it kept.
Its result is written before the next stage reads it. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemart.llm.decontamination import PHRASE_WORDS, benchmark_overlap, word_count
from linemart.llm.exact_duplicates import drop_exact_duplicates
from linemart.llm.labelled import training_rows
from linemart.llm.near_duplicates import near_duplicate_groups
from linemart.llm.piece_codec import encode_documents
from linemart.llm.queries import table, tokenizer_file
from linemart.llm.store import staged
from linemart.llm.toxicity import drop_toxic, fit_toxicity

SHINGLE_WORDS = 5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``rejected``; rows without an id stay."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["_rejected"], "left_anti")


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels calls toxic."""
    return drop_toxic(docs, fit_toxicity(
        training_rows(docs, table(spark, root, "labels"), "toxic", folds=3, held_out=1)))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs, width=SHINGLE_WORDS, percent=80).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    An item too short for a passage, such as a name, also occurs in clean documents. It counts only
    where it makes up most of the document.
    """
    # Which item it is does not matter here, only its length, so items of one length share an id.
    items = table(spark, root, "benchmark").select(
        F.least(word_count(F.col("text")), F.lit(PHRASE_WORDS)).alias("item_id"), "text")
    leaked = F.exists("items", lambda n: (n.cast("int") >= PHRASE_WORDS) | (2 * n.cast("int") > F.col("n_words")))
    return _without(docs, benchmark_overlap(docs, items).where(leaked))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode what is left into SentencePiece ids."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
