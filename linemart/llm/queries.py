"""Corpus jobs: each applies one operator, with production parameters, to whole tables.

Every job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and returns one row per document
or page unless its docstring says otherwise. Tokenizer files are looked for in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemart.llm import quality, toxicity
from linemart.llm.decontamination import benchmark_overlap
from linemart.llm.exact_duplicates import exact_duplicate_groups
from linemart.llm.labelled import fold, training_rows, training_sample
from linemart.llm.licenses import license_notices
from linemart.llm.main_text import extract_main_text
from linemart.llm.near_duplicates import near_duplicate_groups
from linemart.llm.phrases import collocations
from linemart.llm.piece_codec import encode_documents
from linemart.llm.repeated_passages import drop_repeated_passages
from linemart.llm.sharding import assign_shards, shard_tree, with_new_region
from linemart.llm.token_counts import length_histogram

#: A classifier calls a document positive from this score on.
POSITIVE_FROM = 0.7
SHARDS = 8


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into SentencePiece ids and check that decoding gives it back."""
    return encode_documents(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles, transitively."""
    return near_duplicate_groups(table(spark, root, "documents"), width=2, percent=80)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find ten-word passages of benchmark items in the documents."""
    found = benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a third of the ids is held out of training."""
    docs = table(spark, root, "documents")
    sample = training_rows(docs, table(spark, root, "labels"), "toxic", folds=3, held_out=1)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= POSITIVE_FROM).cast("int").alias("predicted"), "offending")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Name, for every document, the one that stays of all with the same text."""
    return exact_duplicate_groups(table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """List the licenses that each document names."""
    return license_notices(table(spark, root, "documents"))


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens kept and documents cut for every context limit; one row per encoded length."""
    return length_histogram(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality; a quarter of the ids is held out of training."""
    docs = table(spark, root, "documents")
    sample = training_sample(docs, table(spark, root, "labels"), "quality", folds=4, held_out=2)
    scored = quality.score_documents(docs, quality.fit_quality(sample["text"].tolist(), sample["label"].tolist()))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= POSITIVE_FROM).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(table(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of eight shards by its id, and again with a ninth."""
    tree = shard_tree(SHARDS)
    placed = assign_shards(table(spark, root, "documents"), tree, with_new_region(tree, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document holds already."""
    kept = drop_repeated_passages(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
