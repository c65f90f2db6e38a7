"""Runnable jobs over text tables: each takes a SparkSession and the folder that
holds them as `{folder}/{table}.parquet` and returns the job's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm import (
    best_fit,
    exact_dedup,
    licences,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    simhash,
    token_shards,
    toxicity,
    warc,
)

# Tokenizer files in the folder named by TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 percent alike."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle=4, percent=80)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages as read back from normalised archives."""
    return warc.archived_pages(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.scored_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.packed_pieces(table(spark, folder, "documents"), tokenizer)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen to meet target weights per domain, language and source."""
    return mixing.mixed_documents(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many documents repeat them."""
    return line_dedup.line_dedup_report(table(spark, folder, "documents"))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document."""
    return simhash.with_fingerprints(table(spark, folder, "documents").select("doc_id", F.col("text").alias("fingerprint")),
                                     ["fingerprint"])


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of token sequences in training order, as an index with one row per sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_shards.token_shards(table(spark, folder, "documents"), tokenizer)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, the largest doc_id of each staying."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"), keep="largest")


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts found in documents."""
    return licences.licence_matches(table(spark, folder, "documents"))


def best_fit_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the fewest sequences that best fit finds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    return best_fit.packed_places(table(spark, folder, "documents"), tokenizer)
