"""From raw documents to training sequences, as a chain of stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read again as the next stage's `docs`. All but the last return the columns
of the documents table. `folder` holds the tables as `{folder}/{table}.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from haulwise.llm import exact_dedup, jobs, mixing, near_dedup, packing, toxicity
from haulwise.llm.workspace import Workspace

# Target share of the crawl, and how often a document may be used to reach it.
CRAWL_SHARE = {("crawl",): 0.3}
EPOCHS = 4


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model = toxicity.train(docs, jobs.table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.distinct_documents(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, a similarity of 0.8 or more."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of the part that is short of its target repeated up to EPOCHS times."""
    return mixing.mix(docs, CRAWL_SHARE, share=None, epochs=EPOCHS).select("_row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`."""
    work, docs = Workspace(spark, "pipeline"), jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
