"""From raw documents to training sequences.

Documents of low quality go, then toxic ones, then near copies; the rest is mixed to target
weights and packed. Every stage reads what the one before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aidledger.llm.mixing import repeat_documents
from aidledger.llm.near_copies import keep_one_of_each
from aidledger.llm.packing import pack_documents
from aidledger.llm.quality import fit_quality, keep_good
from aidledger.llm.tables import read_corpus, stored
from aidledger.llm.toxicity import drop_toxic, fit_toxicity


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, fit_quality(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't compress like toxic text."""
    return drop_toxic(docs, fit_toxicity(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target."""
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
