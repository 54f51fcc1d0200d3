"""From raw documents to packed training sequences.

Each stage takes what the one before kept: documents in a known language, of good quality, one
of each group of near-duplicates, without the passages that an earlier document has, packed
into sequences of similar documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.chunk_dedup import cut_repeated_passages
from vitrine.llm.language_id import keep_known_languages
from vitrine.llm.near_duplicates import keep_one_of_each
from vitrine.llm.packing import WORD_LEVEL, pack_documents
from vitrine.llm.quality import keep_good_documents
from vitrine.sources.storage import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return keep_known_languages(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without heavy repetition that are no outliers in their language and source."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each passage staying only in the first that has it."""
    return cut_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_LEVEL))


STAGES = [
    ("language", identify_languages),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
