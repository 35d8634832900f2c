"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that its
predecessor kept. ``run`` writes every result as Parquet under the shared
scratch folder and hands it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm.bpe import RANKS_FILE
from gatehouse.llm.exact_dedup import drop_duplicates
from gatehouse.llm.near_dedup import drop_near_duplicates
from gatehouse.llm.packing import pack_documents
from gatehouse.llm.quality_rules import drop_poor_documents
from gatehouse.llm.secret_scan import redact_secrets
from gatehouse.llm.storage import written


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and failing lines of the others."""
    return drop_poor_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group with the same text."""
    return drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, by five-word shingles at a similarity of 0.8."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets by a mark."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 1024, with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("quality rules", quality), ("exact dedup", exact_copies), ("near dedup", near_copies), ("secret scan", secrets),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
