"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes what the one before kept, is written out and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspace.llm.decontamination import without_benchmark_text
from shelfspace.llm.line_dedup import drop_repeated_passages
from shelfspace.llm.near_duplicates import keep_one_of_each
from shelfspace.llm.packing import pack_documents
from shelfspace.llm.storage import table, written
from shelfspace.llm.tokens import tokenizer_file
from shelfspace.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return drop_repeated_passages(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_text(docs, table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
