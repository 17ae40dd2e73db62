"""Rows that a classifier may learn from, and those held out to measure it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """True for one of ``parts`` equal shares of documents, by the CRC-32 of doc_id written as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def training_sample(labels: DataFrame, column: str, kept_apart: Column, rows: int) -> DataFrame:
    """(doc_id, label) of at most ``rows`` labelled documents that aren't held out, the same ones in every run."""
    label = F.col(column).cast("int")
    known = labels.where(~kept_apart & label.isin(0, 1) & F.col("doc_id").isNotNull())
    return known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
