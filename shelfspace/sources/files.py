"""Readers and writers for Parquet and delimited files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspace.functions import guard, norm_region


def scan_parquet(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet path or a list of them, optionally with a declared schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*([paths] if isinstance(paths, str) else list(paths)))


def scan_regional(df: DataFrame, column: str, regions: Sequence[str]) -> DataFrame:
    """Rows of the requested regions (compared lower-cased and trimmed); an empty list means all.

    A requested region without rows is an error. The spellings of the requested
    regions are looked up first, from that column alone, so that the filter
    compares the stored values: it reaches the Parquet scan, and prunes
    partitions of a table partitioned by region.
    """
    if not regions:
        return df
    wanted = {r.strip(" ").lower() for r in regions}
    spellings = df.select(F.col(column).alias("stored"), norm_region(column).alias("region")).where(F.col("region").isin(*wanted)).distinct().collect()
    if missing := wanted - {r.region for r in spellings}:
        raise ValueError(f"requested regions without rows: {sorted(missing)}")
    return df.where(F.col(column).isin(*sorted(r.stored for r in spellings)))


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, *, sep: str = ",", header: bool = True) -> DataFrame:
    """Read CSV or pipe-delimited text with a declared schema."""
    return spark.read.schema(schema).option("header", header).option("sep", sep).csv(path)


def sink_parquet(df: DataFrame, path: str, *, partition_by: Sequence[str] = (), append: bool = False,
                 replace: bool = False, allow_empty: bool = False) -> None:
    """Write Parquet, optionally partitioned; an empty result is an error unless allowed.

    An existing target is an error unless ``append`` or ``replace`` says what to do with it.
    """
    out = df if allow_empty else guard(df, df.select(F.count(F.lit(1))).scalar() == 0, f"empty output for {path}")
    w = out.write.mode("append" if append else "overwrite" if replace else "errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def sink_csv(df: DataFrame, path: str, *, allow_empty: bool = False, compression: str | None = None,
             encoding: str = "UTF-8", replace: bool = False) -> None:
    """Write one CSV file with a header into ``path``; meant for small reports (one task writes it).

    An existing target is an error unless ``replace`` is set.
    """
    out = df if allow_empty else guard(df, df.select(F.count(F.lit(1))).scalar() == 0, f"empty report for {path}")
    w = out.coalesce(1).write.mode("overwrite" if replace else "errorifexists").option("header", True).option("encoding", encoding)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)
