"""Incremental ingestion with Structured Streaming.

Both jobs read files as they arrive, process each micro-batch with
``foreachBatch`` and write one output folder per batch id. Re-running a
batch id overwrites the same folder, and the checkpoint records committed
batch ids, so after a stop and restart no batch is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspace.operators.dimensions import WINDOW_END, WINDOW_START
from shelfspace.sources.tables import SCHEMAS

LINE_COLUMNS = [f.name for f in SCHEMAS["txn_item"].fields]


def ingest_lines(spark: SparkSession, source: str, target: str, late: str, checkpoint: str, *,
                 start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, files_per_batch: int | None = None) -> None:
    """Load till-line files arriving in ``source`` into the curated and late-line tables.

    Each batch writes, under ``target/batch_id=<id>``, its distinct lines in
    the window with how often each arrived, and under ``late/batch_id=<id>``
    its lines outside the window. Runs until the files present now are
    processed (``availableNow``); call again to resume.
    """
    reader = spark.readStream.schema(SCHEMAS["txn_item"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    in_window = F.col("calendar_dt").between(F.lit(start), F.lit(end))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(in_window).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("count_seen"))
        counted.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        batch.where(~in_window | F.col("calendar_dt").isNull()).write.mode("overwrite").parquet(f"{late}/batch_id={batch_id}")

    q = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def curated_lines(spark: SparkSession, target: str) -> DataFrame:
    """The curated table: one row per distinct full line with how often it arrived over all batches."""
    schema = T.StructType([*SCHEMAS["txn_item"].fields, T.StructField("count_seen", T.LongType()),
                           T.StructField("batch_id", T.LongType())])
    per_batch = spark.read.schema(schema).parquet(target)
    return per_batch.groupBy(*LINE_COLUMNS).agg(F.sum("count_seen").alias("count_seen"))


CARD_COLUMNS = ["customer_card_sk", "customer_card_id", "drop_modified_date"]


def latest_card_records(records: DataFrame) -> DataFrame:
    """Per stored card key, the record with the latest modification; ties to the largest id (binary order)."""
    w = Window.partitionBy("customer_card_sk").orderBy(F.col("drop_modified_date").desc(), F.col("customer_card_id").desc())
    return records.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*CARD_COLUMNS)


def card_table(records: DataFrame) -> DataFrame:
    """Card-to-customer table from latest records: card key without prefix and a linked flag."""
    return latest_card_records(records).select(
        "customer_card_sk", F.substring("customer_card_sk", 2, 1 << 20).alias("card_key"), "customer_card_id",
        "drop_modified_date", (F.col("customer_card_id") != "-2").alias("linked"),
    )


def upsert_cards(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Merge card-record files arriving in ``source`` into the versioned card table at ``target``.

    Each batch is merged with the latest version by card key (latest
    modification wins) and written as ``target/version=<batch id>``. The
    merge is idempotent: replaying a batch or merging it twice changes nothing.
    """
    schema = SCHEMAS["card_history"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = latest_version(spark, target)
        merged = batch.select(*CARD_COLUMNS) if current is None else current.select(*CARD_COLUMNS).unionByName(batch.select(*CARD_COLUMNS))
        latest_card_records(merged).write.mode("overwrite").parquet(f"{target}/version={batch_id}")

    q = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def latest_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None before the first merge."""
    schema = T.StructType([*SCHEMAS["card_history"].fields, T.StructField("version", T.LongType())])
    try:
        table = spark.read.schema(schema).parquet(target)
    except AnalysisException:
        return None
    newest = table.select(F.max("version")).scalar()
    return table.where(F.col("version") == newest).drop("version")
