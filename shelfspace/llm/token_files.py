"""Token ids of documents in compressed shard files, in ascending order of doc_id.

A file holds shards of consecutive documents. A shard stores its grammar
(see ``grammar``), its symbols and, per document, where its symbols start, so
one document is decoded without the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspace.llm import grammar
from shelfspace.llm.packing import END
from shelfspace.llm.storage import new_folder, table
from shelfspace.llm.tokens import definition, encoder, tokenizer_file

#: Symbols from here on are rules of a shard's grammar; ids of all supported vocabularies are below.
FIRST_RULE = 1 << 17
#: A shard is closed after the document with which it reaches so many ids.
SHARD_IDS = 1 << 20
SHARD = ("file_no int, shard_no int, n_ids long, doc_ids array<long>, first_symbol array<long>, "
         "symbols binary, rules binary, lengths binary")


def _shard(file_no: int, shard_no: int, docs: list, texts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(texts), np.uint32)
    symbols, rules, lengths = grammar.compress(ids, FIRST_RULE, 2)
    starts = np.cumsum([0] + [len(t) // 4 for t in texts])[:-1]
    before = np.cumsum(np.r_[0, grammar.symbol_lengths(symbols, lengths, FIRST_RULE)])
    return {"file_no": file_no, "shard_no": shard_no, "n_ids": len(ids), "doc_ids": docs,
            "first_symbol": np.searchsorted(before, starts), "symbols": symbols.tobytes(),
            "rules": rules.tobytes(), "lengths": lengths.astype(np.uint32).tobytes()}


def write_token_files(docs: DataFrame, tokenizer: str, target: str) -> None:
    """Write the ids of every document of ``docs`` (doc_id, text), each closed by id 2, to a new folder.

    Files and the shards in them follow ascending doc_id, a null one first. A
    null text is empty; rows with equal doc_id are written one after another.
    """
    source = definition(docs.sparkSession, tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file_no, shard_no = encoder(source).encode, TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(encode(text.as_py() or "") + END)
                size += len(texts[-1]) // 4
                if size >= SHARD_IDS:
                    yield pa.RecordBatch.from_pylist([_shard(file_no, shard_no, ids, texts)], schema)
                    ids, texts, size, shard_no = [], [], 0, shard_no + 1
        if ids:
            yield pa.RecordBatch.from_pylist([_shard(file_no, shard_no, ids, texts)], schema)

    kinds = {"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in SHARD.split(", ")])
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(target))


def decode_document(shard, position: int) -> np.ndarray:
    """The ids of the document at ``position`` in a shard row, reading only its own symbols."""
    first = [*shard["first_symbol"], len(shard["symbols"]) // 4]
    own = np.frombuffer(shard["symbols"], np.uint32)[first[position]:first[position + 1]]
    return grammar.expand(own, np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), FIRST_RULE)


def token_index(spark: SparkSession, target: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from written files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    files = spark.read.schema(SHARD).parquet(target)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                symbols = np.frombuffer(shard["symbols"], np.uint32)
                lengths = np.frombuffer(shard["lengths"], np.uint32).astype(np.int64)
                before = np.cumsum(np.r_[0, grammar.symbol_lengths(symbols, lengths, FIRST_RULE)])
                starts = before[np.r_[np.array(shard["first_symbol"], np.int64), len(symbols)]]
                ids = grammar.expand(symbols, np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), FIRST_RULE)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                place = [pa.array(np.full(len(crc), shard[k], np.int32)) for k in ("file_no", "shard_no")]
                yield pa.RecordBatch.from_arrays(
                    [*place, pa.array(shard["doc_ids"], pa.int64()), pa.array(starts[:-1]), pa.array(np.diff(starts)), pa.array(crc, pa.int64())],
                    names=["file_no", "shard_no", "doc_id", "at", "n_tokens", "ids_crc32"])

    # Sums per file first: only they, one row a file, are ordered in one place.
    previous = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    by_file = files.groupBy("file_no").agg(F.sum("n_ids").alias("n")).select(
        "file_no", F.coalesce(F.sum("n").over(previous(Window.orderBy("file_no"))), F.lit(0)).alias("earlier_files"))
    starts = files.select("file_no", "shard_no", F.coalesce(
        F.sum("n_ids").over(previous(Window.partitionBy("file_no").orderBy("shard_no"))), F.lit(0)).alias("earlier_shards"))
    starts = starts.join(by_file, "file_no").select("file_no", "shard_no", (F.col("earlier_files") + F.col("earlier_shards")).alias("before"))
    # Decoded first, so that only a few numbers for each document are shuffled.
    decoded = files.drop("n_ids").mapInArrow(read, "file_no int, shard_no int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return decoded.join(starts, ["file_no", "shard_no"]).select(
        "doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to compressed files and list what the files hold."""
    target = new_folder(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), target)
    return token_index(spark, target)
