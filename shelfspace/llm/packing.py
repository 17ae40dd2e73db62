"""Pack documents into training sequences of a fixed number of tokens.

Only piece lengths decide a packing, so the plan is made from how many pieces
have each length, at most one number per possible length. Pieces above a third
of the capacity are matched greedily, at most two in a sequence; shorter ones
go, longest first, into the smallest gaps that take them. The plan says which
ranks of which length go where; ranks are counted in Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspace.llm.storage import table, written
from shelfspace.llm.tokens import definition, encoder, tokenizer_file

END = b"\x02\x00\x00\x00"
#: Documents whose ids are held at a time in a task.
ROWS = 1000


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, per sequence, first sequence, offset) of every run of equal pieces.

    The run's piece of rank r lies in sequence first + (r - rank) // per, after
    (r - rank) % per others of the run.
    """
    left = {size: n for size, n in counts.items() if n}
    rank = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, number)
    runs, made = [], 0

    def put(size: int, per: int, first: int, number: int, offset: int) -> None:
        runs.append((size, rank[size], per, first, offset))
        rank[size] += per * number
        left[size] -= per * number

    for size in sorted((s for s in left if 3 * s > capacity), reverse=True):
        while left[size]:
            partner = max((s for s in left if 3 * s > capacity and s <= capacity - size and left[s] > (s == size)), default=0)
            number = left[size] if not partner else left[size] // 2 if partner == size else min(left[size], left[partner])
            put(size, 1, made, number, 0)
            if partner:
                put(partner, 1, made, number, size)
            gaps.setdefault(capacity - size - partner, []).append((made, number))
            made += number
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            gap = min((g for g in gaps if g >= size and gaps[g]), default=0)
            if not gap:
                gap, number = capacity, -(-left[size] // (capacity // size))
                gaps[gap] = [(made, number)]
                made += number
            first, free = gaps[gap].pop()
            per = min(gap // size, left[size])
            number = min(free, left[size] // per)
            put(size, per, first, number, capacity - gap)
            gaps.setdefault(gap - per * size, []).append((first, number))
            if number < free:
                gaps[gap].append((first + number, free - number))
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids) of every document: its ids and an end token, cut if too long.

    Only the first piece of a cut document may be shorter than the capacity.
    ``ids`` holds little-endian unsigned 32-bit ids, or null unless kept.
    """
    source = definition(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(source).encode
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + END
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    end = start + ((n - start) % capacity or capacity)
                    part = ids[4 * start:4 * end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part), part if keep_ids else None))
                    start, piece = end, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, *, capacity: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) as pieces with a place in a sequence.

    Adds sequence_id and offset to the columns of ``token_pieces``; the pieces
    of a sequence follow each other from offset 0 without gaps. A null or empty
    text is its end token alone; rows with equal or null doc_id are packed each.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity, keep_ids), "pieces")
    spark = pieces.sparkSession
    # A length may be very common, so its ranks are counted in parts and the parts' sizes summed up.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), "n")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = runs[np.searchsorted(runs[:, 0] * 2**50 + runs[:, 1], length.to_numpy() * 2**50 + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - at[:, 1]
        return pd.DataFrame({"sequence_id": at[:, 3] + nth // at[:, 2], "offset": at[:, 4] + nth % at[:, 2] * length.to_numpy()})

    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(sizes.drop("n"), ["length", "part"])
    return (ranked.withColumn("place", place("length", F.col("rank") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), keep_ids=False).drop("ids")
