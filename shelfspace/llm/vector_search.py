"""Exact top-k search by inner product through refined histograms of all scores.

Every query is scored against every vector in each pass, in blocks. A pass
counts the scores of each query in equal bins, summed up over all partitions,
and the bin that holds the k-th highest score is cut into bins for the next
pass, until it is one whole number. Then scores above it are kept, and of
those equal to it the smallest ids.

Partitions report only bins at or above their own k-th score, so what is
shuffled is at most k counts for each query and partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspace.llm.storage import table, written

#: Queries sent to the executors at a time; more are searched in further blocks.
QUERY_BLOCK = 2048
#: Vectors scored at a time in a task.
ROWS = 1024
BINS = 4096


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, v): floor(scale * x) of every component; vectors null, empty, or with null or non-finite components are left out."""
    x = F.col(vector_column)
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    v = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double"))
    return vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & (F.size(x) > 0) & fine).select(
        F.col(id_column).cast("long").alias("id"), v.alias("v"))


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(vector ids, scores by query); a query's own row scores -inf, as do vectors of another length."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            own, v = part.column(0).to_numpy(), part.column(1)
            fits = v.value_lengths().to_numpy() == queries.shape[1]
            if fits.any():
                rows = v.filter(pa.array(fits)).flatten().to_numpy().reshape(-1, queries.shape[1])
                scores, own = queries @ rows.T, own[fits]
                scores[ids[:, None] == own] = -np.inf
                yield own, scores


def _top(kept: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    both = np.concatenate([kept, scores], axis=1)
    return np.partition(both, -k, axis=1)[:, -k:] if both.shape[1] > k else both


def _search_block(numbers: DataFrame, ids: np.ndarray, queries: np.ndarray, bound: int, k: int) -> DataFrame:
    """The k best (query_id, vec_id, score) of each query, in no order."""
    spark = numbers.sparkSession
    low, width = np.full(len(ids), -bound - 1, np.int64), 1
    while BINS * width < 2 * bound + 2:
        width *= BINS
    need = np.full(len(ids), k, np.int64)  # of the k best, how many lie in the bins still searched or below

    def histograms(sent, width: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, queries, low = sent.value
            top = np.zeros((len(ids), 0))
            for _, scores in _scores(batches, ids, queries):
                # Scores above the searched range were counted before; a partition's lower ones can't matter.
                scores[scores >= (low + BINS * width)[:, None]] = -np.inf
                top = _top(top, scores, k)
            of, at = np.nonzero(top >= low[:, None])
            pairs, n = np.unique(np.stack([of, (top[of, at] - low[of]).astype(np.int64) // width]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(n)], names=["q", "bin", "n"])
        return count

    while True:
        sent = spark.sparkContext.broadcast((ids, queries, low))
        rows = numbers.mapInArrow(histograms(sent, width), "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        above = F.coalesce(F.sum("n").over(Window.partitionBy("q").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        needed = spark.createDataFrame([(int(q), int(n)) for q, n in enumerate(need)], "q long, need long")
        kth = (rows.withColumn("above", above).join(needed, "q").where("above < need")
               .groupBy("q").agg(F.min(F.struct("bin", "above", "n")).alias("kth")).select("q", "kth.*").toPandas())  # a row a query
        q = kth.q.to_numpy()
        low[q] += kth.bin.to_numpy() * width
        need[q] -= kth.above.to_numpy()
        if width == 1:
            break
        width //= BINS

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, kth = sent.value
        found = [np.zeros(0, np.int64)] * 3
        for own, scores in _scores(batches, ids, queries):
            of, at = np.nonzero(scores >= kth[:, None])
            found = [np.concatenate(x) for x in zip(found, (of, own[at], scores[of, at].astype(np.int64)))]
            order = np.lexsort((found[1], -found[2], found[0]))
            found = [x[order] for x in found]
            first = np.searchsorted(found[0], found[0])
            best = np.arange(len(first)) - first < k  # of many equal scores the smallest ids are enough
            found = [x[best] for x in found]
        yield pa.RecordBatch.from_arrays([pa.array(ids[found[0]]), pa.array(found[1]), pa.array(found[2])], names=["query_id", "vec_id", "score"])

    sent = spark.sparkContext.broadcast((ids, queries, low))
    return numbers.mapInArrow(keep, "query_id long, vec_id long, score long")


def top_k(numbers: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query row with the other rows.

    Both tables are (id, v) as ``whole_numbers`` makes them. Equal scores rank
    by smaller id; with fewer than k other rows all are returned. Vectors of
    another length than the query's don't take part. Query rows with the same id
    are one query, by the first of their vectors in order; other rows that share
    an id each take a place of their own.
    """
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    spark, schema = numbers.sparkSession, "query_id long, vec_id long, score long"
    numbers = written(numbers, "vectors")
    largest = numbers.select(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 0.0
    found, block = spark.createDataFrame([], schema), []

    def search(block: list) -> DataFrame:
        out = spark.createDataFrame([], schema)
        for n in sorted({len(r.v) for r in block}):
            own = [r for r in block if len(r.v) == n]
            out = out.unionByName(_search_block(numbers, np.array([r.id for r in own]), np.array([r.v for r in own]), int(n * largest**2), k))
        return out

    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            found, block = found.unionByName(search(block)), []
    found = found.unionByName(search(block))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    numbers = whole_numbers(table(spark, folder, "embeddings"), "vec_id", "embedding", 1024)
    return top_k(numbers, numbers.where("id % 100 = 0"), 10)
