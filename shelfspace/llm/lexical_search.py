"""Ranked search for words with a length-stratified index.

A word's part in a document's score depends on how often the document has it
(tf) and on the document's length, rounded to a whole normaliser m. The index
therefore groups documents by m into strata. Within a stratum the postings of
a word are ordered by tf, and all postings of one tf add the same amount,
which is worked out once.

The highest tf of each word bounds what any document of a stratum can score.
A search visits the strata in order of their bounds and passes over the queries
whose best results so far are out of a stratum's reach, so its results are exact.

Each task indexes its own documents in segments of bounded size; postings are
never shuffled, however common a word is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspace.llm import textbytes as tb
from shelfspace.llm.storage import table, written

#: Letters, digits and all characters beyond ASCII form words.
WORDS = tb.byte_classes(frozenset(b for b in range(128) if not chr(b).isalnum()))
#: Words indexed together, in less than 200 MB of memory.
SEGMENT_WORDS = 1_000_000
#: Distinct query words sent to the executors at a time; more queries are searched in further blocks.
BLOCK_WORDS = 200_000
STRATUM = "m long, doc_ids array<long>, words array<long>, tfs array<int>, counts array<int>, places array<int>"


def _words(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, first = tb.word_hashes(content, offsets, WORDS)
    return hashes.view(np.int64), np.diff(first)


def _impact(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What a word of weight 1 adds to a score, in whole numbers."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


@dataclass
class LexicalIndex:
    """Strata of all segments, the number of documents with a word, and of all their words."""

    strata: DataFrame
    documents: int
    words: int


def _strata(doc_ids: np.ndarray, lengths: np.ndarray, words: np.ndarray, totals: tuple[int, int]) -> pa.RecordBatch:
    """The strata of one segment, one row each."""
    documents, all_words = totals
    norms, stratum = np.unique([50 + 50 * n * documents // all_words for n in lengths.tolist()], return_inverse=True)
    by_stratum = np.argsort(stratum, kind="stable")
    first = np.searchsorted(stratum[by_stratum], np.arange(len(norms) + 1))
    place = np.empty(len(stratum), np.int64)
    place[by_stratum] = np.arange(len(stratum)) - first[stratum[by_stratum]]

    of = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((of, words, stratum[of]))
    of, words = of[order], words[order]
    starts = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (words[1:] != words[:-1])])
    tf = np.diff(np.r_[starts, len(of)])
    of, words = of[starts], words[starts]
    same_word = np.r_[False, (words[1:] == words[:-1]) & (stratum[of[1:]] == stratum[of[:-1]])]
    order = np.lexsort((-tf, np.cumsum(~same_word)))
    of, words, tf = of[order], words[order], tf[order]
    groups = np.flatnonzero(np.r_[True, ~same_word[1:] | (tf[1:] != tf[:-1])])
    ends = np.searchsorted(stratum[of[groups]], np.arange(len(norms) + 1))
    lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
    return pa.RecordBatch.from_arrays(
        [pa.array(norms), lists(first, doc_ids[by_stratum]), lists(ends, words[groups]), lists(ends, tf[groups].astype(np.int32)),
         lists(ends, np.diff(np.r_[groups, len(of)]).astype(np.int32)), lists(np.r_[groups, len(of)][ends], place[of].astype(np.int32))],
        names=["m", "doc_ids", "words", "tfs", "counts", "places"])


def index_documents(docs: DataFrame) -> LexicalIndex:
    """Index all rows of ``docs`` (doc_id, text), whole texts, A-Z counting as a-z.

    Texts that are null or without a word can't be found and don't count.
    Rows that share a doc_id are documents of their own, each with its own
    place in a ranking; rows without doc_id take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = [_words(content, offsets)[1] for batch in batches for _, _, content, offsets in tb.slices(batch)]
        yield pa.RecordBatch.from_pydict({"documents": [sum(int((n > 0).sum()) for n in lengths)], "words": [sum(int(n.sum()) for n in lengths)]})

    totals = docs.mapInArrow(measure, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    totals = (totals[0] or 0, totals[1] or 0)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, end, content, offsets in tb.slices(batch):
                words, lengths = _words(content, offsets)
                some = lengths > 0
                segment.append((ids[row:end][some], lengths[some], words))
                size += len(words)
                if size >= SEGMENT_WORDS:
                    yield _strata(*map(np.concatenate, zip(*segment)), totals)
                    segment, size = [], 0
        if size:
            yield _strata(*map(np.concatenate, zip(*segment)), totals)

    return LexicalIndex(written(docs.mapInArrow(build, STRATUM), "strata"), *totals)


class _Strata:
    """Some strata of an index as arrays."""

    def __init__(self, batch: pa.RecordBatch):
        column = lambda name: batch.column(batch.schema.get_field_index(name))
        flat = lambda name: column(name).flatten().to_numpy()
        ends = lambda name: np.r_[0, np.cumsum(column(name).value_lengths().to_numpy())]
        self.m, self.words, self.groups = column("m").to_numpy(), flat("words"), ends("words")
        self.postings = np.r_[0, np.cumsum(flat("counts").astype(np.int64))]
        if "places" in batch.schema.names:
            self.tfs, self.places, self.doc_ids, self.docs = flat("tfs").astype(np.int64), flat("places"), flat("doc_ids"), ends("doc_ids")

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Strata]:
        """All strata of a task, a hundred at a time, which bounds memory."""
        return (cls(batch.slice(at, 100)) for batch in batches for at in range(0, len(batch), 100))

    def lookup(self, stratum: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(which of the sorted ``words`` occur, first group, group after the last) in a stratum."""
        a, b = self.groups[stratum:stratum + 2]
        own = self.words[a:b]
        first, last = np.searchsorted(own, words), np.searchsorted(own, words, "right")
        found = np.flatnonzero(first < last)
        return found, a + first[found], a + last[found]


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [first, last), one range after the other."""
    size = last - first
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class _Best:
    """The k best (query, doc_id, score) so far; equal scores by smaller doc_id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.rows, self.more, self.waiting = np.zeros((3, 0), np.int64), [], 0

    def add(self, query: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        self.more.append(np.stack([query, doc_id, score]))
        self.waiting += len(query)
        if self.waiting > self.k * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.more], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, self.more, self.waiting = rows[:, rank < self.k], [], 0
        kth = rows[:, rank == self.k - 1]
        self.least[kth[0]] = kth[2]
        return self.rows


def _search(batches: Iterator[pa.RecordBatch], words: np.ndarray, weights: np.ndarray, query_words: np.ndarray, of: np.ndarray, k: int) -> np.ndarray:
    """The k best documents of a task's strata for each query; ``query_words`` are places in ``words``, ``of`` their queries."""
    starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    best = _Best(len(starts), k)
    for strata in _Strata.of(batches):
        places, bounds = [], np.zeros((len(strata.m), len(starts)), np.int64)
        for s, m in enumerate(strata.m):
            found, first, last = strata.lookup(s, words)
            most = np.zeros(len(words), np.int64)
            most[found] = weights[found] * _impact(strata.tfs[first], m)
            bounds[s] = np.add.reduceat(most[query_words], starts)
            places.append((found, first, last))
        for s in np.argsort(-bounds.max(axis=1), kind="stable"):
            reached = bounds[s] >= best.least
            if not reached.any():
                continue
            (found, first, last), docs = places[s], strata.doc_ids[strata.docs[s]:strata.docs[s + 1]]
            a, b = np.zeros((2, len(words)), np.int64)
            a[found], b[found] = strata.postings[first], strata.postings[last]
            groups = _ranges(first, last)
            low = strata.postings[first[0]]
            impacts = np.zeros(strata.postings[last[-1]] - low, np.int64)
            where = _ranges(strata.postings[groups], strata.postings[groups + 1])
            impacts[where - low] = np.repeat(_impact(strata.tfs[groups], strata.m[s]), np.diff(strata.postings)[groups])

            used = reached[of] & (b[query_words] > a[query_words])
            word, query = query_words[used], np.cumsum(reached)[of[used]] - 1
            size = b[word] - a[word]
            hits = _ranges(a[word], b[word])
            added = np.repeat(weights[word], size) * impacts[hits - low]
            at = np.repeat(query, size) * len(docs) + strata.places[hits]
            # Whole numbers below 2**53, so sums of doubles are exact.
            scores = np.bincount(at, added, minlength=reached.sum() * len(docs)).astype(np.int64).reshape(-1, len(docs))
            asked = np.flatnonzero(reached)
            q, d = np.nonzero(scores >= best.least[asked][:, None])
            best.add(asked[q], docs[d], scores[q, d])
    return best.settle()


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and distinct words of the queries, in blocks of bounded size."""
    ids, sets, size = [], [], 0
    rows = queries.where("item_id is not null and text is not null").groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    for row in rows.toLocalIterator():
        content = np.frombuffer(row.text.encode(), np.uint8)
        own = np.unique(_words(content, np.array([0, len(content)]))[0])
        if len(own):
            ids.append(row.item_id)
            sets.append(own)
            size += len(own)
        if size >= BLOCK_WORDS:
            yield ids, sets
            ids, sets, size = [], [], 0
    if ids:
        yield ids, sets


def search(index: LexicalIndex, queries: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for each query of ``queries`` (item_id, text).

    A query is the set of its words; rows with the same item_id form one query.
    Only documents that share a word of some weight with it are returned, equal
    scores by smaller doc_id. Queries without a word have no result.
    """
    spark, schema = index.strata.sparkSession, "item_id long, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for ids, sets in _query_blocks(queries):
        words, query_words = np.unique(np.concatenate(sets), return_inverse=True)
        of = np.repeat(np.arange(len(ids)), [len(s) for s in sets])
        sent = spark.sparkContext.broadcast(words)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            df = np.zeros(len(sent.value), np.int64)
            for strata in _Strata.of(batches):
                for s in range(len(strata.m)):
                    own, first, last = strata.lookup(s, sent.value)
                    df[own] += strata.postings[last] - strata.postings[first]
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(df)), pa.array(df[df > 0])], names=["word", "n"])

        counts = index.strata.select("m", "words", "counts").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
        df = np.zeros(len(words), np.int64)
        df[counts.word] = counts.n
        weights = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for n in df.tolist()])
        asked = spark.sparkContext.broadcast((np.array(ids), words, weights, query_words, of))

        def best(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            ids, *rest = asked.value
            query, doc_id, score = _search(batches, *rest, k)
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(doc_id), pa.array(score)], names=["item_id", "doc_id", "score"])

        found = found.unionByName(index.strata.mapInArrow(best, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search(index_documents(table(spark, folder, "documents")), table(spark, folder, "benchmark"), 50)
