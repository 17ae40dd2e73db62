"""Find benchmark items inside documents of any length: size-partitioned MinHash containment search.

Items are partitioned by how many shingles they have. Each keeps the shingles
that are minimal under universal hash functions, more of them in the classes
of larger items, down to all of them in items of a few words. The share of these
minima that a document holds estimates how much of the item it contains,
however long the document is; a whole document needs no signature. Items that
pass the estimate are confirmed by counting all their shingles in the text.

Items are sent to the executors in blocks of bounded size; each block is one
pass over the documents, so the benchmark may grow without bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspace.llm import textbytes as tb
from shelfspace.llm.storage import table

#: Letters, digits and all bytes beyond ASCII form words; punctuation and white space separate them.
WORDS = tb.byte_classes(frozenset(b for b in range(128) if not chr(b).isalnum()))
#: Shingles sent to the executors at a time: 8 MB of hashes.
BLOCK_SHINGLES = 1 << 20
#: Up to so many shingles an item keeps all; above, so many hash functions for each doubling of its size.
SMALL, FUNCTIONS = 16, 4
_FILTER_BITS = 20


def _minima(own: np.ndarray) -> np.ndarray:
    """The shingles that are least under the hash functions of the item's size class."""
    if len(own) <= SMALL:
        return own
    functions = FUNCTIONS * int(len(own) - 1).bit_length()
    return np.unique([own[np.argmin(tb.mixed(own, k))] for k in range(functions)])


class ItemIndex:
    """Minima and whole shingle sets of a block of items, searched with one document at a time."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], share: float):
        self.ids, self.sets, self.share = ids, sets, share
        minima = [_minima(s) for s in sets]
        self.n_minima = np.array([len(m) for m in minima])
        keys, owners = np.concatenate(minima), np.repeat(np.arange(len(ids)), self.n_minima)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        # An estimate from m minima spreads by sqrt(share * (1 - share) / m); six times that is granted.
        exact = self.n_minima == np.array([len(s) for s in sets])
        self.least = np.where(exact, share, share - 6 * np.sqrt(share * (1 - share) / self.n_minima)) - 1e-9

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """A filter passed by all shingles that may be minima of an item."""
        return self.maybe[shingles >> np.uint64(64 - _FILTER_BITS)]

    def found(self, some: np.ndarray, shingles: np.ndarray) -> list[tuple[int, float]]:
        """(item, contained share) for the document with these shingles, of which ``some`` passed the filter."""
        some = np.unique(some)
        first, last = np.searchsorted(self.keys, some), np.searchsorted(self.keys, some, "right")
        hits = [self.owners[a:b] for a, b in zip(first, last) if a < b]
        if not hits:
            return []
        held = np.bincount(np.concatenate(hits), minlength=len(self.ids)) / self.n_minima
        shares = [(k, float(np.isin(self.sets[k], shingles).mean())) for k in np.flatnonzero(held >= self.least)]
        return [(self.ids[k], s) for k, s in shares if s >= self.share]


def _item_blocks(items: DataFrame, width: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    ids, sets, size = [], [], 0
    for row in items.select("item_id", "text").where("item_id is not null and text is not null").distinct().toLocalIterator():
        content = np.frombuffer(row.text.encode(), np.uint8)
        words, _ = tb.word_hashes(content, np.array([0, len(content)]), WORDS)
        if len(words) >= width:
            ids.append(row.item_id)
            sets.append(np.unique(tb.shingles(words, width)))
            size += len(sets[-1])
        if size >= BLOCK_SHINGLES:
            yield ids, sets
            ids, sets, size = [], [], 0
    if ids:
        yield ids, sets


def contained_items(docs: DataFrame, items: DataFrame, *, width: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for each document that holds at least ``share`` of an item's shingles.

    Words are runs of letters and digits, A-Z counting as a-z; a shingle is
    ``width`` words. Items with fewer words prove nothing and match nowhere;
    null or empty texts hold nothing. Rows with equal ids are searched each.
    """
    spark, schema = docs.sparkSession, "doc_id long, item_id long, containment double"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], schema)
    for ids, sets in _item_blocks(items, width):
        sent = spark.sparkContext.broadcast((ids, sets))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*sent.value, share)
            for batch in batches:
                rows, doc_ids = [], batch.column(0)
                for row, _, content, offsets in tb.slices(batch):
                    words, first = tb.word_hashes(content, offsets, WORDS)
                    if len(words) < width:
                        continue
                    runs = tb.shingles(words, width)
                    some = np.flatnonzero(index.candidates(runs))
                    # A shingle belongs to the document in which its last word lies, too, or to none.
                    of = np.searchsorted(first, some, "right") - 1
                    some, of = some[some + width <= first[of + 1]], of[some + width <= first[of + 1]]
                    for k in np.unique(of):
                        own = runs[first[k]:first[k + 1] - width + 1]
                        rows += [(doc_ids[row + int(k)].as_py(), i, s) for i, s in index.found(runs[some[of == k]], own)]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                    (pa.int64(), pa.int64(), pa.float64()))], names=["doc_id", "item_id", "containment"])

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; all columns stay, also rows without doc_id."""
    leaks = contained_items(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64("text") == F.col("leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain at least 80 % of the five-word shingles of a benchmark item."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
