"""Document quality: gradient-boosted trees over statistics of the whole text.

Statistics are sums over the text's bytes and hashed words, taken for many
documents at once. The trees learn from a bounded sample of labelled rows and
then score every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspace.llm import boosting
from shelfspace.llm import textbytes as tb
from shelfspace.llm.labelled import held_out, training_sample
from shelfspace.llm.storage import table, written

#: Labelled documents the trees learn from at most.
TRAINING_ROWS = 40_000
_WORDS = tb.byte_classes(tb.WHITE_SPACE)
#: Kinds of bytes whose share of the text is a statistic. Bytes beyond ASCII are parts of accented letters and signs.
KINDS = {
    "capitals": bytes(range(65, 91)), "small": bytes(range(97, 123)), "digits": b"0123456789", "spaces": b" \t", "lines": b"\n",
    "ends": b".", "commas": b",;:", "calls": b"!?", "quotes": b"'\"()", "bars": b"|/\\<>{}[]=_~^", "signs": b"#$%&*@+-",
    "wide": bytes(range(128, 256)),
}
STATISTICS = [*KINDS, "bytes", "words", "word_bytes", "distinct_words", "most_common_word", "repeats_before", "line_bytes"]


def _statistics(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of STATISTICS for each text."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    of = np.repeat(np.arange(n), size)
    kind = np.full(256, len(KINDS))
    for k, members in enumerate(KINDS.values()):
        kind[list(members)] = k
    counts = np.bincount(of * (len(KINDS) + 1) + kind[content], minlength=n * (len(KINDS) + 1)).reshape(n, -1)[:, :-1]
    words, first = tb.word_hashes(content, offsets, _WORDS)
    n_words = np.diff(first)
    word_of = np.repeat(np.arange(n), n_words)
    again = np.bincount(word_of[1:][(words[1:] == words[:-1]) & (word_of[1:] == word_of[:-1])], minlength=n)
    keys = np.sort((word_of.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    owner = (keys[starts] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(n)
    np.maximum.at(most, owner, np.diff(np.r_[starts, len(keys)]))
    some, any_word = np.maximum(size, 1), np.maximum(n_words, 1)
    letters = size - counts[:, 3] - counts[:, 4]
    return np.column_stack([counts / some[:, None], np.log1p(size), np.log1p(n_words), letters / any_word,
                            np.bincount(owner, minlength=n) / any_word, most / any_word, again / any_word, size / (counts[:, 4] + 1)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every row of ``docs`` (doc_id, text); a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, content, offsets in tb.slices(batch):
                rows = _statistics(content, offsets).astype(np.float32)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))],
                                                 names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, statistics array<float>")


def score_quality(docs: DataFrame, labels: DataFrame, kept_apart: Column, *, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: how likely ``labels.quality`` is 1, from 0 to 1.

    Learns from at most ``training_rows`` labelled documents for which
    ``kept_apart`` is false. Without any, every score is 0.5.
    """
    measured = written(document_statistics(docs), "statistics")
    known = measured.join(training_sample(labels, "quality", kept_apart, training_rows), "doc_id").orderBy("doc_id").toPandas()
    rows = np.array(known.statistics.tolist(), np.float32).reshape(-1, len(STATISTICS))
    model = boosting.fit(rows.astype(np.float64), known.label.to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, a third of them held out from learning."""
    apart = held_out(3, 1)
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), apart)
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
