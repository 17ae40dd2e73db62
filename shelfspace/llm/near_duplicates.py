"""Near-duplicate documents: universal hash minima with banding, verified links, connected components.

1. Each document gets the minima of many universal hash functions over its
   word shingles, cut into bands, and a fingerprint of the whole set.
2. Documents with equal sets form one class; only its smallest id goes on.
3. Documents that share a band meet in a bucket. Each is compared with the
   bucket's smallest id. Buckets whose members then still lie in different
   components compare all members across components, so no link is lost and
   a large group of copies never forms all its pairs.
4. A pair is a link if the minima agree well enough and the whole shingle
   sets, counted from both texts, reach the threshold.

With 30 bands of 5 minima a pair at similarity 0.8 shares no band once in
150,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspace.llm import textbytes as tb
from shelfspace.llm.components import connected_components
from shelfspace.llm.storage import table, written

BANDS, ROWS = 30, 5
#: Documents of one kind in a block that is compared in one task.
BLOCK = 256
#: Minima of a pair at the threshold agree less than this much below it once in a billion cases.
SIGNATURE_SLACK = 0.2
_WORDS = tb.byte_classes(tb.WHITE_SPACE)
_rng = np.random.default_rng(7)
_A = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def _sets(batch: pa.RecordBatch, width: int, column: str = "text") -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    for _, _, content, offsets in tb.slices(batch, column):
        words, first = tb.word_hashes(content, offsets, _WORDS)
        runs = tb.shingles(words, width)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            own = np.sort(runs[a:b - width + 1] if b - a >= width else tb.shingles(words[a:b], width))
            yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function; blocks keep a long text's work in the CPU's cache."""
    x, out = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(_A), 2**32 - 1, np.uint32)
    for k in range(0, len(x), 512):
        np.minimum(out, (_A[:, None] * x[k:k + 512] + _B[:, None]).min(axis=1), out=out)
    return out


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, minima, bands) of every document; bands are empty without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, fingerprints, low, bands = [], [], [], []
            for own in _sets(batch, width):
                counts.append(len(own))
                fingerprints.append((int(tb.mixed(own, 1).sum()), int(tb.mixed(own, 2).sum())))
                least = _minima(own) if len(own) else None
                low.append(b"" if least is None else least.astype(np.uint8).tobytes())
                bands.append(None if least is None else least)
            full = [x for x in bands if x is not None]
            keys = np.zeros((0, BANDS), np.int64)
            if full:
                parts = np.stack(full).reshape(-1, BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
                for r in range(ROWS):
                    key = tb.mixed(key * np.uint64(3) + parts[:, :, r])
                keys = key.view(np.int64)
            ends = np.cumsum([0] + [BANDS * (x is not None) for x in bands]).astype(np.int32)
            pairs = np.array(fingerprints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()),
                 pa.array(low, pa.binary()), pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "minima", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, minima binary, bands array<long>")


def _links(pairs: DataFrame, signed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets reach the threshold."""

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        least = percent / 100 - SIGNATURE_SLACK
        return pd.Series([(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)).mean() >= least
                          for x, y in zip(a, b)], dtype=bool)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_sets(batch, width, "text_u"), _sets(batch, width, "text_v")):
                both = len(x) + len(y)
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * shared >= percent * (both - shared))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    minima = signed.select("doc_id", "minima")
    pairs = (pairs.join(minima.toDF("u", "minima_u"), "u").join(minima.toDF("v", "minima_v"), "v")
             .where(close("minima_u", "minima_v")).select("u", "v"))
    texts = docs.select("doc_id", "text")
    return (written(pairs, "pairs").join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v")
            .mapInArrow(verify, "u long, v long"))


def _links_across(mixed: DataFrame, signed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between different components within the buckets of ``mixed`` (bucket, doc_id, c, largest).

    Documents outside a bucket's largest component are compared with all of
    its documents, in blocks of bounded size that hold each text once, so
    that no pairs are formed but the links found.
    """
    other = F.col("c") != F.col("largest")
    blocks = mixed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("all_parts"),
                                         F.ceil(F.count_if(other) / BLOCK).cast("int").alias("other_parts"))
    rows = mixed.join(blocks, "bucket").join(signed.select("doc_id", "minima", "bands"), "doc_id")
    part = lambda of: F.pmod(F.xxhash64("doc_id"), F.col(of)).cast("int")
    spread = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["bucket", "doc_id", "c", "minima", "bands"]
    every = rows.select(*columns, F.lit(False).alias("other"), part("all_parts").alias("i"), spread("other_parts").alias("j"))
    others = rows.where(other).select(*columns, F.lit(True).alias("other"), part("other_parts").alias("j"), spread("all_parts").alias("i"))

    def compare(group: pa.Table) -> pa.Table:
        batch = group.combine_chunks().to_batches()[0]
        sets, ids, c = list(_sets(batch, width)), batch["doc_id"].to_numpy(), batch["c"].to_numpy()
        minima = np.frombuffer(b"".join(batch["minima"].to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = batch["bands"].flatten().to_numpy().reshape(len(ids), -1)
        rest = batch["other"].to_numpy(zero_copy_only=False)
        members, found = np.flatnonzero(~rest), []
        for v in np.flatnonzero(rest):
            # A pair that shares several bands is compared in the bucket of the first.
            same = bands[members] == bands[v]
            first = bands[v][same.argmax(axis=1)] == batch["bucket"][0].as_py()
            near = (minima[members] == minima[v]).mean(axis=1) >= percent / 100 - SIGNATURE_SLACK
            chosen = members[first & near & (c[members] != c[v])]
            if len(chosen):
                sizes = np.array([len(sets[u]) for u in chosen])
                content, own = np.concatenate([sets[u] for u in chosen]), sets[v]
                held = own[np.minimum(np.searchsorted(own, content), len(own) - 1)] == content
                shared = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes) - sizes)
                found += [(ids[u], ids[v]) for u in chosen[100 * shared >= percent * (sizes + len(own) - shared)]]
        return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})

    return (every.unionByName(others).join(docs.select("doc_id", "text"), "doc_id")
            .groupBy("bucket", "i", "j").applyInArrow(compare, "u long, v long").distinct())


def near_duplicate_components(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` % of their union; ``kept`` marks the smallest id of each
    component. Words are runs without white space, A-Z counting as a-z. A text
    with fewer words is one shingle; one without words, or null, has none and
    links with nothing. Rows with equal doc_id count as one document and get
    equal results if their texts agree; a row without doc_id is kept, unlinked.
    """
    signed = written(signatures(docs, width), "signatures")
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    sets = ["set_a", "set_b", "n_shingles"]
    classes = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*sets)
                      .agg(F.min("doc_id").alias("doc_id")), "classes").select("doc_id", *sets)
    first = signed.join(classes, ["doc_id", *sets], "left_semi")
    members = first.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub <> last")
    members = written(members.join(hubs.drop("last"), "bucket"), "buckets")
    links = written(_links(members.where("doc_id <> hub").select(F.col("doc_id").alias("u"), F.col("hub").alias("v"))
                           .distinct(), signed, docs, width, percent), "links")
    found = written(connected_components(links), "components")

    placed = members.join(found, members.doc_id == found.node, "left").select(
        "bucket", "doc_id", "hub", F.coalesce("component_id", "doc_id").alias("c"))
    counts = placed.groupBy("bucket", "c").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("bucket").agg(F.max_by("c", F.struct("n", "c")).alias("largest"), F.count("*").alias("k")).where("k > 1")
    mixed = written(placed.join(mixed.drop("k"), "bucket"), "mixed")
    more = written(_links_across(mixed, signed, docs, width, percent), "links")
    if not more.isEmpty():
        found = written(connected_components(links.unionByName(more)), "components")

    by_set = classes.join(found, classes.doc_id == found.node, "left").select(
        *sets, F.coalesce("component_id", "doc_id").alias("component_id"))
    return (signed.select("doc_id", *sets).join(by_set, sets, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id; all columns stay.

    Rows that share a doc_id stay if one of them has a text to keep, so none is lost.
    """
    gone = near_duplicate_components(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their two-word shingles."""
    return near_duplicate_components(table(spark, folder, "documents"), width=2)
