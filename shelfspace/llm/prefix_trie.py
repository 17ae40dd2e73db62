"""The trie of conversation prefixes: which conversations begin with the same turns, and what sharing them saves.

Conversations are sorted as sequences of turns, so those that share a prefix
stand together. The longest common prefix (LCP) of each neighbouring pair is
kept in a sparse table of range minima. For every prefix of every row two
binary searches, one to each side, find how far the rows share it; the interval
between them holds the prefix's members.

Sorted rows are dealt out in ranges, one task each, however many rows are
alike. A prefix whose members lie in several ranges has a part of its sums in
each, and these are added up. Only the LCPs at the borders of ranges, one number
for each task, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspace.llm import textbytes as tb
from shelfspace.llm.storage import shared_folder, written

#: Turns in a range of sorted conversations.
RANGE_TURNS = 1_000_000
PART = "key_a long, key_b long, above_a long, above_b long, depth long, conv_id long, n_convs long, n_leaves long, saved_tokens long"


class RangeMinima:
    """Minima of any range of ``values`` from a table of the minima of all ranges of 1, 2, 4, ... numbers."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many numbers from ``start`` on, to the right (``step`` 1) or left (-1), are all ``least`` or more."""
        n, done = len(self.levels[0]), np.zeros(len(start), np.int64)
        for level in reversed(range(len(self.levels))):
            size = 2**level
            first = start + done if step > 0 else start - done - size + 1
            inside = (first >= 0) & (first + size <= n)
            minima = self.levels[level][np.where(inside, first, 0)]
            done += size * (inside & (minima >= least))
        return done


def _running(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from the start of each row up to every place."""
    sums = np.cumsum(values)
    return sums - np.repeat(np.r_[values.dtype.type(0), sums][np.cumsum(sizes) - sizes], sizes)


def _keys(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Two hashes of every prefix, after a 0 for the empty one: sums over its turns, each mixed with its place."""
    place = (np.arange(len(a)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint64)
    sums = [_running(tb.mixed(x.view(np.uint64) + tb.mixed(place, seed), seed), sizes) for seed, x in enumerate((a, b), 1)]
    return [np.r_[np.uint64(0), s].view(np.int64) for s in sums]


def _common(a: np.ndarray, b: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Turns that each row has in common with the row before it; -1 for the first."""
    both = np.minimum(sizes[1:], sizes[:-1])
    step = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    x, y = np.repeat(first[:-1], both) + step, np.repeat(first[1:], both) + step
    differs = np.flatnonzero((a[x] != a[y]) | (b[x] != b[y]))
    begins = np.cumsum(both) - both
    at = np.searchsorted(differs, begins)
    until = np.r_[differs, len(x)][at] - begins
    return np.r_[-1, np.minimum(until, both)]


def _nodes(conv_id: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, chars: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The prefixes of a range of sorted conversations, each with its part of the sums.

    ``before`` and ``after`` are the LCPs across the range's borders, -1 where
    no conversation lies beyond.
    """
    rows = len(sizes)
    first = np.cumsum(sizes) - sizes
    common = _common(a, b, first, sizes)
    minima = RangeMinima(common)
    # Every row has a prefix of each depth from 0 to its size.
    depths = sizes + 1
    row = np.repeat(np.arange(rows), depths)
    depth = np.arange(depths.sum()) - np.repeat(np.cumsum(depths) - depths, depths)
    left, right = row - minima.reach(row, depth, -1), row + minima.reach(row + 1, depth, 1)
    own = left == row  # the others were met in an earlier row
    left, right, depth = left[own], right[own], depth[own]

    keys, text = _keys(a, b, sizes), np.r_[0, _running(chars, sizes)]
    at = lambda values, row, depth: np.where(depth > 0, values[np.where(depth > 0, first[row] + depth, 0)], 0)

    # What a row shares with the row before it is stored once less; a row is a leaf's last if the next one leaves its path.
    shared = np.r_[before, common[1:]]
    saved = at(text, np.arange(rows), np.maximum(shared, 0))
    leaves = np.r_[0, np.cumsum(np.r_[common[1:], after] < sizes)]
    sums = np.r_[0, np.cumsum(saved)]
    counted = left + (shared[left] < depth)  # the first member of all saves nothing
    saving = sums[right + 1] - sums[counted] - (right + 1 - counted) * at(text, left, depth - 1)
    members = right - left + 1
    least = np.minimum.reduceat(np.r_[conv_id, conv_id[-1:]], np.stack([left, right + 1], axis=1).ravel())[::2]
    columns = [at(keys[0], left, depth), at(keys[1], left, depth), at(keys[0], left, depth - 1), at(keys[1], left, depth - 1),
               depth, least, members, leaves[right + 1] - leaves[left], saving]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=[c.split()[0] for c in PART.split(", ")])


def _sequences(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """(conv_id, number of turns, turns' two hashes and code points) of all rows of a task, in order."""
    parts = []
    for batch in batches:
        turns = batch.column(1)
        flat = turns.flatten()
        parts.append((batch.column(0).to_numpy(), turns.value_lengths().to_numpy().astype(np.int64), *(flat.field(k).to_numpy() for k in range(3))))
    return tuple(map(np.concatenate, zip(*parts))) if parts else ()


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns): each turn as two hashes of role and text and the text's code points, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                                                F.length(text).cast("long").alias("chars")).alias("t"))
    if conversations is not None:
        own = own.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("t"))
    return own.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["chars"].alias("chars"))).alias("turns"))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """(key_a, key_b, ends_sha256) from (key_a, key_b, conv_id), read in order so that no list of ids is ever held."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for own, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[:2]):
                text = ",".join(str(r[2]) for r in rows)
                if own == key:
                    sha.update(f",{text}".encode())
                    continue
                if key is not None:
                    done.append((*key, sha.hexdigest()))
                key, sha = own, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                             names=["key_a", "key_b", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_pylist([{"key_a": key[0], "key_b": key[1], "ends_sha256": sha.hexdigest()}])

    keys = ["key_a", "key_b"]
    return ends.repartition(*keys).sortWithinPartitions(*keys, "conv_id").mapInArrow(digest, "key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has conv_id, turn, role and text. Turns are read in order of
    ``turn``, null first and equal ones by role and hash of the text; a null
    role or text is empty. ``conversations`` (conv_id) may name conversations
    without a turn. Rows without conv_id take no part; no rows give no trie.

    - conv_id: the smallest id of the members, which are the conversations that begin with the sequence
    - depth: its number of turns; parent_conv_id: conv_id of the sequence without its last turn
    - n_convs, n_children, n_leaves: members, sequences one turn longer, and sequences below it that none continues
    - saved_tokens: code points that needn't be read again if texts below it that several members share are read once
    - ends_sha256: SHA-256 of the ids of members that end here, in order and joined by commas
    """
    rows = written(turn_sequences(turns, conversations), "sequences")
    n_turns = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shared_folder(turns.sparkSession)  # checkpoint() needs one; checkpointed rows keep their order and ranges in every later read
    ordered = (rows.repartitionByRange(n_turns // RANGE_TURNS + 1, "turns", "conv_id")
               .sortWithinPartitions("turns", "conv_id").checkpoint())

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = first or batch.slice(0, 1), batch.slice(len(batch) - 1)
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), first.column(1), last.column(1)], names=["part", "first", "last"])

    kind = ordered.schema["turns"].dataType.simpleString()
    borders = ordered.mapInArrow(outer, f"part long, first {kind}, last {kind}").withColumn(
        "previous", F.lag("last").over(Window.orderBy("part")))  # one row for each task
    same = F.transform(F.arrays_zip("previous", "first"), lambda z: z["previous"].eqNullSafe(z["first"]))
    common = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)) - 1
    found = borders.select("part", F.coalesce(common, F.lit(-1)).alias("lcp")).orderBy("part").collect()
    around = {r.part: (r.lcp, after.lcp if after else -1) for r, after in zip(found, [*found[1:], None])}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _sequences(batches)
        if own and len(own[0]):
            yield _nodes(*own, *around[TaskContext.get().partitionId()])

    def end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv_id, sizes, a, b, _ = _sequences(iter([batch]))
            keys = [k[np.cumsum(sizes) * (sizes > 0)] for k in _keys(a, b, sizes)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(conv_id)], names=["key_a", "key_b", "conv_id"])

    keys, above = ["key_a", "key_b"], ["above_a", "above_b"]
    nodes = written(ordered.mapInArrow(build, PART).groupBy(*keys, *above, "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")]), "nodes")
    children = nodes.where("depth > 0").groupBy(*[F.col(c).alias(k) for c, k in zip(above, keys)]).agg(F.count("*").alias("n_children"))
    digests = _ends_digests(ordered.mapInArrow(end, "key_a long, key_b long, conv_id long"))
    parents = nodes.select(*[F.col(k).alias(c) for c, k in zip(above, keys)], F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(children, keys, "left").join(digests, keys, "left").join(parents, above, "left").select(
        "conv_id", F.col("depth"), F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
