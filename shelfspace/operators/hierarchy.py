"""Grouped agglomerative clustering (Ward) as one Spark job for many groups.

Need states, store clusters, feature groups and section groups all cluster
many small, independent groups: the sections of a scope, the stores of a
scope, the features of a scope. Spark builds each group's distances or
feature vectors from the fact tables; ``applyInPandas`` then sends each
group to one task, which runs Ward merging with the nearest-neighbour chain
and cuts the tree. Memory is quadratic in the group size where distances are
given (sections of a department) and linear where vectors are (stores of a scope).

Merges use the Lance-Williams update for Ward's criterion. Clusters are
numbered 1.. by their smallest member so labels are stable across runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL_SCHEMA = T.StructType([
    T.StructField("group_key", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

# Largest core scatter of a cluster branch, as a fraction of the tree's height
# range, by deep-split level 0..4; the smallest gap is 3/4 of the remainder.
CORE_SCATTER = [0.64, 0.73, 0.82, 0.91, 0.95]

# Largest group that one task will cluster from a distance matrix; a larger group
# fails loudly instead of exhausting executor memory. Vectors have no such limit.
MAX_GROUP_SIZE = 20_000


def ward_linkage(dist: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """Ward merges of a square distance matrix as rows (a, b, height, size), sorted by height.

    Nodes 0..n-1 are members; merge i creates node n+i (as in a standard
    linkage matrix). Uses the nearest-neighbour chain, valid because Ward
    linkage is reducible. ``sizes`` gives starting cluster sizes when the
    nodes are already clusters (their distances then being Ward distances).
    """
    n = len(dist)
    if n < 2:
        return np.zeros((0, 4))
    d = np.array(dist, dtype=float)
    np.fill_diagonal(d, np.inf)
    size = np.ones(n) if sizes is None else np.asarray(sizes, dtype=float).copy()
    active = np.ones(n, dtype=bool)
    slot_id = np.arange(n)
    raw = []
    chain: list[int] = []
    remaining = n
    while remaining > 1:
        if not chain:
            chain.append(int(np.flatnonzero(active)[0]))
        a = chain[-1]
        row = np.where(active, d[a], np.inf)
        row[a] = np.inf
        b = int(np.argmin(row))
        if len(chain) > 1 and row[chain[-2]] <= row[b]:
            b = chain[-2]
        if len(chain) > 1 and b == chain[-2]:
            chain.pop()
            chain.pop()
            dab = d[a, b]
            ni, nj = size[a], size[b]
            nk = size
            upd = np.sqrt(np.maximum(((ni + nk) * d[a] ** 2 + (nj + nk) * d[b] ** 2 - nk * dab ** 2) / (ni + nj + nk), 0.0))
            keep, gone = (a, b) if a < b else (b, a)
            d[keep, :] = upd
            d[:, keep] = upd
            d[keep, keep] = np.inf
            d[gone, :] = np.inf
            d[:, gone] = np.inf
            active[gone] = False
            raw.append((slot_id[a], slot_id[b], dab, ni + nj, keep))
            size[keep] = ni + nj
            slot_id[keep] = -len(raw)  # provisional id of this merge
            remaining -= 1
            chain = [c for c in chain if active[c]]
        else:
            chain.append(b)
    return _standard_merges(raw, n)


def _standard_merges(raw: list[tuple], n: int) -> np.ndarray:
    """Merges ordered by height, their nodes numbered as in a standard linkage matrix."""
    order = sorted(range(len(raw)), key=lambda i: raw[i][2])
    new_id = {}
    out = np.zeros((len(raw), 4))
    for pos, i in enumerate(order):
        new_id[-(i + 1)] = n + pos
    for pos, i in enumerate(order):
        a, b, h, s, _ = raw[i]
        a = new_id.get(a, a) if a < 0 else a
        b = new_id.get(b, b) if b < 0 else b
        out[pos] = (min(a, b), max(a, b), h, s)
    return out


def _components(n: int, merges: np.ndarray, upto: int) -> np.ndarray:
    parent = list(range(n + len(merges)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(len(merges)):
        node = n + i
        a, b = int(merges[i, 0]), int(merges[i, 1])
        if i < upto:
            parent[find(a)] = node
            parent[find(b)] = node
    roots = np.array([find(x) for x in range(n)])
    return _number_by_smallest_member(roots)


def _number_by_smallest_member(raw_labels: np.ndarray) -> np.ndarray:
    first = {}
    for i, r in enumerate(raw_labels):
        first.setdefault(r, len(first) + 1)
    return np.array([first[r] for r in raw_labels], dtype=np.int32)


def cut_k(merges: np.ndarray, n: int, k: int) -> np.ndarray:
    """Labels 1..k from the first n-k merges."""
    k = max(1, min(k, n))
    return _components(n, merges, n - k)


def _branches(merges: np.ndarray, n: int, min_cluster_size: int, deep_split: int) -> np.ndarray:
    """Dynamic branch cut of a merge tree (after Langfelder, Zhang and Horvath, 2008).

    Merges are replayed from the bottom. At each merge, a branch counts as a
    cluster when it has at least ``min_cluster_size`` members, its core (its
    earliest merges) is tight, and it stands apart from the merge joining it
    by a clear gap; the core-scatter and gap limits loosen with ``deep_split``
    (0..4), relative to the tree's height range. Two qualifying branches stay
    separate clusters; others merge on. Members outside any cluster have label 0.
    """
    if n <= 1 or len(merges) == 0:
        return np.ones(n, dtype=np.int64)
    heights = merges[:, 2]
    ref = float(np.quantile(heights, 0.05))
    cut = ref + 0.99 * (float(heights.max()) - ref)
    span = max(cut - ref, 1e-12)
    scatter_limit = ref + CORE_SCATTER[max(0, min(deep_split, 4))] * span
    gap_limit = (1.0 - CORE_SCATTER[max(0, min(deep_split, 4))]) * 0.75 * span
    core_size = int(min_cluster_size / 2 + np.sqrt(min_cluster_size / 2))

    # A branch: its members, its merge heights in order, its top height, and clusters found inside it.
    members = {i: [i] for i in range(n)}
    inner = {i: [] for i in range(n)}
    top = {i: 0.0 for i in range(n)}
    found: dict[int, list[list[int]]] = {i: [] for i in range(n)}

    def qualifies(node: int, h: float) -> bool:
        size = len(members[node])
        if size < max(min_cluster_size, 2):  # a single member has no core to judge
            return False
        core = inner[node]
        scatter = float(np.mean(core)) if core else 0.0
        return scatter <= scatter_limit and (h - top[node]) >= gap_limit

    for k, (a, b, h, _) in enumerate(merges):
        node, a, b = n + k, int(a), int(b)
        if h > cut:
            break
        qa, qb = qualifies(a, h), qualifies(b, h)
        if found[a] or found[b] or (qa and qb):
            clusters = found[a] + found[b]
            for child, q in ((a, qa), (b, qb)):
                if not found[child] and q:
                    clusters.append(members[child])
            found[node] = clusters
        else:
            found[node] = []
        members[node] = members.pop(a) + members.pop(b)
        inner[node] = sorted(inner.pop(a) + inner.pop(b) + [h])[:max(1, core_size - 1)]  # the core is all that counts
        top[node] = h
        found.pop(a), found.pop(b)
    clusters = []
    for node, m in members.items():
        if found[node]:
            clusters.extend(found[node])
        elif len(m) >= min_cluster_size:
            clusters.append(m)
    labels = np.zeros(n, dtype=np.int64)
    for i, c in enumerate(clusters, start=1):
        labels[c] = i
    return labels if clusters else np.ones(n, dtype=np.int64)


def cut_dynamic(merges: np.ndarray, dist: np.ndarray, *, min_cluster_size: int, deep_split: int) -> np.ndarray:
    """Labels of the dynamic cut; members outside any branch join the cluster at the smallest mean distance."""
    labels = _branches(merges, len(dist), min_cluster_size, deep_split)
    free = labels == 0
    if free.any():
        means = np.stack([dist[np.ix_(free, labels == i)].mean(axis=1) for i in range(1, labels.max() + 1)], axis=1)
        labels[free] = means.argmin(axis=1) + 1
    return _number_by_smallest_member(labels)


def cut_dynamic_vectors(merges: np.ndarray, x: np.ndarray, *, min_cluster_size: int, deep_split: int) -> np.ndarray:
    """Labels of the dynamic cut; members outside any branch join the cluster with the nearest centre."""
    labels = _branches(merges, len(x), min_cluster_size, deep_split)
    free = labels == 0
    if free.any():
        centres = np.stack([x[labels == i].mean(axis=0) for i in range(1, labels.max() + 1)])
        nearness = x[free] @ centres.T - (centres**2).sum(axis=1) / 2
        labels[free] = nearness.argmax(axis=1) + 1
    return _number_by_smallest_member(labels)


def _square(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    members = sorted(set(pdf["a"]).union(pdf["b"]))
    if len(members) > MAX_GROUP_SIZE:
        raise ValueError(f"group of {len(members)} members exceeds {MAX_GROUP_SIZE}")
    pos = {m: i for i, m in enumerate(members)}
    d = np.zeros((len(members), len(members)))
    d[pdf["a"].map(pos).to_numpy(), pdf["b"].map(pos).to_numpy()] = pdf["distance"].fillna(0.0).to_numpy()
    d = np.maximum(d, d.T)
    return members, d


def cluster_from_distances(edges: DataFrame, *, method: str = "k", k: int = 3,
                           min_cluster_size: int = 1, deep_split: int = 2) -> DataFrame:
    """Ward clusters per group from an edge table (group_key, a, b, distance).

    ``method='k'`` cuts at k clusters; ``'dynamic'`` uses the dynamic cut;
    ``'dynamic_count'`` lets the dynamic cut pick only the number of
    clusters and labels by a Ward clustering of the distance rows as vectors.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        members, d = _square(pdf)
        n = len(members)
        merges = ward_linkage(d)
        if method == "k":
            labels = cut_k(merges, n, k)
        elif method == "dynamic":
            labels = cut_dynamic(merges, d, min_cluster_size=min_cluster_size, deep_split=deep_split)
        else:
            count = len(set(cut_dynamic(merges, d, min_cluster_size=min_cluster_size, deep_split=deep_split)))
            sq = (d * d).sum(1)
            vec_d = np.sqrt(np.maximum(sq[:, None] + sq[None, :] - 2.0 * d @ d.T, 0.0))
            labels = cut_k(ward_linkage(vec_d), n, count)
        return pd.DataFrame({"group_key": pdf["group_key"].iloc[0], "member": members, "cluster": labels})

    return edges.select("group_key", "a", "b", "distance").groupBy("group_key").applyInPandas(run, LABEL_SCHEMA)


def ward_of_vectors(x: np.ndarray) -> np.ndarray:
    """Ward merges of row vectors, as ``ward_linkage`` gives them, with memory for the vectors only.

    The distance of two clusters follows from their centroids and sizes, so no
    distance matrix is kept.
    """
    centre, size = np.array(x, dtype=float), np.ones(len(x))
    slot_id, active = np.arange(len(x)), np.ones(len(x), dtype=bool)
    raw, chain = [], []
    while len(raw) < len(x) - 1:
        if not chain:
            chain.append(int(np.flatnonzero(active)[0]))
        a = chain[-1]
        row = np.sqrt(2 * size[a] * size / (size[a] + size) * ((centre - centre[a]) ** 2).sum(axis=1))
        row[~active] = np.inf
        row[a] = np.inf
        b = int(np.argmin(row))
        if len(chain) > 1 and row[chain[-2]] <= row[b]:
            keep, gone = sorted((a, chain[-2]))
            total = size[keep] + size[gone]
            raw.append((slot_id[a], slot_id[chain[-2]], row[chain[-2]], total, keep))
            centre[keep] = (size[keep] * centre[keep] + size[gone] * centre[gone]) / total
            size[keep], active[gone], slot_id[keep] = total, False, -len(raw)
            del chain[-2:]
        else:
            chain.append(b)
    return _standard_merges(raw, len(x))


def cluster_from_features(features: DataFrame, *, k: int = 3) -> DataFrame:
    """Ward clusters (Euclidean) per group from long features (group_key, member, feature, value).

    A member without a feature has value 0 for it. Groups of one member get
    cluster 1. Each group is one task that holds its members' vectors.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="member", columns="feature", values="value", aggfunc="sum", fill_value=0.0)
        wide = wide.sort_index()
        labels = cut_k(ward_of_vectors(wide.to_numpy(dtype=float)), len(wide), k)
        return pd.DataFrame({"group_key": pdf["group_key"].iloc[0], "member": wide.index.astype(str), "cluster": labels})

    return features.select("group_key", "member", "feature", "value").groupBy("group_key").applyInPandas(run, LABEL_SCHEMA)
