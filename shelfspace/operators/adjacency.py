"""Section adjacency: which sections are bought together, and an aisle order.

A group is a region, banner and department. Co-occurrence counts come from
a self-join of distinct basket-sections on the basket key: a basket holds a
handful of sections, so the join emits only the pairs that really occur.
The tour and the section clusters run per group on a complete distance
table whose size is bounded by the number of sections in a department.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspace.operators.hierarchy import cluster_from_distances

GROUP = ["region", "banner", "department"]

# Largest group solved exactly (Held-Karp); larger ones use nearest neighbour and 2-opt.
EXACT_TOUR_LIMIT = 20


def basket_sections(sectioned_lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct (group, basket, section) rows.

    ``sectioned_lines`` are till lines with their planogram section;
    ``departments`` is the clean planogram with department, by store and article.
    """
    dept = departments.select("store_no", "item_no", "department")
    return (
        sectioned_lines.join(dept, ["store_no", "item_no"], "inner")
        .select("region", "banner", "department", "transaction_rk", "section_master")
        .distinct()
    )


def section_association_distances(baskets: DataFrame) -> DataFrame:
    """Lift and distance of every ordered section pair that shares a basket.

    With N baskets in a group: expected = n_a*n_b/N^2, lift = (n_ab/N)/expected,
    distance = 1/lift.
    """
    totals = baskets.groupBy(*GROUP).agg(F.count_distinct("transaction_rk").alias("total_baskets"))
    per_section = baskets.groupBy(*GROUP, "section_master").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.select(*GROUP, "transaction_rk", F.col("section_master").alias("section_a"))
    b = baskets.select(*GROUP, "transaction_rk", F.col("section_master").alias("section_b"))
    pairs = (
        a.join(b, [*GROUP, "transaction_rk"], "inner")
        .where(F.col("section_a") != F.col("section_b"))
        .groupBy(*GROUP, "section_a", "section_b")
        .agg(F.count(F.lit(1)).alias("pair_baskets"))
    )
    na = per_section.select(*GROUP, F.col("section_master").alias("section_a"), F.col("n").alias("baskets_a"))
    nb = per_section.select(*GROUP, F.col("section_master").alias("section_b"), F.col("n").alias("baskets_b"))
    n = F.col("total_baskets").cast("double")
    expected = F.col("baskets_a") * F.col("baskets_b") / (n * n)
    lift = (F.col("pair_baskets") / n) / F.col("expected")
    return (
        pairs.join(na, [*GROUP, "section_a"]).join(nb, [*GROUP, "section_b"]).join(totals, GROUP)
        .withColumn("expected", expected)
        .withColumn("lift", lift)
        .withColumn("distance", 1.0 / F.col("lift"))
        .select(*GROUP, "section_a", "section_b", "pair_baskets", "baskets_a", "baskets_b",
                "total_baskets", "expected", "lift", "distance")
    )


def complete_distances(baskets: DataFrame, distances: DataFrame) -> DataFrame:
    """Every ordered pair of a group's sections; unseen pairs take the group's largest distance.

    Sections are numbered from 0 in binary order within the group.
    """
    sections = baskets.select(*GROUP, "section_master").distinct()
    indexed = sections.withColumn(
        "idx", (F.row_number().over(Window.partitionBy(*GROUP).orderBy("section_master")) - 1).cast("int")
    )
    a = indexed.select(*GROUP, F.col("section_master").alias("section_a"), F.col("idx").alias("index_a"))
    b = indexed.select(*GROUP, F.col("section_master").alias("section_b"), F.col("idx").alias("index_b"))
    largest = distances.groupBy(*GROUP).agg(F.max("distance").alias("_max"))
    seen = distances.select(*GROUP, "section_a", "section_b", F.col("distance").alias("_d"))
    return (
        a.join(b, GROUP, "inner")
        .where(F.col("section_a") != F.col("section_b"))
        .join(seen, [*GROUP, "section_a", "section_b"], "left")
        .join(largest, GROUP, "left")
        .select(
            *GROUP, "section_a", "section_b", "index_a", "index_b",
            F.coalesce("_d", "_max").alias("distance"), F.col("_d").isNotNull().alias("observed"),
        )
    )


def _held_karp(d: np.ndarray) -> list[int]:
    """Exact shortest closed tour from node 0 by dynamic programming over subsets.

    ``cost[mask, j]`` is the shortest path from node 0 through the nodes of
    ``mask`` ending at ``j``; each mask is one vectorised step.
    """
    n = len(d)
    if n <= 2:
        return list(range(n))
    m = n - 1
    full = 1 << m
    sub = d[1:, 1:]
    cost = np.full((full, m), np.inf)
    parent = np.full((full, m), -1, dtype=np.int32)
    for k in range(m):
        cost[1 << k, k] = d[0, k + 1]
    bits = np.arange(m)
    for mask in range(1, full):
        if mask & (mask - 1) == 0:
            continue
        js = bits[(mask >> bits) & 1 == 1]
        cand = cost[mask ^ (1 << js)] + sub[:, js].T
        best = np.argmin(cand, axis=1)
        cost[mask, js] = cand[np.arange(len(js)), best]
        parent[mask, js] = best
    k = int(np.argmin(cost[full - 1] + d[1:, 0]))
    mask = full - 1
    path = []
    while k >= 0 and mask:
        path.append(k + 1)
        pk = int(parent[mask, k])
        mask ^= 1 << k
        k = pk
    return [0, *reversed(path)]


def _nearest_neighbour_2opt(d: np.ndarray) -> list[int]:
    """Nearest-neighbour tour from node 0 improved until no 2-opt move shortens it; ``d`` is symmetric."""
    n = len(d)
    order = [0]
    left = set(range(1, n))
    while left:
        last = order[-1]
        nxt = min(left, key=lambda j: (d[last, j], j))
        order.append(nxt)
        left.remove(nxt)
    improved = True
    while improved:
        improved = False
        for i, j in itertools.combinations(range(1, n), 2):
            a, b = order[i - 1], order[i]
            c, e = order[j], order[(j + 1) % n]
            delta = d[a, c] + d[b, e] - d[a, b] - d[c, e]
            if delta < -1e-12:
                order[i:j + 1] = reversed(order[i:j + 1])
                improved = True
    return order


def shortest_tour(d: np.ndarray, exact_limit: int = EXACT_TOUR_LIMIT) -> list[int]:
    """A closed tour from node 0; of a tour and its reverse the one whose second node is smaller."""
    n = len(d)
    if n <= 1:
        return list(range(n))
    order = _held_karp(d) if n <= exact_limit else _nearest_neighbour_2opt(d)
    if n > 2 and order[-1] < order[1]:
        order = [order[0], *reversed(order[1:])]
    return order


TOUR_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("banner", T.StringType()),
    T.StructField("department", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("section_master", T.StringType()), T.StructField("step_distance", T.DoubleType()),
    T.StructField("cumulative_distance", T.DoubleType()),
])


def _tour_group(pdf: pd.DataFrame) -> pd.DataFrame:
    names = pd.concat([
        pdf[["index_a", "section_a"]].set_axis(["idx", "name"], axis=1),
        pdf[["index_b", "section_b"]].set_axis(["idx", "name"], axis=1),
    ]).drop_duplicates("idx").sort_values("idx")
    n = len(names)
    d = np.zeros((n, n))
    d[pdf["index_a"].to_numpy(), pdf["index_b"].to_numpy()] = pdf["distance"].fillna(0.0).to_numpy()
    order = shortest_tour(d)
    lookup = dict(zip(names["idx"], names["name"]))
    steps = [0.0] + [float(d[order[i - 1], order[i]]) for i in range(1, n)]
    return pd.DataFrame({
        "region": pdf["region"].iloc[0], "banner": pdf["banner"].iloc[0],
        "department": pdf["department"].iloc[0], "position": np.arange(n, dtype=np.int32),
        "section_master": [lookup[i] for i in order], "step_distance": steps,
        "cumulative_distance": np.cumsum(steps),
    })


def aisle_order(complete: DataFrame) -> DataFrame:
    """Shortest closed tour per group, one row per position; the closing leg is not counted.

    Each group is one task holding its section distance matrix (sections of
    one department, so bounded by the department's size).
    """
    cols = [*GROUP, "section_a", "section_b", "index_a", "index_b", "distance"]
    return complete.select(*cols).groupBy(*GROUP).applyInPandas(_tour_group, TOUR_SCHEMA)


def section_clusters(complete: DataFrame, *, excluded: list[str] | None = None,
                     min_cluster_size: int = 1, deep_split: int = 4) -> DataFrame:
    """Related-category groups per department: Ward tree over distances with a dynamic cut."""
    d = complete
    if excluded:
        d = d.where(~F.col("section_a").isin(excluded) & ~F.col("section_b").isin(excluded))
    edges = d.select(
        F.concat_ws("|", *GROUP).alias("group_key"), F.col("section_a").alias("a"),
        F.col("section_b").alias("b"), F.col("distance"),
    )
    labels = cluster_from_distances(edges, method="dynamic", min_cluster_size=min_cluster_size,
                                    deep_split=deep_split)
    keys = complete.select(*GROUP).distinct().withColumn("group_key", F.concat_ws("|", *GROUP))
    return labels.join(keys, "group_key").select(
        *GROUP, F.col("member").alias("section_master"), F.col("cluster").alias("section_cluster")
    )
