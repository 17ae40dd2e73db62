"""Need states from article vectors, distances in blocks, and long aisle tours."""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfspace.operators import need_states as ns
from shelfspace.operators.adjacency import shortest_tour

SECTION = "region string, banner string, section_master string"


def test_planted_substitutes_become_need_states(spark):
    # Each customer buys articles of one of four groups only.
    groups = [[f"{g}{k}" for k in range(6)] for g in "abcd"]
    rows = [("r", "b", "s", f"c{g}{n}", *sorted(pair)) for g, own in enumerate(groups) for n in range(12) for pair in itertools.combinations(own, 2)]
    pairs = spark.createDataFrame(rows, f"{SECTION}, customer_card_id string, item_lo string, item_hi string")
    labels = ns.need_state_labels(ns.item_embeddings(pairs, dim=16, epochs=60)).toPandas()
    assert sorted(sorted(own.item_no) for _, own in labels.groupby("need_state")) == groups


def embeddings(spark, n, dim=8):
    rng = np.random.default_rng(2)
    rows = [("r", "b", section, f"{k:03}", rng.normal(size=dim).tolist(), None) for section, size in (("s", n), ("one", 1)) for k in range(size)]
    rows += [("r", "b", "s", "zero", [0.0] * dim, None), ("r", "b", "failed", None, None, "no pairs")]
    return spark.createDataFrame(rows, f"{SECTION}, item_no string, vector array<double>, error string")


def test_distances_do_not_depend_on_blocks(spark):
    key = ["section_master", "item_a", "item_b"]
    whole, parts = (ns.item_distances(embeddings(spark, 20), block=b).toPandas().sort_values(key, ignore_index=True) for b in (1000, 6))
    assert len(whole) == 21 * 21 + 1
    pd.testing.assert_frame_equal(whole, parts)
    assert (whole[whole.item_a == whole.item_b][["cosine", "distance"]] == [1.0, 0.0]).all(axis=None)


def test_nearest_items_need_only_the_nearest_of_each_block(spark):
    vectors = embeddings(spark, 20)
    twin = vectors.where("item_no = '003'").withColumn("item_no", F.lit("0031"))  # equally similar to all others
    vectors = vectors.union(twin)
    key = ["section_master", "item_a", "rank"]
    few = ns.item_distances(vectors, block=6, nearest=3)
    whole, parts = (ns.nearest_items(d, k=3).toPandas().sort_values(key, ignore_index=True) for d in (ns.item_distances(vectors), few))
    assert len(whole) == 22 * 3
    pd.testing.assert_frame_equal(whole, parts)
    assert few.count() <= 22 * 4 * 3


BASKETS = f"{SECTION}, customer_card_id string, transaction_rk long, item_no string"


def test_visits_count_different_baskets_of_known_customers(spark):
    bought = [("a", 1), ("a", 1), ("a", 2), ("a", None), ("b", 1), ("b", 2), ("b", 3), (None, 1), (None, 2), (None, 3)]
    rows = spark.createDataFrame([("r", "b", "s", c, t, f"i{k}") for k, (c, t) in enumerate(bought)], BASKETS)
    assert {r.visits for r in ns.count_visits(rows).where("customer_card_id = 'a'").collect()} == {2}
    frequent, both = ns.support_filters(rows)
    assert sorted(r.item_no for r in frequent.collect()) == sorted(r.item_no for r in both.collect()) == ["i4", "i5", "i6"]


def test_pairs_are_formed_without_joins_and_kept_once_without_a_shuffle(spark):
    rows = spark.createDataFrame([("r", "b", "s", "c", t, i) for t, i in ((1, "x"), (2, "y"), (3, "z"), (3, "x"))], BASKETS)
    pairs = ns.substitute_pairs(rows)
    once, anyhow = (ns.training_pairs(pairs, min_items=2, both_orders=b)[0] for b in (True, False))
    assert sorted(once.collect()) == sorted(anyhow.collect()) and once.count() == 3
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_one_article_is_one_need_state(spark):
    labels = ns.need_state_labels(embeddings(spark, 0)).toPandas()
    assert sorted(zip(labels.section_master, labels.item_no, labels.need_state)) == [("one", "000", "1"), ("s", "zero", "1")]


def test_no_swap_shortens_a_long_tour():
    points = np.random.default_rng(5).random((25, 2))
    d = np.linalg.norm(points[:, None] - points, axis=2)
    tour = shortest_tour(d)
    length = lambda t: sum(d[a, b] for a, b in zip(t, [*t[1:], t[0]]))
    assert sorted(tour) == list(range(25))
    assert all(length(tour[:i] + tour[i:j + 1][::-1] + tour[j + 1:]) > length(tour) - 1e-9 for i, j in itertools.combinations(range(1, 25), 2))
