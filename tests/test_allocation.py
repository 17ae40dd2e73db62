"""The shelf allocator on small stores whose best plans are known."""

import itertools
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfspace.operators import allocation as al
from shelfspace.plans import queries as q

CAP = 4


def allocated(spark, articles, space, *, frozen=(), bounds=None):
    """Planned facings by article of one section; articles: name -> (need state, width, beta, current facings)."""
    rows = [("s", "r", "b", "1A", "A", n, i, c, c == 0) for i, (n, w, b, c) in articles.items()]
    candidates = spark.createDataFrame(rows, "store_no string, region string, banner string, merged_cluster string, "
                                             "section_master string, need_state string, item_no string, current_facings int, new boolean")
    held = spark.createDataFrame([(i, i in frozen) for i in articles], "item_no string, frozen boolean")
    caps = spark.createDataFrame([("r", "b", "A", CAP)], "region string, banner string, section_master string, cap int")
    widths = spark.createDataFrame([(i, w) for i, (_, w, _, _) in articles.items()], "item_no string, width double")
    betas = candidates.join(spark.createDataFrame([(i, b) for i, (_, _, b, _) in articles.items()], "item_no string, beta double"), "item_no")
    sections = spark.createDataFrame([("s", "A", "D", 1, space, 0.0, 1, 1)],
                                     "store_no string, section_master string, department string, breaks int, space_per_break double, "
                                     "reserve double, min_breaks int, max_breaks int")
    if bounds is not None:
        bounds = spark.createDataFrame([("s", i, *x) for i, x in bounds.items()], "store_no string, item_no string, lower double, upper double")
    options = al.curve_options(candidates, caps, widths, betas, held)
    return {r["item_no"]: r["planned_facings"] for r in al.allocate_space(options, candidates, sections, held, share_bounds=bounds).collect()}


def test_a_step_too_wide_for_the_rest_leaves_room_to_narrower_ones(spark):
    got = allocated(spark, {"wide": ("n", 8.0, 90.0, 1), "next": ("n", 7.0, 60.0, 1), "thin": ("n", 1.0, 0.5, 1)}, 10.0)
    assert got == {"wide": 1, "next": 0, "thin": 2}


def test_stocked_articles_that_fit_are_kept_even_without_value(spark):
    assert allocated(spark, {"a": ("n", 1.0, 5.0, 1), "flat": ("n", 1.0, -2.0, 3), "new": ("n", 1.0, -2.0, 0)}, 20.0) == {"a": 4, "flat": 1, "new": 0}


def test_frozen_articles_keep_facings_above_the_cap(spark):
    assert allocated(spark, {"a": ("n", 1.0, 5.0, 6), "b": ("n", 1.0, 5.0, 1)}, 8.0, frozen=("a",)) == {"a": 6, "b": 2}


def test_unit_shares_hold_within_one_facing_and_freed_space_is_used(spark):
    articles = {"a": ("n", 1.0, 100.0, 1), "b": ("n", 1.0, 1.0, 1), "c": ("m", 1.0, 0.5, 1)}
    bounds = {"a": (0.0, 0.3), "b": (0.4, 1.0), "c": (0.0, 1.0)}
    got = allocated(spark, articles, 9.0, bounds=bounds)
    total = got["a"] + got["b"]
    assert got["a"] <= 0.3 * total + 1 and got["b"] >= 0.4 * total - 1
    assert sum(got.values()) == 9 or got["c"] == CAP


@pytest.mark.parametrize("seed", range(3))
def test_close_to_the_best_of_all_plans(spark, seed):
    rng = np.random.default_rng(seed)
    articles = {f"i{k}": (f"n{k % 2}", float(rng.integers(2, 9)), float(rng.integers(1, 40)), 1) for k in range(5)}
    width, beta = (np.array([a[k] for a in articles.values()]) for k in (1, 2))
    plans = np.array(list(itertools.product(range(CAP + 1), repeat=5)))
    covered = (plans[:, ::2].sum(axis=1) > 0) & (plans[:, 1::2].sum(axis=1) > 0)
    best = (np.log1p(plans) @ beta)[covered & (plans @ width <= 40)].max()
    got = allocated(spark, articles, 40.0)
    plan = np.array([got[i] for i in articles])
    assert plan @ width <= 40 and np.log1p(plan) @ beta >= 0.9 * best


@pytest.mark.parametrize("seed", range(4))
def test_departments_of_several_sections_are_close_to_the_best_plan(seed):
    """Three sections share six breaks; every split of breaks and all facings are tried."""
    rng = np.random.default_rng(seed)
    rows = []
    for section in "ABC":
        for k in range(3):
            beta = float(rng.integers(1, 40))
            rows.append(dict(store_no="s", section_master=section, item_no=f"{section}{k}", need_state=f"n{k % 2}", current_facings=1, frozen=False,
                             values=[beta * np.log1p(f) for f in range(CAP + 1)], width=float(rng.integers(2, 9)), lower=0.0, upper=1.0,
                             planned_breaks=2, current_breaks=2, min_breaks=1, max_breaks=4, space_per_break=12.0, reserve=0.0))
    articles = pd.DataFrame(rows)
    plans = np.array(list(itertools.product(range(CAP + 1), repeat=3)))
    covered = (plans[:, 0] + plans[:, 2] > 0) & (plans[:, 1] > 0)
    best = {}
    for section, own in articles.groupby("section_master"):
        value = sum(np.array(v)[plans[:, k]] for k, v in enumerate(own["values"]))
        best[section] = [value[covered & (plans @ own.width.to_numpy() <= 12 * q)].max(initial=-np.inf) for q in range(5)]
    optimum = max(best["A"][a] + best["B"][b] + best["C"][6 - a - b] for a in range(1, 5) for b in range(1, 5) if 1 <= 6 - a - b <= 4)
    planned = al._plan_department(articles).merge(articles, on="item_no", suffixes=("", "_"))
    value = sum(v[f] for v, f in zip(planned["values"], planned.planned_facings))
    used = (planned.planned_facings * planned.width).groupby(planned.section_master).sum()
    breaks = planned.groupby("section_master").planned_breaks.first()
    assert breaks.sum() <= 6 and (used <= 12 * breaks).all() and value >= 0.9 * optimum


def test_a_section_offered_thousands_of_new_articles_is_planned_in_little_memory():
    """Articles that are worth less and wider than enough others change nothing, however many there are."""
    rng = np.random.default_rng(0)
    row = dict(store_no="s", section_master="A", frozen=False, lower=0.0, upper=1.0, planned_breaks=2, current_breaks=2,
               min_breaks=2, max_breaks=2, space_per_break=30.0, reserve=0.0)
    article = lambda k, beta, width, facings: dict(row, item_no=f"i{k:05}", need_state=f"n{k % 3}", current_facings=facings, width=width,
                                                   values=[beta * np.log1p(f) for f in range(CAP + 1)])
    few = [article(k, float(rng.uniform(10, 40)), float(rng.uniform(2, 5)), int(k < 12)) for k in range(60)]
    many = few + [article(k, float(rng.uniform(0.1, 0.2)), float(rng.uniform(6, 9)), 0) for k in range(60, 4000)]
    wanted = al._plan_department(pd.DataFrame(few)).set_index("item_no").planned_facings
    articles = pd.DataFrame(many)
    tracemalloc.start()
    got = al._plan_department(articles).set_index("item_no").planned_facings
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(got) == 4000 and got[wanted.index].equals(wanted) and got.sum() == wanted.sum() > 12
    assert peak < 50e6


def test_stores_of_a_cluster_are_planned_from_one_list_of_offers(spark):
    """The plan is that of each store's own candidates, which are neither listed nor joined per store."""
    shelved = [(s, "r", "b", "A", i, f) for s, own in (("s1", {"x": 2, "y": 1}), ("s2", {"z": 3}), ("s3", {"y": 1, "e": 9})) for i, f in own.items()]
    planogram = spark.createDataFrame(shelved, "store_no string, region string, banner string, section_master string, item_no string, facings int")
    clusters = spark.createDataFrame([(s, "1A") for s in ("s1", "s2", "s3")], "store_no string, merged_cluster string")
    items = spark.createDataFrame([("x", "n", 3.0, 9.0, False), ("y", "n", 2.0, 4.0, False), ("z", "m", 4.0, 7.0, False), ("e", "m", 1.0, 1.0, True)],
                                  "item_no string, need_state string, width double, beta double, frozen boolean")
    caps = spark.createDataFrame([("r", "b", "A", CAP)], "region string, banner string, section_master string, cap int")
    betas = planogram.join(clusters, "store_no").join(items, "item_no").drop("store_no", "facings", "width", "frozen").distinct()
    bounds = betas.drop("beta").withColumns({"lower": F.lit(0.1), "upper": F.lit(0.9)})
    sections = spark.createDataFrame([(s, "A", "D", 2, 10.0, 0.0, 1, 4) for s in ("s1", "s2", "s3")],
                                     "store_no string, section_master string, department string, breaks int, space_per_break double, "
                                     "reserve double, min_breaks int, max_breaks int")
    candidates, widths = al.candidate_assortment(planogram, clusters, items, betas), items.select("item_no", "width")
    wanted = al.allocate_space(al.curve_options(candidates, caps, widths, betas, items), candidates, sections, items,
                               share_bounds=candidates.join(bounds, bounds.columns[:-2]))
    offers = al.cluster_offers(planogram, clusters, items, betas, betas, caps, widths, items, bounds)
    got = al.allocate_clusters(offers, planogram, clusters, sections)
    assert offers.count() == 4 and got.count() == 12 and sorted(got.collect()) == sorted(wanted.collect())
    counts = candidates.groupBy("store_no", "section_master").agg(F.count("*"), F.count_if("new"))
    assert sorted(al.candidate_counts(planogram, clusters, items, betas).collect()) == sorted(counts.collect())


def test_what_a_cluster_offers_is_ranked_once_for_all_its_stores(monkeypatch):
    """Stores with their own facings and room share one ranking, and each gets the plan it would get alone."""
    rng = np.random.default_rng(3)
    offers = pd.DataFrame([dict(section_master=s, need_state=f"n{k % 4}", item_no=f"{s}{k:02}", width=float(rng.uniform(2, 5)), frozen=k == 0,
                                values=rng.uniform(1, 40) * np.log1p(np.arange(CAP + 1)), lower=0.3 * (k == 1), upper=0.6) for s in "AB" for k in range(30)])
    shelves = pd.DataFrame([dict(store_no=f"s{n}", section_master=s, department="D", breaks=2, space_per_break=15.0 + n, reserve=1.0, min_breaks=1, max_breaks=4, spare=2,
                                 items=np.array([f"{s}{k:02}" for k in range(n, n + 6)]), facings=np.arange(1, 7)) for n in range(5) for s in "AB"])
    alone = pd.concat([al._plan_stores(offers, own) for _, own in shelves.groupby("store_no")], ignore_index=True)
    ranked, build = [], al._Offers
    monkeypatch.setattr(al, "_Offers", lambda own: ranked.append(own) or build(own))
    pd.testing.assert_frame_equal(al._plan_stores(offers, shelves), alone)
    assert len(ranked) == 2 and alone.store_no.nunique() == 5


def test_facing_counts_are_spelled_out_after_all_joins(spark):
    candidates = spark.createDataFrame([("s", "r", "b", "1A", "A", n, i) for n, i in (("n", "x"), (None, "y"))],
                                       "store_no string, region string, banner string, merged_cluster string, section_master string, need_state string, item_no string")
    caps = spark.createDataFrame([("r", "b", "A", 2)], "region string, banner string, section_master string, cap int")
    widths = spark.createDataFrame([("x", 3.0), ("y", 2.0)], "item_no string, width double")
    points = candidates.select("region", "banner", "section_master", "merged_cluster", "need_state", "item_no", F.lit("sales").alias("metric"),
                               F.explode(F.sequence(F.lit(0), F.lit(2))).alias("facings")).withColumn("value_alloc", F.col("facings") * 5.0)
    options = al.facing_options(candidates, caps, widths, points)
    assert {tuple(r) for r in options.collect()} == {("s", "x", 0, 0.0, 0.0), ("s", "x", 1, 3.0, 5.0), ("s", "x", 2, 6.0, 10.0),
                                                     ("s", "y", 0, 0.0, 0.0), ("s", "y", 1, 2.0, 0.0), ("s", "y", 2, 4.0, 0.0)}
    plan = options._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")


def test_no_plan_breaks_unit_shares(spark, data_dir):
    status = q.allocation_status(spark, os.path.join(data_dir, "sf0.001"))
    total = status.agg(F.sum("unit_share_violations"), F.sum("capacity_violations"), F.sum("bound_violations"), F.sum("uncovered_need_states")).first()
    assert tuple(total) == (0, 0, 0, 0)


def test_no_stocked_article_is_removed_that_would_fit(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan, space = q.space_allocation(spark, root), q.break_comparison(spark, root)
    left = space.select("store_no", "section_master", (F.col("planned_capacity") - F.col("planned_width")).alias("left"))
    widths = q.facing_options(spark, root).where("facings = 1").select("store_no", "item_no", "option_width")
    removed = plan.where("current_facings > 0 and planned_facings = 0").join(left, ["store_no", "section_master"]).join(widths, ["store_no", "item_no"])
    assert removed.where("option_width <= left").count() == 0
    assert plan.where("frozen and planned_facings <> current_facings").count() == 0


def test_margin_overlay_keeps_breaks_and_space_of_the_sales_plan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    sales, final = (job(spark, root).groupBy("store_no", "section_master").agg(F.max("planned_breaks").alias("b"), F.sum("planned_width").alias("w"))
                    for job in (q.space_allocation, q.apply_margin_plan))
    both = sales.join(final.select("store_no", "section_master", F.col("b").alias("b2"), F.col("w").alias("w2")), ["store_no", "section_master"])
    assert both.count() > 0 and both.where("b <> b2 or w2 > w + 1e-6").count() == 0
