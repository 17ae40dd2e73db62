"""Small hand-built cases with known answers, ties, NULLs and one-row groups."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from shelfspace.operators import adjacency as adj
from shelfspace.operators import hierarchy as hc
from shelfspace.operators import need_states as ns
from shelfspace.operators import planogram as pog
from shelfspace.operators import quality
from shelfspace.operators import results as res
from shelfspace.operators import elasticity as el


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_section_from_name_examples(spark):
    df = spark.createDataFrame(
        [("THE ICE CREAM & MORE 7FT",), ("yogurt, 7 ft",), ("4FT MILK",), ("NO DIGITS",), ("canned fish, 4 ft",)],
        "section_name string",
    )
    got = dict(df.select("section_name", pog.section_from_name("section_name").alias("s")).collect())
    assert got == {"THE ICE CREAM & MORE 7FT": "Icecream", "yogurt, 7 ft": "Yogurt", "4FT MILK": None,
                   "NO DIGITS": None, "canned fish, 4 ft": "Cannedfish"}


def test_second_feed_section_and_date(spark):
    df = spark.createDataFrame(
        [("s1", "sm-Légumes surgelés 2 sections b", "03feb2024", "000123", 2, 1.0, 1.0, 1.0, 1, 48),
         ("s1", "SM - Fromage 4 pieds", "14AUG2024", "0000456", None, 1.0, 1.0, 1.0, 1, 48),
         ("s1", "Fromage 4 pieds", "xx", "7", 1, 1.0, 1.0, 1.0, 1, 48)],
        "store string, section_name string, release_date string, stockcode string, facings int, width double, "
        "height double, depth double, shelf_number int, length_section_inches int",
    )
    got = rows(pog.clean_second_feed(df), "section_src", "item_no", "release_date")
    assert got == sorted([("Légumes surgelés", "123", dt.date(2024, 2, 3)), ("Fromage", "456", dt.date(2024, 8, 14)),
                          (None, "7", None)], key=lambda r: tuple(str(x) for x in r))


def test_latest_planogram_prefers_date_then_items_then_name(spark):
    cols = "store string, section_name string, section_src string, item_no string, release_date date, facings int, " \
           "width double, length_section_inches double, casepack int"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
    df = spark.createDataFrame([
        ("s", "MILK 4FT", "Milk", "1", d1, 1, 1.0, 48.0, None),
        ("s", "MILK 4FT B", "Milk", "2", d2, 2, 1.0, 48.0, None),
        ("s", "MILK 4FT B", "Milk", "2", d2, 5, 1.0, 48.0, None),  # repeated row: the largest facings wins
        ("t", "EGGS 4FT", "Eggs", "3", d1, 1, 1.0, 48.0, None),
        ("t", "EGGS 4FT A", "Eggs", "4", d1, 1, 1.0, 48.0, None),
        ("t", "EGGS 4FT A", "Eggs", "5", d1, 1, 1.0, 48.0, None),
    ], cols)
    got = rows(pog.latest_planogram(df), "store", "section_name", "item_no", "facings")
    assert got == [("s", "MILK 4FT B", "2", 5), ("t", "EGGS 4FT A", "4", 1), ("t", "EGGS 4FT A", "5", 1)]


def test_impute_facings_picks_most_similar_donor(spark):
    cols = "store string, section_name string, item_no string, facings int"
    df = spark.createDataFrame([
        ("r", "P", "a", None), ("r", "P", "b", 2), ("r", "P", "c", 3),
        ("d1", "P", "a", 9), ("d1", "P", "b", 9),                     # two shared articles, large difference
        ("d2", "P", "a", 4), ("d2", "P", "b", 2), ("d2", "P", "c", 3),  # three shared articles: chosen
        ("d3", "P", "a", None), ("d3", "P", "b", 1),                  # not complete: never a donor
    ], cols)
    out = {r["store"] + r["item_no"]: (r["facings"], r["imputed"], r["donor_store"]) for r in pog.impute_facings(df).collect()}
    assert out["ra"] == (4, True, "d2")
    assert out["rb"] == (2, False, None)
    assert out["d3a"] == (9, True, "d1") or out["d3a"][1] is True


def test_substitute_pairs_known_answer(spark):
    # baskets {a, b} and {c} of one customer give a-c and b-c both ways and no a-b
    df = spark.createDataFrame(
        [("n", "B", "S", "cust", 1, "a"), ("n", "B", "S", "cust", 1, "b"), ("n", "B", "S", "cust", 2, "c")],
        "region string, banner string, section_master string, customer_card_id string, transaction_rk long, item_no string",
    )
    got = rows(ns.substitute_pairs(df), "item_a", "item_b")
    assert got == [("a", "c"), ("b", "c"), ("c", "a"), ("c", "b")]


def test_section_affinity_known_answer(spark):
    # N=4 baskets, section a in 2... build n_ab=2, n_a=2, n_b=3 and check the formula
    g = ("n", "B", "D")
    data = [(*g, 1, "a"), (*g, 1, "b"), (*g, 2, "a"), (*g, 2, "b"), (*g, 3, "b"), (*g, 4, "c")]
    df = spark.createDataFrame(data, "region string, banner string, department string, transaction_rk long, section_master string")
    out = {(r["section_a"], r["section_b"]): r for r in adj.section_association_distances(df).collect()}
    r = out[("a", "b")]
    assert (r["pair_baskets"], r["baskets_a"], r["baskets_b"], r["total_baskets"]) == (2, 2, 3, 4)
    assert abs(r["expected"] - 2 * 3 / 16) < 1e-12
    assert abs(r["lift"] - (2 / 4) / (6 / 16)) < 1e-12
    assert abs(r["distance"] - 1 / r["lift"]) < 1e-12
    assert out[("b", "a")]["distance"] == r["distance"]
    assert ("a", "c") not in out


def test_tour_is_optimal_on_small_instances():
    rng = np.random.default_rng(0)
    import itertools
    for n in range(3, 8):
        pts = rng.random((n, 2))
        d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
        best = min(
            sum(d[p[i], p[(i + 1) % n]] for i in range(n))
            for p in ([0, *q] for q in itertools.permutations(range(1, n)))
        )
        order = adj.shortest_tour(d)
        length = sum(d[order[i], order[(i + 1) % n]] for i in range(n))
        assert abs(length - best) < 1e-9
        assert order[0] == 0 and (n <= 2 or order[1] < order[-1])


def test_ward_recovers_planted_clusters():
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(c, 0.05, (6, 2)) for c in ((0, 0), (5, 5), (0, 5))])
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    labels = hc.cut_k(hc.ward_linkage(d), len(x), 3)
    assert len(set(labels)) == 3
    for g in range(3):
        assert len(set(labels[g * 6:(g + 1) * 6])) == 1


def test_removal_order_example(spark):
    df = spark.createDataFrame([
        ("s", "S", "1", "a", 2, 1.0, 0.0), ("s", "S", "1", "b", 2, 2.0, 0.0),
        ("s", "S", "2", "c", 2, 5.0, 0.0), ("s", "S", "2", "d", 1, 9.0, 0.0),
    ], "store_no string, section_master string, need_state string, item_no string, facings int, loss double, group_units double")
    got = [r["item_no"] for r in res.removal_order(df).orderBy("remove_rank").collect()]
    assert got == ["a", "c", "b"]


def test_consensus_tied_modes_take_median_half_even(spark):
    plan = spark.createDataFrame(
        [(f"s{i}", "S", "x", f) for i, f in enumerate([2, 2, 3, 3, 5])],
        "store_no string, section_master string, item_no string, facings int",
    )
    groups = spark.createDataFrame([(f"s{i}", "S", "g") for i in range(5)], "store_no string, section_master string, plan_group_id string")
    r = res.consensus_facings(plan, groups).collect()[0]
    assert (r["facings"], r["stores"], r["distinct_values"]) == (2, 5, 3)
    assert abs(r["agree_share"] - 0.4) < 1e-12


def test_legal_breaks_round_half_even(spark):
    df = spark.createDataFrame(
        [("s", "A", "Frozen", "i", 1, 10.0, 75.0), ("s", "B", "Frozen", "j", 2, 10.0, 105.0), ("s", "C", "Dairy", "k", 1, 5.0, 10.0)],
        "store_no string, section_master string, department string, item_no string, facings int, width double, section_length_in double",
    )
    got = rows(el.legal_breaks(df), "section_master", "breaks", "used_space")
    assert got == [("A", 2, 10.0), ("B", 4, 20.0), ("C", 1, 5.0)]


def test_curve_points_known_values(spark):
    df = spark.createDataFrame([("n", "B", "S", "1A", "ns", "i", "sales", 33.357006)],
                               "region string, banner string, section_master string, merged_cluster string, "
                               "need_state string, item_no string, metric string, beta double")
    pts = {r["facings"]: r["value"] for r in el.curve_points(df).collect()}
    assert abs(pts[0]) < 1e-9 and abs(pts[1] - 23.1213) < 1e-3 and abs(pts[12] - 85.5590) < 1e-3


def test_exact_fit_keeps_the_cell_slope(spark):
    obs = spark.createDataFrame(
        [("n", "B", "S", f"s{i}", "1A", "ns", "i", f, float(10.0 * np.log1p(f)), 5.0) for i, f in enumerate([1, 2, 3, 4])],
        "region string, banner string, section_master string, store_no string, merged_cluster string, need_state string, "
        "item_no string, facings int, weekly_sales double, weekly_margin double",
    )
    fit = {r["metric"]: r for r in el.fit_curves(obs).collect()}
    assert abs(fit["sales"]["beta"] - 10.0) < 1e-9
    assert abs(fit["sales"]["r2"] - 1.0) < 1e-9


def test_posterior_betas_match_a_long_random_walk_chain():
    rng = np.random.default_rng(3)
    cell = np.repeat(np.arange(3), 6)
    x = np.log1p(rng.integers(1, 9, size=len(cell)).astype(float))
    y = np.array([20.0, 24.0, 17.0])[cell] * x + rng.normal(0, 3, size=len(cell))
    n = np.bincount(cell).astype(float)
    sxx, sxy, syy = np.bincount(cell, x * x), np.bincount(cell, x * y), np.bincount(cell, y * y)
    grid = el.posterior_betas(n, sxx, sxy, syy)

    def logp(th):
        ls, lt, mu, beta = th[0], th[1], th[2], th[3:]
        s, t = np.exp(ls), np.exp(lt)
        if t > 1e4:
            return -np.inf
        r = y - beta[cell] * x
        return (-len(y) * ls - (r * r).sum() / (2 * s * s) - 3 * lt - ((beta - mu) ** 2).sum() / (2 * t * t)
                - np.log1p(mu * mu) + ls + lt)

    th = np.concatenate([[1.0, 1.0, 20.0], sxy / sxx])
    lp, draws = logp(th), []
    step = np.array([0.2, 0.5, 2.0, 0.8, 0.8, 0.8])
    for it in range(120_000):
        prop = th + step * rng.normal(size=len(th))
        lq = logp(prop)
        if np.log(rng.random()) < lq - lp:
            th, lp = prop, lq
        if it > 20_000 and it % 5 == 0:
            draws.append(th[3:].copy())
    chain = np.mean(draws, axis=0)
    assert np.all(np.abs(grid - chain) <= 0.05 * np.abs(chain))


def test_dynamic_cut_recovers_planted_groups():
    rng = np.random.default_rng(5)
    for groups, size in [(3, 8), (4, 6), (2, 10)]:
        x = np.vstack([rng.normal(rng.uniform(-10, 10, 5), 0.5, (size, 5)) for _ in range(groups)])
        d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
        labels = hc.cut_dynamic(hc.ward_linkage(d), d, min_cluster_size=5, deep_split=3)
        assert len(set(labels)) == groups
        for g in range(groups):
            assert len(set(labels[g * size:(g + 1) * size])) == 1


def test_allocation_is_feasible_and_near_brute_force_optimum(spark):
    import itertools
    from shelfspace.operators import allocation as al

    items = {  # article: (section, need state, width, beta)
        "a1": ("A", "x", 4.0, 10.0), "a2": ("A", "y", 5.0, 6.0), "a3": ("A", "y", 3.0, 2.0),
        "b1": ("B", "z", 3.0, 8.0), "b2": ("B", "z", 6.0, 12.0), "b3": ("B", "w", 2.0, 1.5),
    }
    cap, spb, budget = 4, 20.0, 4
    options = spark.createDataFrame(
        [("s", i, f, f * w, float(b * np.log1p(f))) for i, (_, _, w, b) in items.items() for f in range(cap + 1)],
        "store_no string, item_no string, facings int, option_width double, value double",
    )
    candidates = spark.createDataFrame(
        [("s", sec, ns_, i, 1) for i, (sec, ns_, _, _) in items.items()],
        "store_no string, section_master string, need_state string, item_no string, current_facings int",
    )
    sections = spark.createDataFrame(
        [("s", sec, "D", 2, spb, 0.0, 1, 3) for sec in ("A", "B")],
        "store_no string, section_master string, department string, breaks int, space_per_break double, "
        "reserve double, min_breaks int, max_breaks int",
    )
    frozen = spark.createDataFrame([], "item_no string, frozen boolean")
    plan = al.allocate_space(options, candidates, sections, frozen).collect()
    got = {r["item_no"]: r["planned_facings"] for r in plan}
    breaks = {r["section_master"]: r["planned_breaks"] for r in plan}

    def feasible(f, q):
        if sum(q.values()) > budget or any(not 1 <= v <= 3 for v in q.values()):
            return False
        for sec in ("A", "B"):
            if sum(f[i] * items[i][2] for i in items if items[i][0] == sec) > spb * q[sec] + 1e-9:
                return False
        return all(any(f[i] > 0 for i in items if items[i][1] == n) for n in {v[1] for v in items.values()})

    def value(f):
        return sum(items[i][3] * np.log1p(f[i]) for i in items)

    names = sorted(items)
    best = max(
        value(dict(zip(names, fs)))
        for qa in (1, 2, 3) for qb in (1, 2, 3)
        for fs in itertools.product(range(cap + 1), repeat=len(names))
        if feasible(dict(zip(names, fs)), {"A": qa, "B": qb})
    )
    assert feasible(got, breaks)
    assert value(got) >= 0.9 * best


def test_supplier_rebalance_meets_request_without_growing_width(spark):
    plan = spark.createDataFrame([
        ("s", "S", "o1", "own", 1, 4.0, 50.0, 5.0), ("s", "S", "o2", "own", 1, 4.0, 10.0, 5.0),
        ("s", "S", "x1", "other", 6, 4.0, 30.0, 1.0), ("s", "S", "x2", "other", 4, 4.0, 30.0, 9.0),
        ("s", "S", "y1", "third", 2, 4.0, 5.0, 1.0),
    ], "store_no string, section_master string, item_no string, supplier string, facings int, width double, "
       "units double, beta double")
    requests = spark.createDataFrame([("own", 0.3), ("third", 0.14)], "supplier string, request double")
    rows = {r["item_no"]: r for r in res.supplier_rebalance(plan, requests).collect()}
    before = sum(r["facings_before"] * r["width"] for r in rows.values())
    after = sum(r["facings_after"] * r["width"] for r in rows.values())
    assert after <= before + 1e-9
    assert rows["o1"]["share_after"] >= 0.3 - 1e-9
    assert rows["o1"]["facings_after"] > rows["o2"]["facings_after"]  # more units per facing grows first
    assert rows["y1"]["facings_after"] == 2                           # never pushed below its own request
    assert rows["x1"]["facings_after"] < 6 and rows["x2"]["facings_after"] == 4  # cheapest facings go first


def test_ward_of_vectors_equals_ward_of_their_distances():
    x = np.random.default_rng(9).normal(size=(150, 6))
    distances = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.testing.assert_allclose(hc.ward_of_vectors(x), hc.ward_linkage(distances), rtol=1e-8)
    assert len(hc.ward_of_vectors(x[:1])) == 0


def test_posterior_of_one_cell_stays_near_its_own_slope():
    x, y = np.log([2.0, 3.0, 4.0, 5.0]), 28.0 * np.log([2.0, 3.0, 4.0, 5.0]) + np.array([1.0, -1.0, 1.0, -1.0])
    one = [np.array([v]) for v in (4.0, (x * x).sum(), (x * y).sum(), (y * y).sum())]
    assert abs(el.posterior_betas(*one)[0] / (one[2] / one[1])[0] - 1) < 0.02


def _naive_ward_partition(x, k):
    """Ward by repeatedly merging the pair with the smallest increase in within-cluster variance."""
    clusters = [[i] for i in range(len(x))]
    while len(clusters) > k:
        best = None
        for a in range(len(clusters)):
            for b in range(a + 1, len(clusters)):
                ca, cb = x[clusters[a]], x[clusters[b]]
                na, nb = len(ca), len(cb)
                cost = na * nb / (na + nb) * ((ca.mean(0) - cb.mean(0)) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, a, b)
        _, a, b = best
        clusters[a] = clusters[a] + clusters[b]
        del clusters[b]
    return sorted(sorted(c) for c in clusters)


def test_ward_matches_a_naive_implementation_on_random_data():
    rng = np.random.default_rng(11)
    for n in (5, 12, 25):
        x = rng.random((n, 4))
        d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
        labels = hc.cut_k(hc.ward_linkage(d), n, 3)
        got = sorted(sorted(np.flatnonzero(labels == c).tolist()) for c in set(labels))
        assert got == _naive_ward_partition(x, 3)


def test_reviewed_labels_override_computed_ones(spark):
    from shelfspace.operators import store_clustering as sc

    cols = "store_physical_location_no string, region string, banner string, internal_cluster string, external_cluster string"
    computed = spark.createDataFrame([("1", "n", "B", "1", "1"), ("2", "n", "B", "2", "2")], cols)
    reviewed = spark.createDataFrame([("2", "n", "B", "3", "A"), ("9", "n", "B", "1", "B")], cols)
    got = {r["store_physical_location_no"]: (r["merged_cluster"], r["source"])
           for r in sc.override_clusters(computed, reviewed).collect()}
    assert got == {"1": ("1A", "computed"), "2": ("3A", "reviewed"), "9": ("1B", "reviewed")}
    kept = {r["store_physical_location_no"] for r in sc.override_clusters(computed, reviewed, allow_new=False).collect()}
    assert kept == {"1", "2"}


def test_feature_groups_keep_one_band_and_name_groups(spark):
    from shelfspace.operators import store_clustering as sc

    f = spark.createDataFrame([("comp_all_all_10min",), ("pop_total_10min",), ("pop_total_5min",), ("tot_sales_area",),
                               ("share_age_65_plus_10min",)], "feature string").withColumn("value", F.lit(1.0))
    got = {r["feature"]: r["feature_group"] for r in sc.feature_groups(f).collect()}
    assert got == {"comp_all_all_10min": "competition", "pop_total_10min": "population", "tot_sales_area": "store",
                   "share_age_65_plus_10min": "age"}


def test_comparison_overlay_and_fills(spark):
    cur = spark.createDataFrame([("s", "A", "i", 2, 1.0), ("s", "A", "j", 1, 1.0), ("s", "B", "k", 3, 1.0)],
                                "store_no string, section_master string, item_no string, facings int, width double")
    plan = spark.createDataFrame([("s", "A", "i", 3, 2), ("s", "A", "n", 1, 2)],
                                 "store_no string, section_master string, item_no string, planned_facings int, planned_breaks int")
    comp = {r["item_no"]: (r["current_facings"], r["planned_facings"], r["change"]) for r in res.item_comparison(cur, plan).collect()}
    assert comp == {"i": (2, 3, 1), "j": (1, 0, -1), "n": (0, 1, 1), "k": (3, 0, -3)}
    margin = spark.createDataFrame([("s", "i", 5)], "store_no string, item_no string, planned_facings int")
    options = spark.createDataFrame([("s", i, f, 2.0 * f, 10.0 * f) for i in "in" for f in range(7)],
                                    "store_no string, item_no string, facings int, option_width double, value double")
    valued = plan.withColumn("planned_width", F.col("planned_facings") * 2.0).withColumn("planned_value", F.col("planned_facings") * 10.0)
    over = {r["item_no"]: (r["planned_facings"], r["planned_breaks"], r["planned_width"], r["planned_value"], r["from_margin_rerun"])
            for r in res.apply_margin_plan(valued, margin, options).collect()}
    assert over == {"i": (5, 2, 10.0, 50.0, True), "n": (1, 2, 2.0, 10.0, False)}
    filled = {(r["section_master"], r["item_no"]): (r["planned_facings"], r["kept_current"])
              for r in res.fill_missing_sections(cur, plan).collect()}
    assert filled == {("A", "i"): (3, False), ("A", "n"): (1, False), ("B", "k"): (3, True)}
    vals = spark.createDataFrame([("s", "i", None, None), ("s", "j", 2.0, None)], "store_no string, item_no string, cur_value double, plan_value double")
    actual = spark.createDataFrame([("s", "i", 7.0)], "store_no string, item_no string, actual_value double")
    got = {r["item_no"]: (r["cur_value"], r["plan_value"]) for r in res.fill_missing_values(vals, actual).collect()}
    assert got == {"i": (7.0, 7.0), "j": (2.0, 2.0)}


def test_top_space_changes_lists_largest_and_smallest(spark):
    rows = [("n", "B", "1A", f"ns{i}", 5, 5 + d) for i, d in enumerate([3, -2, 0, 1, -4, 2, 5])]
    plan = spark.createDataFrame(rows, "region string, banner string, merged_cluster string, need_state string, "
                                       "current_facings int, planned_facings int")
    out = res.top_space_changes(plan, top=2).collect()
    top = {r["need_state"] for r in out if r["top_rank"] <= 2}
    bottom = {r["need_state"] for r in out if r["bottom_rank"] <= 2}
    assert top == {"ns6", "ns0"} and bottom == {"ns4", "ns1"}


def test_entity_counts_shuffle_keys_and_keep_null_levels_apart(spark):
    rows = [("n", "A", "s1", 9, 1), ("n", "A", "s1", 9, 1), ("n", "B", "s2", 9, None), (None, None, None, None, 1), ("e", None, "s1", 3, 2)]
    counts = quality.entity_counts(spark.createDataFrame(rows, "region string, banner string, store_no string, item_sk long, customer_sk long"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in counts.collect()}
    assert got == {
        ("overall", None, None): (5, 2, 2, 2, [3, 9]), ("region", "n", None): (3, 2, 1, 1, [9]), ("region", "e", None): (1, 1, 1, 1, [3]),
        ("region", None, None): (1, 0, 0, 1, None), ("scope", None, None): (1, 0, 0, 1, None), ("scope", "e", None): (1, 1, 1, 1, [3]),
        ("scope", "n", "A"): (2, 1, 1, 1, [9]), ("scope", "n", "B"): (1, 1, 1, 0, [9])}
