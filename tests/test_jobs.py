"""Jobs without a SQL statement, checked by round trips, brute force and planted structure."""

import os

import numpy as np
from pyspark.sql import functions as F

from shelfspace.operators import need_states as ns
from shelfspace.operators import quality as vq
from shelfspace.plans import queries as q


def test_nested_curves_round_trip_to_curve_points(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    nested = q.nested_curves(spark, root)
    flat = (
        nested.select("store_physical_location_no", "section_master", "metric", F.explode("curves").alias("need_state", "items"))
        .select("*", F.explode("items").alias("item_no", "values"))
        .select("store_physical_location_no", "section_master", "metric", "item_no",
                F.posexplode("values").alias("pos", "value"))
        .select("store_physical_location_no", "section_master", "metric", "item_no",
                (F.col("pos") + 1).alias("facings"), "value")
    )
    ws = q.workspace(spark, root)
    expected = (
        ws.points.where(F.col("facings") >= 1)
        .join(ws.clean_planogram.select("store_no", "region", "banner", "section_master", "item_no"),
              ["region", "banner", "section_master", "item_no"])
        .join(ws.store_clusters.select("store_no", "store_physical_location_no", "merged_cluster"), ["store_no", "merged_cluster"])
        .select("store_physical_location_no", "section_master", "metric", "item_no", "facings", F.round("value", 1).alias("value"))
    )
    assert flat.count() == expected.count() > 0
    assert flat.exceptAll(expected).count() == 0


def test_training_samples_respect_their_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    samples = q.training_samples(spark, root)
    per_customer = samples.groupBy("region", "banner", "section_master", "customer_card_id").count()
    assert per_customer.agg(F.max("count")).first()[0] <= 50
    vocab = q.workspace(spark, root).vocabulary
    size = vocab.groupBy("region", "banner", "section_master").agg(F.max("item_index").alias("v"))
    idx = vocab.select("region", "banner", "section_master", F.col("item_no").alias("context"), "item_index")
    s = samples.join(size, ["region", "banner", "section_master"]).join(idx, ["region", "banner", "section_master", "context"])
    bad = s.where(
        (F.size("negative_indices") != F.least(F.lit(5), F.col("v") - 1))
        | (F.size(F.array_distinct("negative_indices")) != F.size("negative_indices"))
        | F.array_contains("negative_indices", F.col("item_index"))
        | F.exists("negative_indices", lambda x: (x < 1) | (x > F.col("v")))
    )
    assert bad.count() == 0


def test_item_distances_match_numpy_cosines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ws = q.workspace(spark, root)
    emb = ws.embeddings.where(F.col("error").isNull()).orderBy("region", "banner", "section_master", "item_no").toPandas()
    dist = ws.item_distances.toPandas().set_index(["region", "banner", "section_master", "item_a", "item_b"])
    for key, g in emb.groupby(["region", "banner", "section_master"]):
        x = np.vstack(g["vector"].to_numpy())
        u = x / np.linalg.norm(x, axis=1, keepdims=True)
        cos = u @ u.T
        items = g["item_no"].tolist()
        for i, a in enumerate(items[:5]):
            for j, b in enumerate(items[:5]):
                want = 0.0 if a == b else 1.0 - max(cos[i, j], 0.0)
                assert abs(dist.loc[(*key, a, b), "distance"] - want) < 1e-9


def test_embeddings_bring_planted_substitutes_together(spark):
    rng = np.random.default_rng(4)
    groups = [[f"a{i}" for i in range(6)], [f"b{i}" for i in range(6)]]
    rows = []
    for c in range(300):
        g = groups[c % 2]
        a, b = rng.choice(len(g), 2, replace=False)
        lo, hi = sorted((g[a], g[b]))
        rows.append(("n", "B", "S", f"c{c}", lo, hi))
    pairs = spark.createDataFrame(rows, "region string, banner string, section_master string, customer_card_id string, "
                                        "item_lo string, item_hi string")
    emb = ns.item_embeddings(pairs, dim=16, epochs=30).toPandas().set_index("item_no")
    v = {k: np.array(x) / np.linalg.norm(x) for k, x in emb["vector"].items()}
    within = np.mean([v[x] @ v[y] for g in groups for x in g for y in g if x != y])
    across = np.mean([v[x] @ v[y] for x in groups[0] for y in groups[1]])
    assert within > across + 0.2


def test_allocation_inputs_and_margin_rerun_keep_their_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    prep = q.optimization_data_prep(spark, root)
    bad = prep.where(
        (F.abs(F.col("capacity") - (F.col("space_per_break") * F.col("breaks") - F.col("reserve"))) > 1e-6)
        | (F.col("min_breaks") > F.col("breaks")) | (F.col("max_breaks") < F.col("breaks")) | (F.col("min_breaks") < 1)
    )
    assert prep.count() > 0 and bad.count() == 0
    sales = q.space_allocation(spark, root).groupBy("store_no", "section_master").agg(F.sum("planned_width").alias("s"))
    margin = q.margin_space_rerun(spark, root).groupBy("store_no", "section_master").agg(F.sum("planned_width").alias("m"))
    over = margin.join(sales, ["store_no", "section_master"]).where(F.col("m") > F.col("s") + 1e-6)
    assert over.count() == 0


def test_published_items_are_unique_per_plan_group(spark, data_dir):
    items = q.publish_system_files(spark, os.path.join(data_dir, "sf0.001"))
    assert items.count() == items.select("plan_group_id", "item_no").distinct().count() > 0


def test_published_facings_are_those_of_the_allocation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    groups = q.plan_group_id(spark, root).select("store_no", "section_master", "plan_group_id")
    alone = groups.groupBy("plan_group_id").count().where("count = 1").select("plan_group_id")
    plan = q.space_allocation(spark, root).where("planned_facings > 0").join(groups, ["store_no", "section_master"]).join(alone, "plan_group_id")
    items = q.publish_system_files(spark, root).where("source_plan_group_id = plan_group_id").join(alone, "plan_group_id")
    same = items.join(plan, ["plan_group_id", "item_no"]).where("facings = planned_facings").count()
    assert same == items.count() > 0


def test_key_errors_name_missing_and_repeated_keys(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None), ("c", "y")], "k string, l string")
    got = {(r["reason"], r["rows"]) for r in vq.key_errors(df, "t", ["k", "l"]).collect()}
    assert got == {("repeated", 2), ("missing", 1)}


def test_store_clusterings_label_every_store_once_with_at_most_three_clusters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job, key in ((q.internal_store_clustering, "store_physical_location_no"), (q.external_store_clustering, "banner_key")):
        labels = job(spark, root)
        col = "internal_cluster" if "internal_cluster" in labels.columns else "external_cluster"
        assert labels.count() == labels.select(key).distinct().count() > 0
        per_scope = labels.groupBy("region", "banner").agg(F.count_distinct(col).alias("k"), F.count(F.lit(1)).alias("n"))
        assert per_scope.where((F.col("k") > 3) | (F.col("k") > F.col("n"))).count() == 0


def test_item_curve_imputation_copies_a_donor_cluster_curve(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = q.item_curve_imputation(spark, root)
    imputed = out.where("imputed")
    assert imputed.where(F.col("donor_cluster") == F.col("merged_cluster")).count() == 0
    assert out.where(~F.col("imputed") & F.col("donor_cluster").isNotNull()).count() == 0


def test_break_and_section_tables_follow_the_allocation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    comp = q.break_comparison(spark, root)
    assert comp.where(F.col("planned_width") > F.col("planned_capacity") + 1e-6).count() == 0
    assert comp.where((F.col("planned_breaks") < F.col("min_breaks")) | (F.col("planned_breaks") > F.col("max_breaks"))).count() == 0
    pub = q.publish_sections(spark, root)
    assert pub.count() == pub.select("store_no", "section_master").distinct().count() > 0
    bounds = q.penetration_bounds(spark, root)
    sums = bounds.groupBy("region", "banner", "merged_cluster", "section_master").agg(F.sum("target").alias("t"))
    assert sums.where(F.abs(F.col("t") - 1.0) > 1e-9).count() == 0
