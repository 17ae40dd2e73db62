"""Known answers, written by hand, for articles and stores that earlier steps used to lose."""

import os

from pyspark.sql import functions as F

from shelfspace.operators import need_states as ns
from shelfspace.operators import planogram as pog
from shelfspace.operators import results as res
from shelfspace.operators import store_clustering as sc
from shelfspace.plans import queries as q


def test_every_sold_article_has_a_need_state_or_a_reason(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = q.need_state_creation(spark, root)
    key = ["region", "banner", "section_master", "item_no"]
    sold = q.workspace(spark, root).card_lines.select(*key).distinct()
    assert got.count() == sold.count() and sold.join(got, key, "left_anti").isEmpty()
    assert got.where("(need_state = '-1') <> (reason is not null)").isEmpty()


def test_marginal_values_cover_sections_without_a_department(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ws = q.workspace(spark, root)
    cells = ws.betas.where("metric = 'sales' and beta is not null")
    shelved = ws.clean_planogram.join(ws.store_clusters, "store_no").join(ws.need_state_map, "item_no")
    expected = shelved.join(cells, ["region", "banner", "section_master", "merged_cluster", "need_state", "item_no"]).count()
    assert q.marginal_values(spark, root).count() == expected
    assert expected > ws.plan.where("sales_beta is not null").count()


def test_case_pack_mode_counts_every_status(spark):
    feed = [("Pending", "007", 6), ("Pending", "7", 6), ("Released", "7", 4)]
    primary = spark.createDataFrame(feed, "status string, stockcode string, casepack int").select(
        "*", F.lit("s1").alias("store"), F.lit("Tea 4ft").alias("section_name"), F.current_date().alias("release_date"),
        F.lit(1).alias("facings"), F.lit(1.0).alias("width"), F.lit(48.0).alias("length_section_inches"))
    rows = spark.createDataFrame([("s2", "7", "secondary"), ("s1", "7", "primary")], "store_no string, item_no string, feed string")
    product = spark.createDataFrame([("7", "u", "EA")], "item_no string, upc_no string, item_uom_cd string")
    got = {r.store_no: r.casepack for r in pog.case_pack_and_product(rows, primary, product).collect()}
    assert got == {"s1": 4, "s2": 6}


def test_reviewed_labels_go_on_top_of_computed_ones(spark):
    stores = spark.createDataFrame(
        [("1", 1, "P1 ", " North", "a"), ("2", 5, "P1", "north", "B"), ("3", 2, "P2", "north", "b"), ("4", 3, "P3", "north", "b"), ("5", 4, "P4", "north", "b")],
        "store_no string, retail_outlet_location_sk long, store_physical_location_no string, region_desc string, national_banner_desc string")
    internal = spark.createDataFrame([("P1", "north", "B", 2), ("P2", "north", "B", 1), ("P4", "north", "B", 1)],
                                     "store_physical_location_no string, region string, banner string, internal_cluster int")
    external = spark.createDataFrame([("P1", 2), ("P2", 1)], "store_physical_location_no string, external_cluster int")
    reviewed = spark.createDataFrame([(" P2", "3C "), ("P2", "3A"), ("P3", "1A"), ("P1", " "), ("P9", "1A")],
                                     "store_physical_location_no string, merge_cluster string")
    got = sorted(tuple(r) for r in sc.final_clusters(stores, internal, external, reviewed).collect())
    assert got == [("north", "B", "P1", "2B", None, "2B"), ("north", "B", "P2", "1A", "3A", "3A"), ("north", "B", "P3", None, "1A", "1A")]
    assert [tuple(r) for r in sc.half_clustered(internal, external).collect()] == [("P4", "external")]


def test_supplier_shares_and_requests(spark):
    plan = spark.createDataFrame(
        [("s", "north", "A", "tea", "1", 2, 3, 1.0), ("s", "north", "A", "tea", "2", 2, 1, 2.0), ("s", "north", "A", "tea", "3", 2, 2, 1.0)],
        "store_no string, region string, banner string, section_master string, item_no string, current_facings int, planned_facings int, width double")
    items = spark.createDataFrame([("1", "x", False), ("2", "UNKNOWN", False)], "item_no string, supplier_id string, own_brand boolean")
    asked = spark.createDataFrame([("North ", "a", "tea", "x", False, 0.5), ("north", "A", "tea", "x", False, 0.25), ("north", "A", "tea", "y", False, 0.1)],
                                  "region_desc string, banner string, section_master string, supplier_id string, own_brand boolean, requested_share double")
    shares = res.supplier_space(plan, items, asked)
    r = shares.first()
    assert shares.count() == 1 and (r.cur_share, r.requested_share) == (0.25, 0.5) and abs(r.plan_share - 3 / 7) < 1e-12
    assert [(r.supplier_id, r.reason) for r in res.unmet_requests(asked, shares).collect()] == [("y", "no_item")]


def test_coverage_names_the_first_step_that_loses_a_section(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = q.plan_coverage(spark, root)
    latest = q.latest_planogram(spark, root).select("store", "section_src").distinct()
    assert rows.count() == latest.count() == rows.select("store_no", "section_src").distinct().count()
    planned = rows.where("lost_at is null").select("store_no", "section_master").distinct()
    assert planned.join(q.workspace(spark, root).plan, ["store_no", "section_master"], "left_anti").isEmpty()
