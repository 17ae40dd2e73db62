"""Plan results, rankings and published tables.

A plan is (store, article, current facings, planned facings). Plan groups
collect the stores of one scope, cluster, department, section and size;
consensus facings are the mode across a group's stores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspace.functions import ln1p, norm_banner, norm_region, safe_div
from shelfspace.operators.allocation import options_by_article

SCOPE = ["region", "banner"]
MAX_FACINGS = 12
FROZEN_DEPARTMENT = "Frozen"


# -- plan groups -----------------------------------------------------------
def plan_group_id(breaks: DataFrame, planogram_scope: DataFrame, store_clusters: DataFrame,
                  *, door_department: str = FROZEN_DEPARTMENT) -> DataFrame:
    """Plan group id per store-section: scope, cluster, department, section and size with unit.

    Doors ('D') count breaks; feet ('F') are breaks x fixture width / 12.
    """
    b = breaks.join(planogram_scope, "store_no", "inner").join(
        store_clusters.select("store_no", "merged_cluster"), "store_no", "inner"
    )
    uom = F.when(F.col("department") == door_department, "D").otherwise("F")
    size = F.when(uom == "D", F.col("breaks")).otherwise(F.col("breaks") * F.col("fixture_in") / 12).cast("int")
    out = b.select("store_no", *SCOPE, "section_master", "department", "merged_cluster", size.alias("size"), uom.alias("size_uom"))
    pid = F.concat_ws("-", *SCOPE, "merged_cluster", "department", "section_master",
                      F.concat(F.col("size").cast("string"), F.col("size_uom")))
    dept = Window.partitionBy("store_no", "department", "size_uom")
    return out.withColumn("plan_group_id", pid).withColumn("dept_size", F.sum("size").over(dept).cast("bigint"))


def consensus_facings(planogram: DataFrame, groups: DataFrame) -> DataFrame:
    """Mode of facings per plan group and article; tied modes give their median, rounded half to even."""
    p = planogram.select("store_no", "section_master", "item_no", "facings").join(
        groups.select("store_no", "section_master", "plan_group_id"), ["store_no", "section_master"], "inner"
    )
    key = ["plan_group_id", "item_no"]
    counts = p.groupBy(*key, "facings").agg(F.count(F.lit(1)).alias("_c"))
    top = counts.withColumn("_max", F.max("_c").over(Window.partitionBy(*key))).where(F.col("_c") == F.col("_max"))
    mode = top.groupBy(*key).agg(F.bround(F.median(F.col("facings").cast("double")), 0).cast("int").alias("consensus"))
    stats = p.groupBy(*key).agg(F.count(F.lit(1)).alias("stores"), F.count_distinct("facings").alias("distinct_values"))
    agree = p.join(mode, key).groupBy(*key).agg(F.count_if(F.col("facings") == F.col("consensus")).alias("_agree"))
    return mode.join(stats, key).join(agree, key).select(
        *key, F.col("consensus").alias("facings"), "stores", "distinct_values",
        (F.col("_agree") / F.col("stores")).alias("agree_share"),
    )


def stand_in_plan(planogram: DataFrame, groups: DataFrame, consensus: DataFrame) -> DataFrame:
    """Current facings from the planogram and planned facings from the store's plan-group consensus."""
    return (
        planogram.join(groups.select("store_no", "section_master", "plan_group_id", "merged_cluster", "department"),
                       ["store_no", "section_master"], "inner")
        .join(consensus.select("plan_group_id", "item_no", F.col("facings").alias("planned_facings")),
              ["plan_group_id", "item_no"], "left")
        .withColumn("planned_facings", F.coalesce("planned_facings", "facings"))
        .withColumnRenamed("facings", "current_facings")
    )


def with_values(plan: DataFrame, betas: DataFrame, need_states: DataFrame, *, metric: str = "sales") -> DataFrame:
    """Attach beta of the plan row's curve cell and current/planned values (0 without a curve)."""
    cell = [*SCOPE, "section_master", "merged_cluster", "need_state", "item_no"]
    b = betas.where(F.col("metric") == metric).select(*cell, F.col("beta").alias(f"{metric}_beta"))
    p = plan if "need_state" in plan.columns else plan.join(need_states.select("item_no", "need_state"), "item_no", "left")
    p = p.join(b, cell, "left")
    beta = F.coalesce(F.col(f"{metric}_beta"), F.lit(0.0))
    return p.withColumn(f"cur_{metric}", beta * ln1p(F.col("current_facings"))).withColumn(
        f"plan_{metric}", beta * ln1p(F.col("planned_facings"))
    )


def productivity_kpis(plan: DataFrame) -> DataFrame:
    """Current against planned value, facings, items and space at four levels, in one grouping-sets pass."""
    p = plan.withColumn("_cs", F.col("current_facings") * F.col("width")).withColumn("_ps", F.col("planned_facings") * F.col("width"))
    keys = [*SCOPE, "merged_cluster", "store_no", "department", "section_master"]
    g = p.groupingSets(
        [
            [*SCOPE, "store_no", "section_master"],
            [*SCOPE, "store_no", "department"],
            [*SCOPE, "merged_cluster", "department"],
            [*SCOPE, "merged_cluster"],
        ],
        *keys,
    ).agg(
        F.sum("cur_sales").alias("cur_value"), F.sum("plan_sales").alias("plan_value"),
        F.sum("current_facings").cast("bigint").alias("cur_facings"), F.sum("planned_facings").cast("bigint").alias("plan_facings"),
        F.count_if(F.col("planned_facings") > 0).alias("plan_items"),
        F.sum("_cs").alias("cur_space"), F.sum("_ps").alias("plan_space"), F.grouping_id().alias("_gid"),
    )
    # grouping_id bits over (region, banner, merged_cluster, store_no, department, section_master)
    level = (
        F.when(F.col("_gid") == 10, "store-section").when(F.col("_gid") == 9, "store-department")
        .when(F.col("_gid") == 5, "cluster-department").otherwise("cluster")
    )
    return g.select(
        level.alias("level"), *keys, "cur_value", "plan_value", "cur_facings", "plan_facings", "plan_items",
        "cur_space", "plan_space",
        safe_div(F.col("plan_value"), F.col("plan_space") / 12.0).alias("value_per_foot"),
        safe_div(F.col("plan_value"), F.col("plan_facings")).alias("value_per_facing"),
        (safe_div(F.col("plan_value"), F.col("cur_value")) - 1.0).alias("value_change"),
    )


def supplier_space(plan: DataFrame, supplier_item: DataFrame, space_request: DataFrame) -> DataFrame:
    """Current, planned and requested share of section space per store and supplier, own brands apart.

    Articles of unknown suppliers count towards the section's space but form
    no group. Of several requests of a group the largest holds; ``gap`` is the
    planned less the requested share.
    """
    known = supplier_item.where("supplier_id <> 'UNKNOWN'").select("item_no", "supplier_id", "own_brand")
    section = Window.partitionBy("store_no", "section_master")
    cur, new = F.col("current_facings") * F.col("width"), F.col("planned_facings") * F.col("width")
    p = plan.withColumn("_cur_all", F.sum(cur).over(section)).withColumn("_new_all", F.sum(new).over(section))
    groups = p.join(known, "item_no").groupBy(*SCOPE, "store_no", "section_master", "supplier_id", "own_brand").agg(
        safe_div(F.sum(cur), F.first("_cur_all")).alias("cur_share"), safe_div(F.sum(new), F.first("_new_all")).alias("plan_share"),
    )
    asked = space_request.groupBy(
        norm_region("region_desc").alias("_r"), norm_banner("banner").alias("_b"), "section_master", "supplier_id", "own_brand"
    ).agg(F.max("requested_share").alias("requested_share"))
    g = groups.withColumn("_r", norm_region("region")).withColumn("_b", norm_banner("banner"))
    return g.join(asked, ["_r", "_b", "section_master", "supplier_id", "own_brand"], "left").select(
        *SCOPE, "store_no", "section_master", "supplier_id", "own_brand", "cur_share", "plan_share", "requested_share",
        (F.col("plan_share") - F.col("requested_share")).alias("gap"),
    )


def unmet_requests(space_request: DataFrame, shares: DataFrame) -> DataFrame:
    """Requests that name no share, or whose supplier has no article in any store-section of the scope."""
    keys = ["_r", "_b", "section_master", "supplier_id", "own_brand"]
    present = shares.select(norm_region("region").alias("_r"), norm_banner("banner").alias("_b"), *keys[2:]).distinct()
    asked = space_request.withColumn("_r", norm_region("region_desc")).withColumn("_b", norm_banner("banner"))
    reason = F.when(F.col("requested_share").isNull(), "no_share").when(F.col("_present").isNull(), "no_item")
    return (
        asked.join(present.withColumn("_present", F.lit(True)), keys, "left").withColumn("reason", reason)
        .where("reason is not null").select(*space_request.columns, "reason")
    )


def plan_coverage(latest: DataFrame, stores: DataFrame, section_lookup: DataFrame, planogram: DataFrame,
                  departments: DataFrame, store_clusters: DataFrame, betas: DataFrame) -> DataFrame:
    """The first step that loses each store-section of the feeds, or NULL where it can be planned.

    Steps in order: store, scope, cleaning, department, cluster, curve.
    """
    place = stores.select("store_no", F.col("region_desc").alias("region"), F.col("national_banner_desc").alias("banner"), F.lit(True).alias("_store"))
    rules = section_lookup.groupBy(
        norm_region("region_desc").alias("_r"), norm_banner("banner").alias("_b"), F.col("section_name_src").alias("section_src")
    ).agg(F.first("section_master").alias("_section"), F.first("in_scope").alias("_in_scope"))
    section = ["store_no", "section_master"]
    flagged = lambda df, name: df.select(*section).distinct().withColumn(name, F.lit(True))
    curves = betas.where("metric = 'sales' and beta is not null").select(*SCOPE, "section_master", "merged_cluster", "item_no").distinct()
    clusters = store_clusters.select("store_no", "merged_cluster")
    with_curve = planogram.join(clusters, "store_no").join(curves, [*SCOPE, "section_master", "merged_cluster", "item_no"], "left_semi")
    rows = (
        latest.groupBy(F.col("store").alias("store_no"), "section_src").agg(F.count_distinct("item_no").alias("items"))
        .join(place, "store_no", "left").withColumn("_r", norm_region("region")).withColumn("_b", norm_banner("banner"))
        .join(rules, ["_r", "_b", "section_src"], "left").withColumn("section_master", F.coalesce("_section", "section_src"))
        .join(flagged(planogram, "_clean"), section, "left").join(flagged(departments, "_department"), section, "left")
        .join(clusters.select("store_no").distinct().withColumn("_cluster", F.lit(True)), "store_no", "left")
        .join(flagged(with_curve, "_curve"), section, "left")
    )
    lost = F.when(F.col("_store").isNull(), "store").when(~F.col("_in_scope"), "scope")
    for step, flag in (("cleaning", "_clean"), ("department", "_department"), ("cluster", "_cluster"), ("curve", "_curve")):
        lost = lost.when(F.col(flag).isNull(), step)
    return rows.select("store_no", "section_src", *SCOPE, "section_master", "items", lost.alias("lost_at"))


def facing_changes(plan: DataFrame) -> DataFrame:
    """Per store-section: articles, unchanged articles, mean facing change and share changed."""
    return plan.groupBy("store_no", "section_master").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("planned_facings") == F.col("current_facings")).alias("unchanged"),
        F.avg(F.col("planned_facings") - F.col("current_facings")).alias("mean_change"),
    ).withColumn("changed_share", (F.col("items") - F.col("unchanged")) / F.col("items"))


def projected_lift(valued: DataFrame, kept_sections: DataFrame) -> DataFrame:
    """Sales and margin at current and planned facings for kept store-sections, with the lift."""
    p = valued.join(kept_sections.select("store_no", "section_master"), ["store_no", "section_master"], "left_semi")

    def part(metric: str) -> tuple:
        has = F.col(f"{metric}_beta").isNotNull()
        return (F.sum(F.when(has, F.col(f"cur_{metric}"))).alias(f"{metric}_cur"),
                F.sum(F.when(has, F.col(f"plan_{metric}"))).alias(f"{metric}_plan"))

    g = p.groupBy("store_no", "section_master").agg(*part("sales"), *part("margin"))
    return g.select(
        "store_no", "section_master", "sales_cur", "sales_plan", "margin_cur", "margin_plan",
        (safe_div(F.col("sales_plan"), F.col("sales_cur")) - 1.0).alias("sales_lift"),
        (safe_div(F.col("margin_plan"), F.col("margin_cur")) - 1.0).alias("margin_lift"),
    )


def replicate_best_plan(consensus: DataFrame, groups: DataFrame, valued_consensus: DataFrame) -> DataFrame:
    """Copy the item plan of each variant family's highest-value variant to every variant.

    Variants share scope, cluster, department and section and differ in size.
    ``valued_consensus`` holds (plan_group_id, value) summed over its stores and items.
    """
    fam = [*SCOPE, "merged_cluster", "department", "section_master"]
    variants = groups.select(*fam, "plan_group_id").distinct()
    v = variants.join(valued_consensus, "plan_group_id", "left").fillna(0.0, ["value"])
    w = Window.partitionBy(*fam).orderBy(F.col("value").desc(), F.col("plan_group_id").desc())
    best = v.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*fam, F.col("plan_group_id").alias("source_plan_group_id"))
    targets = variants.join(best, fam)
    return targets.join(
        consensus.select(F.col("plan_group_id").alias("source_plan_group_id"), "item_no", "facings"),
        "source_plan_group_id",
    ).select("plan_group_id", "item_no", "facings", "source_plan_group_id")


def item_sequence(planogram: DataFrame, products: DataFrame) -> DataFrame:
    """Need-state number within a section and article position within a need state, for publishing."""
    p = planogram.select(*SCOPE, "section_master", "item_no").distinct().join(
        products.select("item_no", F.col("lvl5_name").alias("need_state"), "item_name"), "item_no", "left"
    )
    sec = Window.partitionBy(*SCOPE, "section_master").orderBy("need_state")
    ns = Window.partitionBy(*SCOPE, "section_master", "need_state").orderBy("item_name", "item_no")
    return p.select(
        *SCOPE, "section_master", "item_no", "need_state",
        F.dense_rank().over(sec).cast("int").alias("need_state_idx"), F.row_number().over(ns).cast("int").alias("item_idx"),
    )


def nested_curves(points: DataFrame, planogram: DataFrame, stores: DataFrame, store_clusters: DataFrame) -> DataFrame:
    """Per physical store, section and metric: need state -> article -> curve values at 1..12, one decimal."""
    p = (
        planogram.select("store_no", *SCOPE, "section_master", "item_no")
        .join(stores.select("store_no", "store_physical_location_no"), "store_no")
        .join(store_clusters.select("store_no", "merged_cluster"), "store_no")
    )
    cell = [*SCOPE, "section_master", "merged_cluster", "item_no"]
    pts = points.where(F.col("facings") >= 1).groupBy(*cell, "need_state", "metric").agg(
        F.sort_array(F.collect_list(F.struct("facings", F.round("value", 1).alias("v")))).alias("_pts")
    )
    j = p.join(pts, cell).select("store_physical_location_no", "section_master", "metric", "need_state", "item_no",
                                 F.col("_pts.v").alias("values"))
    by_ns = j.groupBy("store_physical_location_no", "section_master", "metric", "need_state").agg(
        F.map_from_entries(F.collect_list(F.struct("item_no", "values"))).alias("_items")
    )
    return by_ns.groupBy("store_physical_location_no", "section_master", "metric").agg(
        F.map_from_entries(F.collect_list(F.struct(F.coalesce("need_state", F.lit("")), "_items"))).alias("curves")
    )


# -- rankings --------------------------------------------------------------
def marginal_values(valued: DataFrame, group_units: DataFrame) -> DataFrame:
    """Value lost by one facing fewer and gained by one more, with plan-group units as tie-break."""
    f = F.col("current_facings")
    beta = F.col("sales_beta")
    loss = F.when(f >= 1, beta * (ln1p(f) - F.log(f.cast("double"))))
    gain = F.when(f < MAX_FACINGS, beta * (F.log(f.cast("double") + 2.0) - ln1p(f)))
    return valued.where(beta.isNotNull()).join(group_units, ["plan_group_id", "item_no"], "left").select(
        "store_no", "section_master", "need_state", "item_no", f.alias("facings"), "width", "sales_beta",
        loss.alias("loss"), gain.alias("gain"), F.coalesce("group_units", F.lit(0.0)).alias("group_units"),
    )


def removal_order(marginal: DataFrame) -> DataFrame:
    """Round-robin removal ranking over need states; a need state's last single-facing article is protected."""
    m = marginal.where(F.col("facings") >= 1)
    ns = Window.partitionBy("store_no", "section_master", "need_state")
    within = ns.orderBy(F.col("loss").asc(), F.col("group_units").asc(), "item_no")
    r = m.withColumn("round", F.row_number().over(within)).withColumn("_last", F.max("round").over(ns))
    r = r.where(~((F.col("round") == F.col("_last")) & (F.col("facings") == 1)))
    rank = Window.partitionBy("store_no", "section_master").orderBy("round", "loss", "need_state", "item_no")
    return r.withColumn("remove_rank", F.row_number().over(rank).cast("int")).select(
        "store_no", "section_master", "need_state", "item_no", "loss", "remove_rank"
    )


def addition_order(marginal: DataFrame) -> DataFrame:
    """Round-robin addition ranking over need states by largest gain."""
    m = marginal.where(F.col("facings") < MAX_FACINGS)
    within = Window.partitionBy("store_no", "section_master", "need_state").orderBy(
        F.col("gain").desc(), F.col("group_units").desc(), "item_no"
    )
    r = m.withColumn("round", F.row_number().over(within))
    rank = Window.partitionBy("store_no", "section_master").orderBy("round", F.col("gain").desc(), "need_state", "item_no")
    return r.withColumn("add_rank", F.row_number().over(rank).cast("int")).select(
        "store_no", "section_master", "need_state", "item_no", "gain", "add_rank"
    )


def facing_step_order(marginal: DataFrame) -> DataFrame:
    """Every single-facing step down to 0 and up to 12, ranked round-robin over need states."""
    m = marginal.where(F.col("facings") >= 1)
    remove = m.select("*", F.lit("remove").alias("direction"),
                      F.explode(F.sequence(F.lit(1), F.col("facings"))).alias("step_facings"))
    add = m.where(F.col("facings") < MAX_FACINGS).select(
        "*", F.lit("add").alias("direction"),
        F.explode(F.sequence(F.col("facings") + 1, F.lit(MAX_FACINGS))).alias("step_facings"),
    )
    k = F.col("step_facings").cast("double")
    steps = remove.unionByName(add).withColumn("value", F.col("sales_beta") * (F.log1p(k) - F.log(k)))
    desc = F.col("direction") == "add"
    signed = F.when(desc, -F.col("value")).otherwise(F.col("value"))
    ns = Window.partitionBy("store_no", "section_master", "direction", "need_state")
    r = steps.withColumn("round", F.row_number().over(ns.orderBy(signed, "item_no", "step_facings")))
    r = r.withColumn("_last", F.max("round").over(ns)).where(~((F.col("direction") == "remove") & (F.col("round") == F.col("_last"))))
    rank = Window.partitionBy("store_no", "section_master", "direction").orderBy("round", signed, "need_state", "item_no", "step_facings")
    return r.withColumn("step_rank", F.row_number().over(rank).cast("int")).select(
        "store_no", "section_master", "direction", "need_state", "item_no", "step_facings", "value", "width", "step_rank"
    )


def section_order(steps: DataFrame, shelves: DataFrame, breaks: DataFrame) -> DataFrame:
    """Value of one break of space per store-section, ranked within store and department."""
    run = Window.partitionBy("store_no", "section_master", "direction").orderBy("step_rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    s = steps.join(shelves.select("store_no", "section_master", "space_per_break_new"), ["store_no", "section_master"])
    s = s.withColumn("_run", F.sum("width").over(run))
    v = s.groupBy("store_no", "section_master").agg(
        F.coalesce(F.sum(F.when((F.col("direction") == "remove") & (F.col("_run") < F.col("space_per_break_new")), F.col("value"))), F.lit(0.0)).alias("remove_value"),
        F.coalesce(F.sum(F.when((F.col("direction") == "add") & (F.col("_run") < F.col("space_per_break_new")), F.col("value"))), F.lit(0.0)).alias("add_value"),
    ).join(breaks.select("store_no", "section_master", "department"), ["store_no", "section_master"])
    dept = Window.partitionBy("store_no", "department")
    return v.select(
        "store_no", "department", "section_master", "remove_value", "add_value",
        F.rank().over(dept.orderBy(F.col("remove_value").asc())).cast("int").alias("remove_rank"),
        F.rank().over(dept.orderBy(F.col("add_value").desc())).cast("int").alias("add_rank"),
    )


# -- supplier space ----------------------------------------------------------
REBALANCE_SCHEMA = T.StructType([
    T.StructField("store_no", T.StringType()), T.StructField("section_master", T.StringType()),
    T.StructField("supplier", T.StringType()), T.StructField("item_no", T.StringType()),
    T.StructField("facings_before", T.IntegerType()), T.StructField("facings_after", T.IntegerType()),
    T.StructField("width", T.DoubleType()), T.StructField("share_before", T.DoubleType()),
    T.StructField("share_after", T.DoubleType()), T.StructField("request", T.DoubleType()),
])


def _rebalance_section(pdf: pd.DataFrame, max_facings: int) -> pd.DataFrame:
    """Raise suppliers below their requested share of a section's width, paying with other suppliers' facings."""
    pdf = pdf.sort_values("item_no").reset_index(drop=True)
    f = pdf["facings"].fillna(0).astype(int).to_numpy().copy()
    w = pdf["width"].fillna(0.0).to_numpy(float)
    units = pdf["units"].fillna(0.0).to_numpy(float)
    beta = pdf["beta"].fillna(0.0).to_numpy(float)
    sup = pdf["supplier"].fillna("").to_numpy()
    req = dict(zip(sup, pdf["request"].to_numpy(float)))
    before = f.copy()
    total = float((f * w).sum())

    def share(s: str) -> float:
        return float((f * w)[sup == s].sum()) / total if total > 0 else 0.0

    def loss(i: int) -> float:
        return beta[i] * (np.log1p(f[i]) - np.log(f[i])) if f[i] > 0 else np.inf

    for s in sorted((s for s, r in req.items() if r == r and s), key=lambda s: share(s) - req[s]):
        while total > 0 and share(s) < req[s]:
            grow = [i for i in np.flatnonzero(sup == s) if f[i] < max_facings and w[i] > 0]
            if not grow:
                break
            i = max(grow, key=lambda k: (units[k] / (f[k] + 1), -k))
            need, taken = w[i], []
            donors = sorted((k for k in np.flatnonzero(sup != s) if f[k] > 1), key=lambda k: (loss(k), k))
            for k in donors:
                while need > 1e-9 and f[k] > 1:
                    r_k = req.get(sup[k], np.nan)
                    if r_k == r_k and (float((f * w)[sup == sup[k]].sum()) - w[k]) / total < r_k:
                        break
                    f[k] -= 1
                    taken.append(k)
                    need -= w[k]
                if need <= 1e-9:
                    break
            if need > 1e-9:
                for k in taken:
                    f[k] += 1
                break
            f[i] += 1
    after_total = float((f * w).sum())
    out = pdf[["store_no", "section_master", "supplier", "item_no"]].copy()
    out["facings_before"], out["facings_after"], out["width"] = before, f, w
    out["share_before"] = [float((before * w)[sup == s].sum()) / total if total > 0 else None for s in sup]
    out["share_after"] = [float((f * w)[sup == s].sum()) / after_total if after_total > 0 else None for s in sup]
    out["request"] = pdf["request"].to_numpy(float)
    return out


def supplier_rebalance(plan: DataFrame, requests: DataFrame, *, max_facings: int = MAX_FACINGS) -> DataFrame:
    """Add facings to suppliers below their requested share of section width; recover the width elsewhere.

    ``plan``: (store_no, section_master, item_no, supplier, facings, width,
    units, beta). ``requests``: (supplier, request) minimum shares. Within a
    store-section an under-served supplier gains facings where units per
    facing are highest (up to ``max_facings``); each added facing is paid for
    by the facings of other suppliers that lose least value, never taking a
    supplier below its own request or an article below one facing. One task
    per store-section, which holds a few dozen articles.
    """
    p = plan.join(requests.select("supplier", "request"), "supplier", "left")
    cols = ["store_no", "section_master", "item_no", "supplier", "facings", "width", "units", "beta", "request"]
    return p.select(*cols).groupBy("store_no", "section_master").applyInPandas(
        lambda pdf: _rebalance_section(pdf, max_facings), REBALANCE_SCHEMA
    )


# -- comparisons and overlays --------------------------------------------------
def item_comparison(current: DataFrame, planned: DataFrame) -> DataFrame:
    """Current against planned facings and width per store and article; an article missing on a side has 0.

    ``current``: (store_no, section_master, item_no, facings, width);
    ``planned``: (store_no, section_master, item_no, planned_facings).
    """
    c = current.select("store_no", "section_master", "item_no", F.col("facings").alias("current_facings"), "width")
    p = planned.select("store_no", "section_master", "item_no", "planned_facings")
    j = c.join(p, ["store_no", "section_master", "item_no"], "full")
    return j.select(
        "store_no", "section_master", "item_no",
        F.coalesce("current_facings", F.lit(0)).cast("int").alias("current_facings"),
        F.coalesce("planned_facings", F.lit(0)).cast("int").alias("planned_facings"),
        "width",
        (F.coalesce("planned_facings", F.lit(0)) - F.coalesce("current_facings", F.lit(0))).cast("int").alias("change"),
    )


def apply_margin_plan(sales_plan: DataFrame, margin_plan: DataFrame, options: DataFrame) -> DataFrame:
    """Overlay rerun facings on the sales plan; rows without a rerun keep the sales plan.

    Breaks stay those of the sales plan, whose space the rerun divides anew.
    Value and width are read from ``options`` at the final facings; an article
    without facings has neither and needs no option.
    """
    m = margin_plan.select("store_no", "item_no", F.col("planned_facings").alias("_mf"))
    o = options_by_article(options)
    final = sales_plan.join(m, ["store_no", "item_no"], "left").withColumn("_f", F.coalesce("_mf", "planned_facings"))
    value = F.get("values", F.col("_f"))
    new = {"planned_facings": F.col("_f"), "planned_value": F.coalesce(value, F.lit(0.0)),
           "planned_width": F.when(value.isNotNull(), F.col("_f") * F.col("width")).otherwise(0.0)}
    return final.join(o, ["store_no", "item_no"], "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in sales_plan.columns], F.col("_mf").isNotNull().alias("from_margin_rerun"))


def fill_missing_sections(planogram: DataFrame, plan: DataFrame) -> DataFrame:
    """In-scope store-sections without a plan keep their current facings, flagged; planned rows pass through.

    ``planogram``: (store_no, section_master, item_no, facings); ``plan``:
    (store_no, section_master, item_no, planned_facings).
    """
    planned_sections = plan.select("store_no", "section_master").distinct()
    missing = planogram.join(planned_sections, ["store_no", "section_master"], "left_anti").select(
        "store_no", "section_master", "item_no", F.col("facings").cast("int").alias("planned_facings"),
        F.lit(True).alias("kept_current"))
    return plan.select("store_no", "section_master", "item_no", F.col("planned_facings").cast("int"),
                       F.lit(False).alias("kept_current")).unionByName(missing)


def fill_missing_values(df: DataFrame, actual: DataFrame, *, current: str = "cur_value", planned: str = "plan_value") -> DataFrame:
    """A missing current value takes the actual weekly value; a missing planned value takes the current one.

    ``actual``: (store_no, item_no, actual_value).
    """
    j = df.join(actual.select("store_no", "item_no", "actual_value"), ["store_no", "item_no"], "left")
    j = j.withColumn(current, F.coalesce(F.col(current), F.col("actual_value")))
    return j.withColumn(planned, F.coalesce(F.col(planned), F.col(current))).drop("actual_value")


def top_space_changes(plan: DataFrame, *, top: int = 5, absolute: bool = False, how: str = "sum") -> DataFrame:
    """Facing change by need state within each scope and cluster; the ``top`` largest and smallest.

    ``plan``: (region, banner, merged_cluster, need_state, current_facings, planned_facings).
    """
    change = F.col("planned_facings") - F.col("current_facings")
    change = F.abs(change) if absolute else change
    agg = F.sum(change) if how == "sum" else F.avg(change)
    g = plan.groupBy(*SCOPE, "merged_cluster", "need_state").agg(agg.cast("double").alias("facing_change"))
    w = Window.partitionBy(*SCOPE, "merged_cluster")
    g = (g.withColumn("top_rank", F.row_number().over(w.orderBy(F.col("facing_change").desc(), "need_state")))
         .withColumn("bottom_rank", F.row_number().over(w.orderBy(F.col("facing_change").asc(), "need_state"))))
    return g.where((F.col("top_rank") <= top) | (F.col("bottom_rank") <= top))


def break_comparison(plan: DataFrame, sections: DataFrame, *, whole_only: bool = False) -> DataFrame:
    """Current against planned breaks per store-section with capacity attributes.

    ``plan`` carries current_breaks and planned_breaks per article row;
    ``sections`` the section capacity table. ``whole_only`` keeps plans
    with whole-number breaks only.
    """
    b = plan.groupBy("store_no", "section_master").agg(
        F.max("current_breaks").alias("current_breaks"), F.max("planned_breaks").alias("planned_breaks"),
        F.sum("planned_width").alias("planned_width"))
    out = b.join(sections.select("store_no", "section_master", "department", "space_per_break", "reserve",
                                 "min_breaks", "max_breaks"), ["store_no", "section_master"], "inner")
    out = out.withColumn("break_change", F.col("planned_breaks") - F.col("current_breaks")).withColumn(
        "planned_capacity", F.col("space_per_break") * F.col("planned_breaks") - F.col("reserve"))
    if whole_only:
        out = out.where(F.col("planned_breaks") == F.floor("planned_breaks"))
    return out


def publish_sections(plan: DataFrame, sections: DataFrame, breaks: DataFrame, order: DataFrame,
                     stores: DataFrame) -> DataFrame:
    """Per physical store and section: current and planned size, value and items, and both section ranks.

    Size is in doors for door fixtures and in feet otherwise.
    """
    agg = plan.groupBy("store_no", "section_master").agg(
        F.max("current_breaks").alias("current_breaks"), F.max("planned_breaks").alias("planned_breaks"),
        F.sum("planned_value").alias("planned_value"),
        F.count_if(F.col("current_facings") > 0).alias("current_items"),
        F.count_if(F.col("planned_facings") > 0).alias("planned_items"),
    )
    uom = F.when(F.col("fixture_in") == 30, "D").otherwise("F")

    def size(c: str) -> F.Column:
        return F.when(uom == "D", F.col(c)).otherwise(F.col(c) * F.col("fixture_in") / 12)

    return (
        agg.join(breaks.select("store_no", "section_master", "department", "fixture_in"), ["store_no", "section_master"])
        .join(order.select("store_no", "section_master", "remove_rank", "add_rank"), ["store_no", "section_master"], "left")
        .join(stores.select("store_no", "store_physical_location_no"), "store_no")
        .select("store_physical_location_no", "store_no", "department", "section_master",
                size("current_breaks").cast("double").alias("current_size"),
                size("planned_breaks").cast("double").alias("planned_size"), uom.alias("size_uom"),
                "planned_value", "current_items", "planned_items", "remove_rank", "add_rank")
    )
