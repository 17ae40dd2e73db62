"""Store clustering: sales-mix (internal) and trade-area (external) clusters.

Features are kept in long form ``(scope, store, feature, value)``: every
step is a grouped aggregate or a window over the scope, and only the final
clustering sends one scope's stores to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspace.functions import norm_banner, norm_region, safe_div
from shelfspace.operators.hierarchy import cluster_from_features
from shelfspace.sources.tables import DEMOGRAPHIC_COLUMNS, STORE_MEASURE_COLUMNS

SECTION = ["region", "banner", "section_master"]
SCOPE = ["region", "banner"]
DRIVE_BANDS = [5, 10, 15]


def weighed_sections(lines: DataFrame, *, threshold: float = 0.95) -> DataFrame:
    """Share of a section's lines with a non-zero weight; weighed at or above ``threshold``."""
    weighed = F.col("item_weight").isNotNull() & (F.col("item_weight") != 0)
    return (
        lines.groupBy(*SECTION)
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(weighed).alias("weighed_lines"))
        .withColumn("weight_share", F.col("weighed_lines") / F.col("lines"))
        .withColumn("weighed", F.col("weight_share") >= threshold)
    )


def cap_outliers(lines: DataFrame, sections: DataFrame, *, quantile: float = 0.95, accuracy: int = 100_000) -> DataFrame:
    """Demand per line: weight in weighed sections, units elsewhere, floored at 0, capped at the section quantile.

    Zero-weight lines of weighed sections are dropped. The cap is an
    approximate quantile (relative rank error 1/``accuracy``), computed in
    one aggregate per section.
    """
    j = lines.join(sections.select(*SECTION, "weighed"), SECTION, "inner")
    w = F.coalesce(F.col("item_weight"), F.lit(0.0))
    j = j.where(~(F.col("weighed") & (w == 0)))
    x = F.greatest(F.when(F.col("weighed"), w).otherwise(F.coalesce(F.col("item_qty"), F.lit(0.0))), F.lit(0.0))
    j = j.withColumn("_x", x)
    caps = j.groupBy(*SECTION).agg(F.percentile_approx("_x", quantile, accuracy).alias("_cap"))
    return j.join(caps, SECTION).select(
        *SECTION, "store_no", "transaction_rk", "item_no", F.least("_x", "_cap").alias("demand")
    )


def demand_mix(demand: DataFrame, need_states: DataFrame) -> DataFrame:
    """Per store: each need state's share of section demand and each section's share of store demand.

    ``need_states`` maps ``item_no`` to ``need_state``.
    """
    ns = demand.join(need_states.select("item_no", "need_state"), "item_no", "left")
    per_ns = ns.groupBy("region", "banner", "store_no", "section_master", "need_state").agg(
        F.sum("demand").alias("ns_demand")
    )
    sec = Window.partitionBy("store_no", "section_master")
    store = Window.partitionBy("store_no")
    return (
        per_ns.withColumn("_sec", F.sum("ns_demand").over(sec))
        .withColumn("_store", F.sum("ns_demand").over(store))
        .select(
            "region", "banner", "store_no", "section_master", "need_state", "ns_demand",
            safe_div(F.col("ns_demand"), F.col("_sec")).alias("ns_share"),
            safe_div(F.col("_sec"), F.col("_store")).alias("section_share"),
        )
    )


def internal_clusters(mix: DataFrame, stores: DataFrame, *, k: int = 3) -> DataFrame:
    """Ward clusters (at most ``k``) of each scope's stores on need-state shares; absent shares are 0.

    ``stores`` maps store_no to store_physical_location_no.
    """
    feats = mix.join(stores.select("store_no", "store_physical_location_no"), "store_no").select(
        F.concat_ws("\u0001", "region", "banner").alias("group_key"),
        F.col("store_physical_location_no").alias("member"),
        F.concat_ws("\u0001", "section_master", F.coalesce("need_state", F.lit(""))).alias("feature"),
        F.coalesce("ns_share", F.lit(0.0)).alias("value"),
    )
    labels = cluster_from_features(feats, k=k)
    parts = F.split("group_key", "\u0001")
    return labels.select(
        parts[0].alias("region"), parts[1].alias("banner"),
        F.col("member").alias("store_physical_location_no"), F.col("cluster").alias("internal_cluster"),
    )


def competitor_density(competitor_sites: DataFrame, *, bands: Sequence[int] = DRIVE_BANDS) -> DataFrame:
    """Distinct competitors per store, grouping, group value and cumulative drive band (0 where none)."""
    minutes = F.regexp_extract("drive_time", r"([0-9]+)", 1)
    c = competitor_sites.where(F.col("drive_time").isNotNull()).withColumn(
        "_min", F.when(minutes != "", minutes.cast("int"))
    ).where(F.col("_min").isNotNull())
    groupings = F.array(
        F.struct(F.lit("all").alias("grouping"), F.lit("all").alias("group_value")),
        F.struct(F.lit("format").alias("grouping"), F.col("comp_banner_format").alias("group_value")),
        F.struct(F.lit("parent").alias("grouping"), F.col("comp_parent_co").alias("group_value")),
        F.struct(F.lit("parent_format").alias("grouping"),
                 F.concat("comp_parent_co", F.lit("|"), "comp_banner_format").alias("group_value")),
    )
    g = c.select("bk", "comp_banner_key", "_min", F.explode(groupings).alias("g")).select(
        "bk", "comp_banner_key", "_min", "g.grouping", "g.group_value"
    ).where(F.col("group_value").isNotNull())
    band_list = F.array(*[F.lit(b) for b in bands])
    counted = (
        g.select("*", F.explode(F.filter(band_list, lambda b: F.col("_min") <= b)).alias("band_minutes"))
        .groupBy("bk", "grouping", "group_value", "band_minutes")
        .agg(F.count_distinct("comp_banner_key").alias("competitors"))
    )
    grid = g.select("bk", "grouping", "group_value").distinct().withColumn("band_minutes", F.explode(band_list))
    return grid.join(counted, ["bk", "grouping", "group_value", "band_minutes"], "left").select(
        "bk", "grouping", "group_value", F.col("band_minutes").cast("int"),
        F.coalesce("competitors", F.lit(0)).cast("bigint").alias("competitors"),
    )


def store_features(store_profile: DataFrame, density: DataFrame) -> DataFrame:
    """Long-form trade-area features per store: demographics, store measures and competitor counts."""
    cols = [*DEMOGRAPHIC_COLUMNS, *STORE_MEASURE_COLUMNS]
    base = store_profile.select(
        norm_region("region").alias("region"), norm_banner("ban_name").alias("banner"), "banner_key",
        *[F.col(c).cast("double") for c in cols],
    )
    demo = base.unpivot(["region", "banner", "banner_key"], cols, "feature", "value")
    comp = density.select(
        F.col("bk").alias("banner_key"),
        F.concat(F.lit("comp_"), "grouping", F.lit("_"), F.regexp_replace(F.lower("group_value"), " ", "_"),
                 F.lit("_"), F.col("band_minutes").cast("string"), F.lit("min")).alias("feature"),
        F.col("competitors").cast("double").alias("value"),
    )
    scope = base.select("region", "banner", "banner_key")
    with_comp = scope.join(comp.select("banner_key").distinct(), "banner_key", "left_semi")
    return (
        demo.join(with_comp.select("banner_key"), "banner_key", "left_semi")
        .unionByName(comp.join(with_comp, "banner_key", "inner").select("region", "banner", "banner_key", "feature", "value"))
    )


DEFAULT_DENOMINATORS = {f"households_{b}min": f"pop_total_{b}min" for b in DRIVE_BANDS}


def ratio_features(features: DataFrame, *, denominators: Mapping[str, str] | None = None,
                   exclusions: Sequence[str] = ()) -> DataFrame:
    """Fill gaps with 0, drop features constant in a scope, divide mapped features by their denominators."""
    denominators = DEFAULT_DENOMINATORS if denominators is None else dict(denominators)
    f = features.withColumn("value", F.coalesce("value", F.lit(0.0)))
    if exclusions:
        f = f.where(~F.col("feature").isin(list(exclusions)))
    spread = f.groupBy(*SCOPE, "feature").agg((F.min("value") < F.max("value")).alias("_varies"))
    kept = f.join(spread.where("_varies").select(*SCOPE, "feature"), [*SCOPE, "feature"], "left_semi")
    if not denominators:
        return kept
    dmap = F.create_map(*[F.lit(x) for kv in denominators.items() for x in kv])
    den = f.select("banner_key", F.col("feature").alias("_den_feature"), F.col("value").alias("_den"))
    j = kept.withColumn("_den_feature", F.try_element_at(dmap, F.col("feature"))).join(
        den, ["banner_key", "_den_feature"], "left"
    )
    return j.select(
        *SCOPE, "banner_key", "feature",
        F.when(F.col("_den_feature").isNull(), F.col("value")).otherwise(safe_div(F.col("value"), F.col("_den"))).alias("value"),
    )


def minmax_scale(features: DataFrame, *, by: Sequence[str] = SCOPE) -> DataFrame:
    """(value - min) / (max - min) per group and feature; 0 when constant; NULL stays NULL."""
    w = Window.partitionBy(*by, "feature")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    scaled = F.when(F.col("value").isNull(), F.lit(None)).when(hi == lo, F.lit(0.0)).otherwise(
        (F.col("value") - lo) / (hi - lo)
    )
    return features.select(*by, "banner_key", "feature", scaled.alias("scaled"))


def feature_correlation(scaled: DataFrame, store_profile: DataFrame) -> DataFrame:
    """Pearson correlation of each scaled feature with weekly sales per unit of sales area, per scope."""
    target = store_profile.select("banner_key", safe_div(F.col("tot_wkly_sales"), F.col("tot_sales_area")).alias("_y"))
    j = scaled.join(target, "banner_key").where(F.col("scaled").isNotNull() & F.col("_y").isNotNull())
    # Pearson r as covariance over the product of deviations; built-in corr divides by zero on constant input.
    return j.groupBy(*SCOPE, "feature").agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_pop("scaled").alias("_sx"), F.stddev_pop("_y").alias("_sy"),
        F.covar_pop("scaled", "_y").alias("_cov"),
    ).select(
        *SCOPE, "feature",
        F.when((F.col("_n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               safe_div(F.col("_cov"), F.col("_sx") * F.col("_sy"))).alias("corr"),
    )


def select_features(scaled: DataFrame, correlations: DataFrame, *, max_groups: int = 30) -> DataFrame:
    """Ward-cluster each scope's features (as vectors over its stores) into at most ``max_groups``;
    keep the feature with the largest absolute correlation in each group."""
    feats = scaled.select(
        F.concat_ws("\u0001", *SCOPE).alias("group_key"), F.col("feature").alias("member"),
        F.col("banner_key").alias("feature"), F.coalesce("scaled", F.lit(0.0)).alias("value"),
    )
    groups = cluster_from_features(feats, k=max_groups)
    parts = F.split("group_key", "\u0001")
    g = groups.select(parts[0].alias("region"), parts[1].alias("banner"), F.col("member").alias("feature"),
                      F.col("cluster").alias("feature_group"))
    w = Window.partitionBy(*SCOPE, "feature_group").orderBy(F.abs(F.coalesce("corr", F.lit(0.0))).desc(), "feature")
    return (
        g.join(correlations, [*SCOPE, "feature"], "left")
        .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    )


def external_clusters(scaled: DataFrame, selected: DataFrame, store_profile: DataFrame, *, k: int = 3) -> DataFrame:
    """Ward clusters (at most ``k``) of each scope's stores on the selected scaled features."""
    s = scaled.join(selected.select(*SCOPE, "feature"), [*SCOPE, "feature"], "left_semi")
    feats = s.select(
        F.concat_ws("\u0001", *SCOPE).alias("group_key"), F.col("banner_key").alias("member"), "feature",
        F.coalesce("scaled", F.lit(0.0)).alias("value"),
    )
    labels = cluster_from_features(feats, k=k)
    parts = F.split("group_key", "\u0001")
    return labels.select(
        parts[0].alias("region"), parts[1].alias("banner"), F.col("member").alias("banner_key"),
        F.col("cluster").alias("external_cluster"),
    ).join(store_profile.select("banner_key", "store_physical_location_no"), "banner_key", "left")


def cluster_letter(c: str) -> F.Column:
    """External cluster number n as the letter with code 64 + n; letters pass through."""
    col = F.col(c)
    return F.when(col.rlike(r"^[0-9]+$"), F.chr(F.lit(64) + col.cast("int"))).otherwise(col)


def merge_clusters(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Merged label per store: internal digit followed by external letter, such as '2B'.

    Both inputs are keyed by store_physical_location_no; stores on one side
    only are left out (see ``unmatched_stores``).
    """
    i = internal.select("store_physical_location_no", "region", "banner",
                        F.col("internal_cluster").cast("string").alias("internal_cluster"))
    e = external.select("store_physical_location_no", F.col("external_cluster").cast("string").alias("external_cluster"))
    return i.join(e, "store_physical_location_no", "inner").select(
        "region", "banner", "store_physical_location_no", "internal_cluster",
        cluster_letter("external_cluster").alias("external_cluster"),
        F.concat("internal_cluster", cluster_letter("external_cluster")).alias("merged_cluster"),
    )


def reviewed_labels(reviewed_clusters: DataFrame) -> DataFrame:
    """The reviewed cluster table, one row per physical store, scope normalised."""
    return reviewed_clusters.select(
        norm_region("region").alias("region"), norm_banner("banner").alias("banner"),
        F.trim("store_physical_location_no").alias("store_physical_location_no"),
        "internal_cluster", "external_cluster", "merge_cluster", "banner_key",
    ).dropDuplicates(["store_physical_location_no"])


def store_cluster_merge(reviewed_clusters: DataFrame, store_location: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged clusters of reviewed stores known to the store table, and the reviewed stores it lacks."""
    r = reviewed_labels(reviewed_clusters)
    known = store_location.select(F.trim("store_physical_location_no").alias("store_physical_location_no")).distinct()
    merged = merge_clusters(r.join(known, "store_physical_location_no", "left_semi"), r)
    unknown = r.join(known, "store_physical_location_no", "left_anti")
    return merged, unknown


def override_clusters(computed: DataFrame, reviewed: DataFrame, *, allow_new: bool = True) -> DataFrame:
    """Replace computed store labels with reviewed ones; optionally keep stores only the review adds.

    Both frames hold (store_physical_location_no, region, banner,
    internal_cluster, external_cluster). ``source`` says which label a store kept.
    """
    cols = ["region", "banner", "internal_cluster", "external_cluster"]
    r = reviewed.select("store_physical_location_no", *[F.col(c).cast("string").alias(c) for c in cols])
    c = computed.select("store_physical_location_no", *[F.col(x).cast("string").alias(x) for x in cols])
    how = "full" if allow_new else "left"
    j = c.alias("c").join(r.alias("r"), "store_physical_location_no", how)
    out = j.select(
        "store_physical_location_no",
        *[F.coalesce(F.col(f"r.{x}"), F.col(f"c.{x}")).alias(x) for x in cols],
        F.when(F.col("r.internal_cluster").isNotNull(), "reviewed").otherwise("computed").alias("source"),
    )
    return out.withColumn("external_cluster", cluster_letter("external_cluster")).withColumn(
        "merged_cluster", F.concat("internal_cluster", "external_cluster"))


def half_clustered(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Stores with only one of the two computed clusters, and which one is missing."""
    key = "store_physical_location_no"
    j = internal.select(key, "internal_cluster").join(external.select(key, "external_cluster"), key, "full")
    missing = F.when(F.col("internal_cluster").isNull(), "internal").when(F.col("external_cluster").isNull(), "external")
    return j.select(key, missing.alias("missing")).where("missing is not null")


def final_clusters(stores: DataFrame, internal: DataFrame, external: DataFrame, reviewed_clusters: DataFrame) -> DataFrame:
    """One label per physical store: the reviewed one if there is any, else the merged computed clusters.

    ``stores`` is the current store view. Of several store numbers at one
    location the highest store key gives the scope; of several reviewed labels
    the first in binary order counts. Stores without any label are left out.
    """
    key = "store_physical_location_no"
    latest = Window.partitionBy(key).orderBy(F.col("retail_outlet_location_sk").desc())
    places = (
        stores.withColumn(key, F.trim(key)).withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
        .select(norm_region("region_desc").alias("region"), norm_banner("national_banner_desc").alias("banner"), key)
    )
    computed = merge_clusters(internal.withColumn(key, F.trim(key)), external.withColumn(key, F.trim(key)))
    label = F.trim("merge_cluster")
    reviewed = (
        reviewed_clusters.where(label != "").groupBy(F.trim(key).alias(key)).agg(F.min(label).alias("reviewed_cluster"))
    )
    return (
        places.join(computed.select(key, F.col("merged_cluster").alias("computed_cluster")), key, "left").join(reviewed, key, "left")
        .select("region", "banner", key, "computed_cluster", "reviewed_cluster",
                F.coalesce("reviewed_cluster", "computed_cluster").alias("merged_cluster"))
        .where("merged_cluster is not null")
    )


# Display groups of trade-area features: (group, regular expression on the feature name), first match wins.
FEATURE_GROUP_RULES = [
    ("competition", r"^comp_"),
    ("population", r"^(pop_total|households)_"),
    ("income", r"^avg_hh_income_"),
    ("age", r"^share_age_"),
    ("mobility", r"^share_recent_movers_"),
    ("language", r"^share_french_speaking_"),
    ("store", r"^tot_"),
]


def feature_groups(features: DataFrame, *, band: str = "10min", rules=FEATURE_GROUP_RULES) -> DataFrame:
    """Features of one drive band (store measures always) with their display group, in long form."""
    f = features.where(F.col("feature").endswith(band) | F.col("feature").startswith("tot_"))
    group = F.lit(None).cast("string")
    for name, pattern in reversed(list(rules)):
        group = F.when(F.col("feature").rlike(pattern), F.lit(name)).otherwise(group)
    return f.withColumn("feature_group", F.coalesce(group, F.lit("other")))
