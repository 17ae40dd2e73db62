"""Named jobs: each takes a session and a folder of input tables and returns a DataFrame.

A job takes the ``Workspace`` of its folder (shared by jobs of one session,
so intermediates are written once), composes operators and returns a lazy
plan. Nothing is collected; the caller runs the plan.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspace.functions import norm_banner, norm_region
from shelfspace.operators import adjacency as adj
from shelfspace.operators import allocation as al
from shelfspace.operators import dimensions as dims
from shelfspace.operators import elasticity as el
from shelfspace.operators import need_states as ns
from shelfspace.operators import planogram as pog
from shelfspace.operators import quality as vq
from shelfspace.operators import results as res
from shelfspace.operators import store_clustering as sc
from shelfspace.operators import transactions as tx
from shelfspace.plans.workspace import Workspace
from shelfspace.sources import files

_WORKSPACES: dict[tuple[str, int, str], Workspace] = {}
_WORKSPACES_LOCK = threading.Lock()

SECTION = ["region", "banner", "section_master"]
CELL = ["region", "banner", "section_master", "merged_cluster", "need_state", "item_no"]


def workspace(spark: SparkSession, root: str) -> Workspace:
    """The workspace of ``root`` for this session; intermediates are built once per session."""
    key = (spark.sparkContext.applicationId, id(spark), root)
    with _WORKSPACES_LOCK:
        if key not in _WORKSPACES:
            _WORKSPACES[key] = Workspace(spark, root)
        return _WORKSPACES[key]


_ws = workspace


# -- scans, dimensions, rules ---------------------------------------------
def scan_regional(spark: SparkSession, root: str, regions: tuple[str, ...] = ("north", "east")) -> DataFrame:
    """Till lines of the requested regions (lower-cased, trimmed), all columns unchanged."""
    return files.scan_regional(_ws(spark, root).t.txn_item, "region", regions)


def merge_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both planogram feeds in one schema with a source tag; fails when a store is in both."""
    t = _ws(spark, root).t
    return pog.merge_feeds(pog.primary_rows(t.pog_primary), pog.secondary_rows(t.pog_secondary))


def scope_filter(spark: SparkSession, root: str, regions=("north",), banners=(), departments=("Dairy", "Frozen"),
                 sections=()) -> DataFrame:
    """Clean planogram rows of the requested regions, banners, departments and sections."""
    d = _ws(spark, root).planogram_departments
    out = dims.scope_filter(d, regions=regions, banners=banners, departments=departments, sections=sections)
    return out.select("store_no", "region", "banner", "department", "section_master", "item_no", "facings")


def current_location(spark: SparkSession, root: str) -> DataFrame:
    """One current record per store."""
    return _ws(spark, root).stores


def current_product(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every product."""
    return _ws(spark, root).products.select(
        "item_no", "item_sk", "item_name", "lvl2_name", "lvl4_name", "lvl5_name", "category_id", "brand_eng_nm"
    )


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Till lines in the sales window with product and store attributes, year and month."""
    t = _ws(spark, root).t
    return dims.enrich_transactions(t.txn_item, t.product_dim, t.store_location)


def retail_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Regional week key per calendar date."""
    return dims.retail_calendar(_ws(spark, root).t.fiscal_calendar)


def attach_department(spark: SparkSession, root: str) -> DataFrame:
    """Clean planogram rows of in-scope sections with their department."""
    return _ws(spark, root).planogram_departments.select(
        "store_no", "item_no", "region", "banner", "section_master", "department"
    )


# -- data quality ----------------------------------------------------------
def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Card records repeating their (card, latest time) key."""
    return vq.latest_card_duplicates(_ws(spark, root).t.card_history)


def invalid_values(spark: SparkSession, root: str) -> DataFrame:
    """Valid share per column of the primary planogram feed."""
    return vq.invalid_values(_ws(spark, root).t.pog_primary)


def lookup_coverage(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Share of till lines whose product key finds no product."""
    t = _ws(spark, root).t
    return vq.lookup_coverage(t.txn_item, t.product_dim, "item_sk", threshold=threshold)


# Contract of the store table: key, required columns and value patterns.
STORE_CONTRACT = {
    "key": ["retail_outlet_location_sk"],
    "not_null": ["store_no", "store_physical_location_no"],
    "patterns": {
        "active_status_cd": r"^[AI]$",
        "region_desc": r"^(north|south|east|west)$",
        "national_banner_cd": r"^[A-Z]{2}$",
    },
}


def contract_report(spark: SparkSession, root: str) -> DataFrame:
    """Store table checked against its contract, one row per rule."""
    return vq.contract_report(_ws(spark, root).t.store_location, **STORE_CONTRACT)


def entity_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stores missing from at least one of the store tables."""
    t = _ws(spark, root).t
    return vq.entity_consistency(
        {"store_location": t.store_location, "store_profile": t.store_profile, "reviewed_clusters": t.reviewed_clusters},
        "store_physical_location_no",
    )


def replication_check(spark: SparkSession, root: str) -> DataFrame:
    """Section rules replicated across the regions of each banner."""
    s = _ws(spark, root).t.section_lookup.select(
        norm_banner("banner").alias("banner"), norm_region("region_desc").alias("region"),
        "section_name_src", "section_master", "department", "in_scope",
    )
    return vq.replication_check(s, "banner", "region", ["section_name_src", "section_master", "department", "in_scope"])


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct stores, items and customers overall, per region and per scope."""
    t = _ws(spark, root).t
    lines = t.txn_item.select(norm_region("region").alias("region"), "retail_outlet_location_sk", "item_sk", "customer_sk").join(
        t.store_location.select("retail_outlet_location_sk", "store_no", F.col("national_banner_desc").alias("banner")),
        "retail_outlet_location_sk", "left",
    )
    return vq.entity_counts(lines)


# -- planograms --------------------------------------------------------------
def clean_planograms(spark: SparkSession, root: str) -> DataFrame:
    """One clean planogram row per store and article."""
    return _ws(spark, root).clean_planogram


def section_from_name(spark: SparkSession, root: str) -> DataFrame:
    """Source section of each kept first-feed planogram name."""
    return pog.section_names(_ws(spark, root).t.pog_primary)


def clean_second_feed(spark: SparkSession, root: str) -> DataFrame:
    """Second feed with canonical article numbers, French section and parsed dates."""
    return pog.clean_second_feed(_ws(spark, root).t.pog_secondary)


def latest_planogram(spark: SparkSession, root: str) -> DataFrame:
    """Chosen planogram version rows of both feeds, one per store and article."""
    t = _ws(spark, root).t
    cols = ["store", "section_src", "section_name", "item_no", "release_date", "facings", "width", "length_section_inches"]
    return pog.latest_planogram(pog.primary_rows(t.pog_primary)).select(*cols).unionByName(
        pog.latest_planogram(pog.secondary_rows(t.pog_secondary)).select(*cols)
    )


def impute_facings(spark: SparkSession, root: str) -> DataFrame:
    """Second-feed rows with missing facings filled from the most similar complete store."""
    t = _ws(spark, root).t
    return pog.impute_facings(pog.latest_planogram(pog.secondary_rows(t.pog_secondary))).select(
        "store", "section_name", "item_no", "facings", "imputed", "donor_store"
    )


def consistent_widths(spark: SparkSession, root: str) -> DataFrame:
    """One width per article: its largest, rounded to two places."""
    return _ws(spark, root).widths


def modal_section(spark: SparkSession, root: str) -> DataFrame:
    """Each article's most frequent section within its scope."""
    return pog.modal_section(_ws(spark, root).planogram_rows)


def combine_planograms(spark: SparkSession, root: str) -> DataFrame:
    """Planograms of one store and section merged, lengths added."""
    return _ws(spark, root).planogram_names


def translate_sections(spark: SparkSession, root: str) -> DataFrame:
    """Second-feed French sections translated to canonical sections."""
    ws = _ws(spark, root)
    return pog.translate_sections(ws.secondary_latest, ws.t.section_lookup)


def override_sections(spark: SparkSession, root: str) -> DataFrame:
    """First-feed sections renamed per scope, excluded ones dropped."""
    ws = _ws(spark, root)
    return pog.override_sections(ws.primary_latest, ws.t.section_lookup)


def case_pack_and_product(spark: SparkSession, root: str) -> DataFrame:
    """Case pack, barcode and unit of measure for every clean planogram row."""
    ws = _ws(spark, root)
    return pog.case_pack_and_product(ws.clean_planogram, ws.t.pog_primary, ws.products)


# -- need states --------------------------------------------------------------
def sectioned_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Window lines of identified customers with their planogram section."""
    return _ws(spark, root).card_lines.select(
        *SECTION, "store_no", "transaction_rk", "customer_sk", "customer_card_sk", "item_no", "calendar_dt"
    )


def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct card customer, basket and article per scope and section."""
    return _ws(spark, root).resolved


def support_filters(spark: SparkSession, root: str) -> DataFrame:
    """Rows of frequent customers and articles bought by any of them."""
    return _ws(spark, root).supported.select(*SECTION, "customer_card_id", "transaction_rk", "item_no")


def substitute_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered substitute pairs per customer, scope and section."""
    return _ws(spark, root).pairs


def customer_substitute_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The full pair build from raw tables; the attrition table is written beside it."""
    ws = _ws(spark, root)
    _ = ws.attrition
    return ws.pairs


def item_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Articles lost before pairing, with the filter that removed them."""
    return _ws(spark, root).attrition


def training_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One unordered pair per customer, small or denied sections set aside."""
    ws = _ws(spark, root)
    _ = ws.excluded_sections
    return ws.training_pairs


def item_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Articles of each section numbered by falling pair frequency."""
    return _ws(spark, root).vocabulary


def training_samples(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per customer with log-uniform negative samples."""
    ws = _ws(spark, root)
    return ns.training_samples(ws.training_pairs, ws.vocabulary)


def item_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """128-wide article vectors per scope and section."""
    return _ws(spark, root).embeddings


def item_distances(spark: SparkSession, root: str) -> DataFrame:
    """Cosine distance for every ordered article pair of a section."""
    return _ws(spark, root).item_distances


def nearest_items(spark: SparkSession, root: str) -> DataFrame:
    """Most similar other articles of each article."""
    return ns.nearest_items(ns.item_distances(_ws(spark, root).embeddings, block=10_000, nearest=5), k=5)


def need_state_labels(spark: SparkSession, root: str) -> DataFrame:
    """Need state per article from the section's article vectors."""
    return _ws(spark, root).need_state_labels


def need_state_creation(spark: SparkSession, root: str) -> DataFrame:
    """Need states of all articles sold to known customers; those without one as '-1' with the reason."""
    ws = _ws(spark, root)
    return ns.finalize_need_states(ws.need_state_labels, ws.card_lines, ws.attrition, ws.excluded_sections, ws.products)


def need_state_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity and rank between need states of a section."""
    ws = _ws(spark, root)
    return ns.need_state_similarity(ws.embeddings, ws.need_state_labels)


# -- store clustering ----------------------------------------------------------
def weighed_sections(spark: SparkSession, root: str) -> DataFrame:
    """Sections sold mostly by weight."""
    return _ws(spark, root).weighed


def cap_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Demand per line, floored at zero and capped at the section's 95th percentile."""
    return _ws(spark, root).demand


def demand_mix(spark: SparkSession, root: str) -> DataFrame:
    """Need-state share of section demand and section share of store demand per store."""
    return _ws(spark, root).mix


def internal_store_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Sales-mix clusters (at most three) of each scope's stores."""
    ws = _ws(spark, root)
    return ws.once("internal_clusters", lambda: sc.internal_clusters(ws.mix, ws.store_keys))


def competitor_density(spark: SparkSession, root: str) -> DataFrame:
    """Competitors per store by grouping and cumulative drive band."""
    return _ws(spark, root).density


def store_features(spark: SparkSession, root: str) -> DataFrame:
    """Long-form trade-area features per store."""
    return _ws(spark, root).features


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Store features cleaned for clustering."""
    return _ws(spark, root).ratios


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Store features scaled to 0..1 within their scope."""
    return _ws(spark, root).scaled


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each feature with weekly sales per unit of sales area."""
    return _ws(spark, root).correlations


def external_store_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Trade-area clusters (at most three) of each scope's stores on selected features."""
    ws = _ws(spark, root)
    selected = sc.select_features(ws.scaled, ws.correlations)
    return sc.external_clusters(ws.scaled, selected, ws.t.store_profile)


def store_cluster_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merged store clusters from the reviewed labels of stores known to the store table."""
    ws = _ws(spark, root)
    merged, unknown = sc.store_cluster_merge(ws.t.reviewed_clusters, ws.t.store_location)
    ws.stage(unknown, "reviewed_stores_unknown")
    return ws.once("merged_clusters", lambda: merged)


def final_store_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Computed sales and trade-area clusters merged into one label per store, reviewed labels on top."""
    ws = _ws(spark, root)
    internal, external = internal_store_clustering(spark, root), external_store_clustering(spark, root)
    ws.stage(sc.half_clustered(internal, external), "half_clustered_stores")
    ws.stage(sc.store_cluster_merge(ws.t.reviewed_clusters, ws.t.store_location)[1], "reviewed_stores_unknown")
    return ws.once("final_store_clusters", lambda: sc.final_clusters(ws.stores, internal, external, ws.t.reviewed_clusters))


def basket_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Visits, units, sales and promotion measures per store."""
    ws = _ws(spark, root)
    return tx.basket_kpis(ws.lines.where(F.col("store_physical_location_no").isNotNull()))


# -- curves --------------------------------------------------------------------
def legal_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Whole fixture units and used space per store-section."""
    return _ws(spark, root).breaks


def infer_shelves(spark: SparkSession, root: str) -> DataFrame:
    """Shelf count and deviation from theoretical space per store-section."""
    return _ws(spark, root).shelves


def selling_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of a store-section's planogram articles that sold."""
    return _ws(spark, root).selling


def adherent_planograms(spark: SparkSession, root: str) -> DataFrame:
    """Store-sections near theoretical space whose articles mostly sell."""
    return _ws(spark, root).adherent


def planogram_deviation_screen(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and need-state cells with at least five adherent stores."""
    ws = _ws(spark, root)
    ws.stage(ws.adherent, "planogram_deviations")
    return ws.once("adherent_cells", lambda: el.adherent_cells(
        ws.clean_planogram, ws.adherent, ws.need_state_map, ws.reviewed, ws.store_keys))


def sales_and_margin(spark: SparkSession, root: str) -> DataFrame:
    """Sales, margin and units per physical store and article."""
    return _ws(spark, root).sales_margin


def elasticity_observations(spark: SparkSession, root: str) -> DataFrame:
    """One observation per physical store and article; the adherent subset is written beside it."""
    ws = _ws(spark, root)
    ws.once("observations_adherent", lambda: adherent_observations(ws))
    return ws.observations.drop("store_no")


def adherent_observations(ws: Workspace) -> DataFrame:
    return ws.observations.join(
        ws.adherent.where("adherent").select("store_no", "section_master"), ["store_no", "section_master"], "left_semi"
    )


def curve_points(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in curves evaluated at 0..12 facings."""
    return _ws(spark, root).points


def elasticity_curve_fit(spark: SparkSession, root: str) -> DataFrame:
    """Sales and margin curves per cell from adherent observations.

    Sales and margin fit as separate groups; sections whose fit failed and
    the diagnostics of the fitted curves are written beside the curves.
    """
    ws = _ws(spark, root)
    obs = ws.once("observations_adherent", lambda: adherent_observations(ws))
    posteriors = ws.once("curve_posteriors", lambda: el.posterior_table(obs))
    ws.stage(el.failed_fits(posteriors), "curve_fit_failures")
    curves = ws.once("curves", lambda: el.fit_curves(obs, posteriors))
    ws.stage(el.fit_diagnostics(obs, curves), "curve_diagnostics")
    return curves


def fit_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """R-squared and RMSE of the stand-in curves per cell and per section."""
    ws = _ws(spark, root)
    return el.fit_diagnostics(ws.observations, ws.betas)


def _cluster_similarity(ws: Workspace) -> DataFrame:
    mix = ws.mix.join(ws.store_keys, "store_no")
    scaled = sc.minmax_scale(ws.features, by=[]).join(
        ws.t.store_profile.select("banner_key", "store_physical_location_no"), "banner_key"
    )
    return el.cluster_similarity(mix, scaled, ws.reviewed.withColumnRenamed("merged_cluster", "merge_cluster"))


def cluster_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity rank of the other merged clusters of each cluster's scope."""
    return _cluster_similarity(_ws(spark, root))


def _stocked_cells(ws: Workspace) -> DataFrame:
    return (
        ws.clean_planogram.join(ws.store_clusters.select("store_no", "merged_cluster"), "store_no")
        .join(ws.need_state_map, "item_no", "left")
        .select(*CELL).distinct()
    )


def average_curves(spark: SparkSession, root: str) -> DataFrame:
    """Curves for stocked cells from their own, the need state's or the section's mean beta."""
    ws = _ws(spark, root)
    return el.average_curves(_stocked_cells(ws), ws.betas)


def curve_nearest_neighbor_fill(spark: SparkSession, root: str) -> DataFrame:
    """Cells without a good fit borrow a curve; cells left unresolved are reported.

    First the same need state and article in the most similar cluster, then
    the mean curve of the most similar need state of the section (cosine of
    mean article vectors >= 0), own cluster first. Unresolved cells are
    written beside the result.
    """
    ws = _ws(spark, root)
    fitted = elasticity_curve_fit(spark, root)
    cells = _stocked_cells(ws).withColumn("metric", F.explode(F.array(F.lit("sales"), F.lit("margin"))))
    keys = ["region", "banner", "section_master", "need_state", "item_no"]
    clusters = _cluster_similarity(ws)
    first = el.borrow_from_similar_clusters(cells, fitted, clusters, keys)
    stand_in_states = ws.clean_planogram.select(*SECTION, "item_no").distinct().join(ws.need_state_map, "item_no")
    ns_sim = ns.need_state_similarity(ws.embeddings, stand_in_states)
    out = ws.once("curves_filled", lambda: el.borrow_from_similar_need_states(first, fitted, ns_sim, clusters))
    ws.stage(out.where(~F.col("resolved")), "curves_unresolved")
    return out


def item_curve_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Stocked articles without a curve copy the curve of the most similar cluster that has one."""
    ws = _ws(spark, root)
    cells = _stocked_cells(ws).withColumn("metric", F.explode(F.array(F.lit("sales"), F.lit("margin"))))
    keys = ["region", "banner", "section_master", "item_no"]
    betas = ws.betas.groupBy(*keys, "merged_cluster", "metric").agg(F.avg("beta").alias("beta"))
    return el.borrow_from_similar_clusters(cells, betas, _cluster_similarity(ws), keys)


# -- allocation ------------------------------------------------------------------
def local_items(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose sales concentrate in one store of the scope."""
    ws = _ws(spark, root)
    return ws.once("local_items", lambda: al.local_items(ws.lines, ws.stores))


def local_space(spark: SparkSession, root: str) -> DataFrame:
    """Local and total linear space per store-section."""
    ws = _ws(spark, root)
    return al.local_space(ws.clean_planogram, local_items(spark, root))


def reserved_space(spark: SparkSession, root: str) -> DataFrame:
    """Space reserved for local articles per store-section."""
    ws = _ws(spark, root)
    return al.reserved_space(ws.shelves, local_space(spark, root))


def facing_caps(spark: SparkSession, root: str) -> DataFrame:
    """Largest facing count per scope and section."""
    return al.facing_caps(_ws(spark, root).clean_planogram)


def section_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Break bounds per store-section and the department's break budget."""
    return al.section_budgets(_ws(spark, root).breaks)


def frozen_items(spark: SparkSession, root: str) -> DataFrame:
    """Articles held at current facings."""
    return al.frozen_items(_ws(spark, root).planogram_departments)


def _candidates(ws: Workspace) -> DataFrame:
    return al.candidate_assortment(ws.clean_planogram, ws.store_clusters, ws.need_state_map,
                                   ws.betas.where(F.col("metric") == "sales"))


def candidate_assortment(spark: SparkSession, root: str) -> DataFrame:
    """Articles with a curve that each store's cluster stocks, in sections the store has."""
    return _candidates(_ws(spark, root)).select(
        "store_no", "merged_cluster", "section_master", "item_no", "current_facings", "new"
    )


def _options(ws: Workspace) -> DataFrame:
    return al.facing_options(_candidates(ws), al.facing_caps(ws.clean_planogram), ws.widths, ws.points)


def facing_options(spark: SparkSession, root: str) -> DataFrame:
    """Width and value of each allowed facing count per store and candidate."""
    return _options(_ws(spark, root))


def unit_share_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounds on each article's share of its need state's facings."""
    ws = _ws(spark, root)
    return al.unit_share_bounds(ws.clean_planogram, ws.sales_margin, ws.store_clusters, ws.need_state_map)


def _capacity(ws: Workspace) -> DataFrame:
    return ws.once("section_capacity", lambda: al.section_capacity(ws.shelves, ws.breaks, reserved_space(ws.spark, ws.root)))


def optimization_data_prep(spark: SparkSession, root: str) -> DataFrame:
    """Allocation inputs per store-section: capacity, break bounds, reserve, caps and candidate counts."""
    ws = _ws(spark, root)
    cand = al.candidate_counts(ws.clean_planogram, ws.store_clusters, ws.need_state_map, ws.betas.where(F.col("metric") == "sales"))
    budgets = al.section_budgets(ws.breaks).select("store_no", "section_master", "space_low", "space_high", "dept_budget")
    return _capacity(ws).join(budgets, ["store_no", "section_master"], "left").join(cand, ["store_no", "section_master"], "left")


def _share_bounds(ws: Workspace) -> DataFrame:
    """Unit-share bounds per store and candidate article, from its cluster cell."""
    cell = ["region", "banner", "merged_cluster", "section_master", "need_state", "item_no"]
    bounds = al.unit_share_bounds(ws.clean_planogram, ws.sales_margin, ws.store_clusters, ws.need_state_map)
    return ws.once("share_bounds", lambda: _planned_candidates(ws).join(bounds, cell).select("store_no", "item_no", "lower", "upper"))


def _planned_candidates(ws: Workspace) -> DataFrame:
    return ws.once("candidates", lambda: _candidates(ws))


def _offers(ws: Workspace, metric: str) -> DataFrame:
    """What each cluster offers its stores, valued on the curves of ``metric``."""
    betas = lambda m: ws.betas.where(F.col("metric") == m)
    return ws.once(f"offers_{metric}", lambda: al.cluster_offers(
        ws.clean_planogram, ws.store_clusters, ws.need_state_map, betas("sales"), betas(metric), al.facing_caps(ws.clean_planogram), ws.widths,
        al.frozen_items(ws.planogram_departments), unit_share_bounds(ws.spark, ws.root)))


def _allocation(ws: Workspace) -> DataFrame:
    return ws.once("allocation_sales", lambda: al.allocate_clusters(
        _offers(ws, "sales"), ws.clean_planogram, ws.store_clusters, _capacity(ws)))


def space_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Planned facings per store and article within each section's capacity."""
    return _allocation(_ws(spark, root))


def allocation_status(spark: SparkSession, root: str) -> DataFrame:
    """Status, objective and broken constraints per store and department."""
    ws = _ws(spark, root)
    return al.allocation_status(_allocation(ws), _capacity(ws), _share_bounds(ws))


def margin_space_rerun(spark: SparkSession, root: str, sections: tuple[str, ...] = (), clusters: tuple[str, ...] = ()) -> DataFrame:
    """Listed sections of listed clusters (all when empty) allocated again on margin curves.

    Their space is the sales plan's used width plus the reserve, held as one
    fixed block (no break moves); the reserve is set aside again inside it.
    """
    ws = _ws(spark, root)
    sales_plan = _allocation(ws)
    cap = (
        sales_plan.groupBy("store_no", "section_master").agg(F.sum("planned_width").alias("_w"))
        .join(_capacity(ws).select("store_no", "section_master", "department", "reserve"), ["store_no", "section_master"])
        .select("store_no", "section_master", "department", "reserve",
                (F.col("_w") + F.col("reserve")).alias("space_per_break"),
                F.lit(1).alias("breaks"), F.lit(1).alias("min_breaks"), F.lit(1).alias("max_breaks"))
    )
    offers = _offers(ws, "margin")
    if sections:
        offers = offers.where(F.col("section_master").isin(list(sections)))
    if clusters:
        offers = offers.where(F.col("merged_cluster").isin(list(clusters)))
    plan = al.allocate_clusters(offers, ws.clean_planogram, ws.store_clusters, cap)
    breaks = sales_plan.select("store_no", "section_master", "current_breaks", "planned_breaks").distinct()
    return plan.drop("current_breaks", "planned_breaks").join(breaks, ["store_no", "section_master"]).withColumn("metric", F.lit("margin"))


# -- results -------------------------------------------------------------------
def plan_group_id(spark: SparkSession, root: str) -> DataFrame:
    """Plan group id and department size per store-section."""
    return _ws(spark, root).plan_groups.select(
        "store_no", "section_master", "department", "merged_cluster", "size", "size_uom", "plan_group_id", "dept_size"
    )


def consensus_facings(spark: SparkSession, root: str) -> DataFrame:
    """Most common facing count per plan group and article."""
    return _ws(spark, root).consensus


def productivity_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Current against planned value, facings, items and space at four levels."""
    return res.productivity_kpis(_ws(spark, root).plan)


def supplier_space(spark: SparkSession, root: str) -> DataFrame:
    """Current, planned and requested share of section space per store and supplier, own brands apart."""
    ws = _ws(spark, root)
    shares = ws.once("supplier_space", lambda: res.supplier_space(ws.plan, ws.t.supplier_item, ws.t.space_request))
    ws.stage(res.unmet_requests(ws.t.space_request, shares), "requests_without_space")
    return shares.drop("region", "banner")


def plan_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every store-section in the feeds, the first step that keeps it from being planned, if any."""
    ws = _ws(spark, root)
    return res.plan_coverage(latest_planogram(spark, root), ws.stores, ws.t.section_lookup, ws.clean_planogram,
                             ws.planogram_departments, ws.store_clusters, ws.betas)


def facing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Unchanged articles, mean facing change and share changed per store-section."""
    return res.facing_changes(_ws(spark, root).plan)


def projected_lift(spark: SparkSession, root: str) -> DataFrame:
    """Projected sales and margin lift of well-kept store-sections."""
    ws = _ws(spark, root)
    kept = el.adherent_planograms(ws.shelves, ws.selling, cutoff=0.1, min_share=0.9).where("adherent")
    return res.projected_lift(ws.plan, kept)


def plan_results_summary(spark: SparkSession, root: str) -> DataFrame:
    """Item, section and cluster results of the sales allocation with productivity measures."""
    ws = _ws(spark, root)
    alloc = _allocation(ws).join(ws.widths, "item_no", "left")
    groups = ws.plan_groups.select("store_no", "section_master", "region", "banner", "merged_cluster", "department")
    p = alloc.join(groups, ["store_no", "section_master"], "inner")
    p = res.with_values(p, ws.betas, ws.need_state_map, metric="sales")
    return res.productivity_kpis(p)


def marginal_values(spark: SparkSession, root: str) -> DataFrame:
    """Value lost by one facing fewer and gained by one more per shelved article."""
    return _ws(spark, root).marginal.select(
        "store_no", "section_master", "need_state", "item_no", "facings", "loss", "gain", "group_units"
    )


def removal_order(spark: SparkSession, root: str) -> DataFrame:
    """Round-robin removal ranking per store-section."""
    return res.removal_order(_ws(spark, root).marginal)


def addition_order(spark: SparkSession, root: str) -> DataFrame:
    """Round-robin addition ranking per store-section."""
    return res.addition_order(_ws(spark, root).marginal)


def facing_step_order(spark: SparkSession, root: str) -> DataFrame:
    """Ranking of every single-facing step per store-section and direction."""
    return res.facing_step_order(_ws(spark, root).marginal)


def section_order(spark: SparkSession, root: str) -> DataFrame:
    """Sections ranked by the value of one break of space within store and department."""
    ws = _ws(spark, root)
    return res.section_order(res.facing_step_order(ws.marginal), ws.shelves, ws.breaks)


def item_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Need-state and article numbering within sections for publishing."""
    ws = _ws(spark, root)
    return res.item_sequence(ws.clean_planogram, ws.products)


def replicate_best_plan(spark: SparkSession, root: str) -> DataFrame:
    """The best variant's item plan copied to every size variant of a plan group family."""
    ws = _ws(spark, root)
    p = ws.plan.withColumn("_v", F.coalesce("sales_beta", F.lit(0.0)) * F.log1p(F.col("planned_facings").cast("double")))
    valued = p.groupBy("plan_group_id").agg(F.sum("_v").alias("value"))
    return res.replicate_best_plan(ws.consensus, ws.plan_groups, valued)


def nested_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per store, section and metric: need state -> article -> curve points."""
    ws = _ws(spark, root)
    return res.nested_curves(ws.points, ws.clean_planogram, ws.store_keys, ws.store_clusters)


def publish_system_files(spark: SparkSession, root: str) -> DataFrame:
    """Published item table: plan group, article, allocated facings, sequence and ranks, after best-plan replication.

    The store mapping and section tables are written beside it, and
    ``published_key_errors`` lists rows of the three whose key is missing or repeated.
    """
    ws = _ws(spark, root)
    groups, plan = ws.plan_groups, _allocation(ws)
    mapping = groups.join(ws.store_keys, "store_no").select(
        "store_physical_location_no", "store_no", "region", "banner", "section_master", "plan_group_id", "size", "size_uom"
    )
    mapping = ws.stage(mapping.withColumn("run_date", F.lit(dt.date.today().isoformat())), "published_store_mapping")
    sections = ws.stage(publish_sections(spark, root), "published_sections")

    facings = res.consensus_facings(plan.where("planned_facings > 0").withColumnRenamed("planned_facings", "facings"), groups)
    in_group = groups.select("store_no", "section_master", "plan_group_id")
    value = plan.join(in_group, ["store_no", "section_master"]).groupBy("plan_group_id").agg(F.sum("planned_value").alias("value"))
    items = (
        res.replicate_best_plan(facings, groups, value)
        .join(groups.select("plan_group_id", "region", "banner", "section_master").distinct(), "plan_group_id")
        .join(item_sequence(spark, root), ["region", "banner", "section_master", "item_no"], "left")
    )
    for order, rank in ((removal_order(spark, root), "remove_rank"), (addition_order(spark, root), "add_rank")):
        best = order.join(in_group, ["store_no", "section_master"]).groupBy("plan_group_id", "item_no").agg(F.min(rank).alias(rank))
        items = items.join(best, ["plan_group_id", "item_no"], "left")
    items = ws.stage(items, "published_items")
    errors = vq.key_errors(items, "items", ["plan_group_id", "item_no"])
    for table, name in ((mapping, "store_mapping"), (sections, "sections")):
        errors = errors.unionByName(vq.key_errors(table, name, ["store_no", "section_master"]))
    ws.stage(errors, "published_key_errors")
    return items


def supplier_rebalance(spark: SparkSession, root: str, own_brand_share: float = 0.25) -> DataFrame:
    """Raise the own brand to ``own_brand_share`` of each store-section's planned width where it falls short.

    Suppliers are product brands; the own brand is the brand with the most
    current products. Other brands carry no request.
    """
    ws = _ws(spark, root)
    brands = ws.products.select("item_no", F.col("brand_eng_nm").alias("supplier"))
    own = brands.where(F.col("supplier").isNotNull()).groupBy("supplier").agg(F.count(F.lit(1)).alias("_n")).select(
        F.max_by("supplier", F.struct("_n", "supplier")).alias("supplier")
    ).withColumn("request", F.lit(own_brand_share))
    plan = (
        ws.plan.join(brands, "item_no", "left")
        .join(ws.store_units, ["store_no", "item_no"], "left")
        .select("store_no", "section_master", "item_no", "supplier", F.col("planned_facings").alias("facings"),
                "width", "units", F.col("sales_beta").alias("beta"))
    )
    return res.supplier_rebalance(plan, own)


# -- section adjacency -----------------------------------------------------------
def basket_sections(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sections per basket and region, banner and department."""
    return _ws(spark, root).basket_sections


def section_association_distances(spark: SparkSession, root: str) -> DataFrame:
    """Lift and distance of section pairs that share baskets, per department."""
    return _ws(spark, root).section_distances


def complete_distances(spark: SparkSession, root: str) -> DataFrame:
    """All ordered section pairs per department, unseen pairs at the largest distance."""
    return _ws(spark, root).complete_distances


def aisle_adjacency_order(spark: SparkSession, root: str) -> DataFrame:
    """Shortest closed tour through each department's sections; the aisle order table is written."""
    ws = _ws(spark, root)
    return ws.stage(adj.aisle_order(ws.complete_distances), "aisle_order")


def section_category_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of related sections per department from association distances."""
    return adj.section_clusters(_ws(spark, root).complete_distances)


def item_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Current against planned facings per store and article of the sales allocation, missing sides as 0."""
    ws = _ws(spark, root)
    return res.item_comparison(ws.clean_planogram, _allocation(ws))


def apply_margin_plan(spark: SparkSession, root: str) -> DataFrame:
    """The sales allocation with the margin rerun's facings overlaid, valued on sales curves."""
    ws = _ws(spark, root)
    plan, rerun = _allocation(ws), ws.once("allocation_margin", lambda: margin_space_rerun(spark, root))
    return res.apply_margin_plan(plan, rerun, al.placed_options([plan, rerun], _offers(ws, "sales"), ws.clean_planogram, ws.store_clusters))


def fill_missing_sections(spark: SparkSession, root: str) -> DataFrame:
    """The planned facings of every in-scope store-section; sections without a plan keep current facings."""
    ws = _ws(spark, root)
    return res.fill_missing_sections(ws.planogram_departments, _allocation(ws))


def top_space_changes(spark: SparkSession, root: str) -> DataFrame:
    """Need states whose facings grow or shrink most per scope and cluster in the sales allocation."""
    ws = _ws(spark, root)
    plan = _allocation(ws).join(ws.store_clusters.select("store_no", "merged_cluster"), "store_no").join(
        ws.stores.select("store_no", F.col("region_desc").alias("region"), F.col("national_banner_desc").alias("banner")),
        "store_no")
    return res.top_space_changes(plan)


def penetration_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Optional bounds on each need state's share of section facings from its share of section sales."""
    return al.penetration_bounds(_ws(spark, root).observations)


def break_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Current against planned breaks per store-section of the sales allocation."""
    ws = _ws(spark, root)
    return res.break_comparison(_allocation(ws), _capacity(ws))


def publish_sections(spark: SparkSession, root: str) -> DataFrame:
    """Published section table: current and planned size, value, items and section ranks per store."""
    ws = _ws(spark, root)
    return res.publish_sections(_allocation(ws), _capacity(ws), ws.breaks, section_order(spark, root), ws.store_keys)


# -- result, audit and input tables of the stand-in plan ----------------------------------
def _stand_in_facings(ws: Workspace) -> DataFrame:
    return ws.once("stand_in_facings", lambda: replicate_best_plan(ws.spark, ws.root))
