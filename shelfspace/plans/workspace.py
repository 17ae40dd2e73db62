"""One folder of input tables and the shared intermediate tables derived from it.

Jobs reuse the same intermediates (the clean planogram, the sectioned till
lines, the stand-in curves, ...). ``Workspace`` builds each of them once and
writes it out as a Parquet table, which cuts the lineage at a stage end:
later jobs read the written table instead of re-running a plan, and a lost
executor costs only the stage it was running.
"""

from __future__ import annotations

import functools
import threading
import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspace.operators import adjacency as adj
from shelfspace.operators import dimensions as dims
from shelfspace.operators import elasticity as el
from shelfspace.operators import need_states as ns
from shelfspace.operators import planogram as pog
from shelfspace.operators import results as res
from shelfspace.operators import store_clustering as sc
from shelfspace.operators import transactions as tx
from shelfspace.session import checkpoint_root
from shelfspace.sources import Tables


def stage(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` out at a stage end and continue from the written table.

    The table goes to Parquet under ``folder`` (by default a run folder inside
    the shared ``spark.checkpoint.dir``), so later reads prune columns and
    push filters down. Without any shared folder the result is kept in
    executor memory and disk instead.
    """
    spark = df.sparkSession
    root = folder or checkpoint_root(spark)
    if root is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{root}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def staged(build):
    """A memoised intermediate that is written out once, under the method's name."""

    @functools.wraps(build)
    def getter(self):
        return self.once(build.__name__, lambda: build(self))

    return property(getter)


class Workspace:
    """Input tables of one folder plus memoised, written-out intermediates."""

    def __init__(self, spark: SparkSession, root: str, *, stage_folder: str | None = None):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        shared = stage_folder or checkpoint_root(spark)
        self.stage_folder = f"{shared}/shelfspace-{uuid.uuid4().hex[:12]}" if shared else None
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        return stage(df, name, self.stage_folder)

    def once(self, name: str, build) -> DataFrame:
        """Build, write out and remember a named intermediate the first time it is asked for.

        A re-entrant lock keeps jobs started from several threads from
        writing the same intermediate twice.
        """
        with self._lock:
            if name not in self._built:
                self._built[name] = self.stage(build(), name)
            return self._built[name]

    # -- dimensions -------------------------------------------------------
    @cached_property
    def stores(self) -> DataFrame:
        """Current store records (one per store number)."""
        return dims.current_location(self.t.store_location)

    @cached_property
    def products(self) -> DataFrame:
        """Current product records (one per article number)."""
        return dims.current_product(self.t.product_dim)

    # -- planograms -------------------------------------------------------
    @staged
    def primary_latest(self) -> DataFrame:
        return pog.primary_latest(self.t.pog_primary, self.t.store_location)

    @staged
    def secondary_latest(self) -> DataFrame:
        return pog.secondary_latest(self.t.pog_secondary, self.t.store_location)

    @staged
    def planogram_rows(self) -> DataFrame:
        """Mapped and merged rows of both feeds, before merging planograms."""
        return pog.mapped_rows(self.primary_latest, self.secondary_latest, self.t.section_lookup)

    @cached_property
    def widths(self) -> DataFrame:
        return pog.consistent_widths(self.t.pog_primary, self.t.pog_secondary)

    @staged
    def clean_planogram(self) -> DataFrame:
        return pog.assemble_clean_planogram(self.planogram_rows, self.widths)

    @staged
    def planogram_departments(self) -> DataFrame:
        """Clean planogram rows of in-scope sections with their department."""
        return dims.attach_department(self.clean_planogram, self.t.section_lookup)

    # -- till lines -------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Till lines in the sales window with store and article keys (any version)."""
        return tx.keyed_lines(self.t.txn_item, self.t.store_location, self.t.product_dim)

    @staged
    def sectioned_lines(self) -> DataFrame:
        """Window lines on the clean planogram, anonymous customer included."""
        return tx.sectioned_transactions(self.lines, self.clean_planogram, keep_anonymous=True).select(
            *ns.SECTION, "store_no", "transaction_rk", "item_no", "item_weight", "item_qty", "selling_retail_amt")

    @staged
    def basket_sections(self) -> DataFrame:
        return adj.basket_sections(self.sectioned_lines, self.planogram_departments)

    @staged
    def section_distances(self) -> DataFrame:
        return adj.section_association_distances(self.basket_sections)

    @staged
    def complete_distances(self) -> DataFrame:
        return adj.complete_distances(self.basket_sections, self.section_distances)

    @staged
    def card_lines(self) -> DataFrame:
        """Sectioned window lines of identified customers (anonymous customer dropped)."""
        return tx.sectioned_transactions(self.lines, self.clean_planogram, keep_anonymous=False).select(
            *ns.SECTION, "store_no", "transaction_rk", "customer_sk", "customer_card_sk", "item_no", "calendar_dt")

    # -- stand-in labels and clusters --------------------------------------
    @cached_property
    def need_state_map(self) -> DataFrame:
        """Stand-in need state per article: the sub-category of its current product record."""
        return self.products.select("item_no", F.col("lvl5_name").alias("need_state"))

    @cached_property
    def reviewed(self) -> DataFrame:
        return sc.reviewed_labels(self.t.reviewed_clusters).withColumnRenamed("merge_cluster", "merged_cluster")

    @staged
    def store_clusters(self) -> DataFrame:
        """Store number -> physical store, scope and reviewed clusters (stores without one dropped)."""
        s = self.stores.select("store_no", F.trim("store_physical_location_no").alias("store_physical_location_no"))
        return s.join(
            self.reviewed.select("store_physical_location_no", "merged_cluster", "internal_cluster", "external_cluster"),
            "store_physical_location_no", "inner",
        )

    @cached_property
    def store_keys(self) -> DataFrame:
        return self.stores.select("store_no", F.trim("store_physical_location_no").alias("store_physical_location_no"))

    # -- planogram derived ------------------------------------------------
    @staged
    def planogram_names(self) -> DataFrame:
        return pog.combine_planograms(self.planogram_rows)

    @staged
    def breaks(self) -> DataFrame:
        return el.legal_breaks(self.planogram_departments)

    @staged
    def shelves(self) -> DataFrame:
        return el.infer_shelves(self.breaks, self.planogram_names)

    @staged
    def selling(self) -> DataFrame:
        return tx.selling_share(self.clean_planogram, self.lines)

    # -- need-state pipeline ------------------------------------------------
    @staged
    def customer_baskets(self) -> DataFrame:
        """Resolved customers' baskets and articles with the customer's number of visits."""
        return ns.count_visits(ns.resolve_customers(self.card_lines, self.t.card_history))

    @cached_property
    def resolved(self) -> DataFrame:
        return self.customer_baskets.drop("visits")

    @cached_property
    def _support(self) -> tuple[DataFrame, DataFrame]:
        return ns.support_filters(self.customer_baskets)

    @cached_property
    def supported(self) -> DataFrame:
        return self._support[1]

    @staged
    def customer_articles(self) -> DataFrame:
        """Articles of each customer and section; a single one forms no pair and is left out."""
        return ns.customer_articles(self.supported).where(F.size("articles") > 1)

    @cached_property
    def pairs(self) -> DataFrame:
        """Formed from each customer's articles wherever they are read, never written out."""
        return ns.substitute_pairs(self.customer_articles)

    @staged
    def attrition(self) -> DataFrame:
        stages = [("card", self.resolved), ("visits", self._support[0]), ("volume", self.supported)]
        return ns.item_attrition(stages, self.pairs, self.card_lines)

    @cached_property
    def _training(self) -> tuple[DataFrame, DataFrame]:
        return ns.training_pairs(self.pairs, both_orders=True)

    @staged
    def training_pairs(self) -> DataFrame:
        return self._training[0]

    @staged
    def excluded_sections(self) -> DataFrame:
        return self._training[1]

    @staged
    def vocabulary(self) -> DataFrame:
        return ns.item_vocabulary(self.training_pairs)

    @staged
    def embeddings(self) -> DataFrame:
        return ns.item_embeddings(self.training_pairs)

    @staged
    def item_distances(self) -> DataFrame:
        return ns.item_distances(self.embeddings)

    @staged
    def need_state_labels(self) -> DataFrame:
        return ns.need_state_labels(self.embeddings)

    # -- store clustering ---------------------------------------------------
    @staged
    def weighed(self) -> DataFrame:
        return sc.weighed_sections(self.sectioned_lines)

    @staged
    def demand(self) -> DataFrame:
        return sc.cap_outliers(self.sectioned_lines, self.weighed)

    @staged
    def mix(self) -> DataFrame:
        return sc.demand_mix(self.demand, self.need_state_map)

    @staged
    def density(self) -> DataFrame:
        return sc.competitor_density(self.t.competitor_sites)

    @staged
    def features(self) -> DataFrame:
        return sc.store_features(self.t.store_profile, self.density)

    @staged
    def ratios(self) -> DataFrame:
        return sc.ratio_features(self.features)

    @staged
    def scaled(self) -> DataFrame:
        return sc.minmax_scale(self.ratios)

    @staged
    def correlations(self) -> DataFrame:
        return sc.feature_correlation(self.scaled, self.t.store_profile)

    # -- curves -------------------------------------------------------------
    @staged
    def sales_margin(self) -> DataFrame:
        return tx.sales_and_margin(self.lines, self.t.fiscal_calendar, self.t.unit_margin)

    @staged
    def observations(self) -> DataFrame:
        return el.observations(self.sales_margin, self.clean_planogram, self.store_keys, self.reviewed, self.need_state_map)

    @cached_property
    def adherent(self) -> DataFrame:
        return el.adherent_planograms(self.shelves, self.selling)

    @staged
    def betas(self) -> DataFrame:
        """Stand-in curves: least-squares slope per cell and metric over all observations."""
        return el.least_squares_betas(self.observations)

    @cached_property
    def points(self) -> DataFrame:
        return el.curve_points(self.betas)

    # -- plans --------------------------------------------------------------
    @cached_property
    def planogram_scope(self) -> DataFrame:
        return self.clean_planogram.select("store_no", "region", "banner").distinct()

    @staged
    def plan_groups(self) -> DataFrame:
        return res.plan_group_id(self.breaks, self.planogram_scope, self.store_clusters)

    @staged
    def consensus(self) -> DataFrame:
        return res.consensus_facings(self.clean_planogram, self.plan_groups)

    @staged
    def plan(self) -> DataFrame:
        """Stand-in plan valued on sales and margin curves, with need state and department."""
        p = res.stand_in_plan(self.clean_planogram, self.plan_groups, self.consensus)
        p = p.join(self.need_state_map, "item_no", "left")
        return res.with_values(res.with_values(p, self.betas, self.need_state_map, metric="sales"),
                               self.betas, self.need_state_map, metric="margin")

    @staged
    def store_units(self) -> DataFrame:
        """Units per store number and article from the sales sums."""
        return self.sales_margin.join(self.store_keys, "store_physical_location_no").select("store_no", "item_no", "units")

    @staged
    def marginal(self) -> DataFrame:
        gu = (
            self.store_units.join(self.plan_groups.select("store_no", "plan_group_id"), "store_no")
            .groupBy("plan_group_id", "item_no").agg(F.sum("units").alias("group_units"))
        )
        # Sections without a department belong to no plan group, but their articles have values all the same.
        shelved = (
            self.clean_planogram.withColumnRenamed("facings", "current_facings").withColumn("planned_facings", F.col("current_facings"))
            .join(self.store_clusters.select("store_no", "merged_cluster"), "store_no")
            .join(self.plan_groups.select("store_no", "section_master", "plan_group_id"), ["store_no", "section_master"], "left")
        )
        return res.marginal_values(res.with_values(shelved, self.betas, self.need_state_map), gu)
