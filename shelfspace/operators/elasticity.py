"""Space-response curves: planogram screening, observations and curve fits.

A curve is ``beta * ln(facings + 1)``. Fits run on sufficient statistics
(n, Sx, Sy, Sxx, Sxy, Syy per cell) computed by one ``groupBy``. The
hierarchical fit then integrates each section's posterior from those
statistics alone (one small task per section and metric); no observations
leave the JVM.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspace.functions import ln1p, safe_div
from shelfspace.operators.dimensions import WINDOW_END, WINDOW_START

SCOPE = ["region", "banner"]
SECTION = ["region", "banner", "section_master"]
CELL = ["region", "banner", "section_master", "merged_cluster", "need_state", "item_no"]
METRICS = ["sales", "margin"]
MAX_FACINGS = 12

# R^2 within this of zero counts as zero (not negative) when dropping poor fits.
R2_NOISE = 1e-9

# Fixture widths in inches: doors for frozen departments, bays elsewhere.
FROZEN_DEPARTMENT = "Frozen"
DOOR_WIDTH_IN = 30
BAY_WIDTH_IN = 48


def legal_breaks(planogram: DataFrame, *, frozen_department: str = FROZEN_DEPARTMENT,
                 door_in: int = DOOR_WIDTH_IN, bay_in: int = BAY_WIDTH_IN) -> DataFrame:
    """Whole fixture units per store-section and used shelf space per unit.

    breaks = max(1, section length / fixture width rounded half to even).
    """
    fixture = F.when(F.col("department") == frozen_department, F.lit(door_in)).otherwise(F.lit(bay_in))
    g = planogram.groupBy("store_no", "section_master", "department").agg(
        F.max("section_length_in").alias("section_length_in"),
        F.sum(F.col("facings") * F.col("width")).alias("used_space"),
    ).withColumn("fixture_in", fixture)
    breaks = F.greatest(F.lit(1), F.bround(F.col("section_length_in") / F.col("fixture_in"), 0).cast("int"))
    return g.withColumn("breaks", breaks).select(
        "store_no", "section_master", "department", "fixture_in", "section_length_in", "breaks", "used_space",
        (F.col("used_space") / F.col("breaks")).alias("space_per_break"),
    )


def infer_shelves(breaks: DataFrame, planogram_names: DataFrame, *, min_shelves: int = 3, max_shelves: int = 8) -> DataFrame:
    """Shelf count per store-section and the deviation of used from theoretical space.

    The raw count minimises |space per break / (fixture x n) - 1| over n,
    ties to the smaller n; it is then averaged over store-sections with the
    same section and planogram names and rounded half to even.
    """
    cand = F.transform(
        F.sequence(F.lit(min_shelves), F.lit(max_shelves)),
        lambda n: F.struct(F.abs(F.col("space_per_break") / (F.col("fixture_in") * n) - 1.0).alias("err"), n.alias("n")),
    )
    b = breaks.withColumn("n_raw", F.array_min(cand)["n"]).join(
        planogram_names.select(F.col("store").alias("store_no"), "section_master", "planogram_names"),
        ["store_no", "section_master"], "left",
    )
    w = Window.partitionBy("section_master", F.array_join(F.coalesce("planogram_names", F.array()), "\u0001"))
    shelves = F.bround(F.avg("n_raw").over(w), 0).cast("int")
    out = b.withColumn("shelves", shelves)
    theo = F.col("shelves") * F.col("fixture_in") * F.col("breaks")
    return out.select(
        "store_no", "section_master", "shelves", theo.cast("double").alias("theoretical_space"),
        safe_div(F.col("used_space") - theo, theo).alias("deviation"),
        (F.col("shelves") * F.col("fixture_in")).cast("double").alias("space_per_break_new"),
    )


def adherent_planograms(shelves: DataFrame, selling: DataFrame, *, cutoff: float = 0.2, min_share: float = 0.8) -> DataFrame:
    """Store-sections whose used space is near theoretical space and whose articles mostly sell."""
    return shelves.select("store_no", "section_master", "deviation").join(
        selling.select("store_no", "section_master", "selling_share"), ["store_no", "section_master"], "inner"
    ).withColumn(
        "adherent",
        F.coalesce((F.abs("deviation") <= cutoff) & (F.col("selling_share") >= min_share), F.lit(False)),
    )


def adherent_cells(planogram: DataFrame, adherent: DataFrame, need_states: DataFrame, clusters: DataFrame,
                   stores: DataFrame, *, min_stores: int = 5) -> DataFrame:
    """Cluster x need-state cells of a section with at least ``min_stores`` adherent stores."""
    p = (
        planogram.select("store_no", *SECTION, "item_no")
        .join(adherent.where("adherent").select("store_no", "section_master"), ["store_no", "section_master"], "left_semi")
        .join(need_states.select("item_no", "need_state"), "item_no", "inner")
        .join(stores.select("store_no", "store_physical_location_no"), "store_no", "inner")
        .join(clusters.select("store_physical_location_no", "merged_cluster"), "store_physical_location_no", "inner")
    )
    return (
        p.groupBy(*SECTION, "merged_cluster", "need_state").agg(F.count_distinct("store_no").alias("adherent_stores"))
        .where(F.col("adherent_stores") >= min_stores)
    )


def observations(sales: DataFrame, planogram: DataFrame, stores: DataFrame, clusters: DataFrame,
                 need_states: DataFrame, *, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One observation per physical store and article: facings and weekly sales, margin and units."""
    weeks = ((end - start).days + 1) / 7.0
    p = planogram.join(stores.select("store_no", "store_physical_location_no"), "store_no", "inner")
    j = (
        sales.join(p.select("store_no", "store_physical_location_no", *SECTION, "item_no", "facings"),
                   ["store_physical_location_no", "item_no"], "inner")
        .join(clusters.select("store_physical_location_no", "merged_cluster"), "store_physical_location_no", "inner")
        .join(need_states.select("item_no", "need_state"), "item_no", "left")
        .where((F.col("sales") > 0) & F.col("facings").isNotNull())
    )
    return j.select(
        *SECTION, "store_no", "store_physical_location_no", "item_no", "merged_cluster", "need_state", "facings",
        (F.col("sales").cast("double") / weeks).alias("weekly_sales"),
        (F.col("margin") / weeks).alias("weekly_margin"),
        (F.col("units") / weeks).alias("weekly_units"),
    )


def metric_rows(obs: DataFrame) -> DataFrame:
    """Observations in long form: one row per metric with x = ln(facings + 1) and y."""
    m = F.explode(F.array(
        F.struct(F.lit("sales").alias("metric"), F.col("weekly_sales").alias("y")),
        F.struct(F.lit("margin").alias("metric"), F.col("weekly_margin").alias("y")),
    ))
    return obs.select(*CELL, "store_no", ln1p(F.col("facings")).alias("x"), m.alias("m")).select(
        *CELL, "store_no", "x", "m.metric", "m.y"
    ).where(F.col("y").isNotNull())


def cell_statistics(rows: DataFrame) -> DataFrame:
    """Sufficient statistics per cell and metric."""
    return rows.groupBy(*CELL, "metric").agg(
        F.count(F.lit(1)).alias("n_obs"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )


def least_squares_betas(obs: DataFrame) -> DataFrame:
    """Stand-in curve per cell and metric: beta = sum(x*y) / sum(x*x), no intercept."""
    s = cell_statistics(metric_rows(obs))
    return s.select(*CELL, "metric", safe_div(F.col("sxy"), F.col("sxx")).alias("beta"))


def _fit_quality(beta: Column) -> tuple[Column, Column]:
    sse = F.col("syy") - 2 * beta * F.col("sxy") + beta * beta * F.col("sxx")
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n_obs")
    r2 = F.when(F.abs(sst) > 1e-12, 1.0 - sse / sst)
    rmse = F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n_obs"))
    return r2, rmse


def posterior_betas(n: np.ndarray, sxx: np.ndarray, sxy: np.ndarray, syy: np.ndarray, *,
                    grid: tuple[int, int, int] = (48, 60, 121)) -> np.ndarray:
    """Posterior mean of each cell's slope under the hierarchical curve model.

    Model: y ~ Normal(beta_j x, sigma), beta_j ~ Normal(mu, tau), mu ~ Cauchy(0, 1),
    flat priors on sigma > 0 and tau > 0. Given (sigma, tau, mu) each beta_j is
    conjugate, so its conditional mean and the marginal likelihood are closed
    form in the cell's sufficient statistics; the posterior mean integrates
    them over a (sigma, tau, mu) grid (log-spaced for the scales, with their
    Jacobians). Only the section's cell statistics enter, never observations.
    """
    n_s, n_t, n_m = grid
    b = sxy / sxx
    big_n, cells = n.sum(), len(n)
    resid = np.maximum(syy - b * sxy, 0.0).sum()
    if resid <= 1e-12 * max(syy.sum(), 1e-300):
        return b  # curves fit exactly: the posterior concentrates on each cell's own slope
    s0 =np.sqrt(resid / (big_n - cells)) if big_n > cells and resid > 0 else np.sqrt(max(syy.sum() / big_n, 1e-12))
    # One cell says nothing about the spread between cells; the grid of tau then follows the slope's own size.
    spread = max(float(np.std(b)), (1.0 if cells == 1 else 1e-3) * float(np.max(np.abs(b))), 1e-6)
    sig = s0 * np.exp(np.linspace(np.log(0.1), np.log(10.0), n_s))
    tau = spread * np.exp(np.linspace(np.log(1e-3), np.log(50.0), n_t))
    lo, hi = min(float(b.min()), 0.0) - 3 * spread, max(float(b.max()), 0.0) + 3 * spread
    mu = np.linspace(lo, hi, n_m)
    t2 = tau ** 2
    c = 1.0 / t2                                             # (T,)
    log_prior = -np.log1p(mu ** 2)[None, :] + np.log(tau)[:, None]
    best, weight, acc = -np.inf, 0.0, np.zeros(cells)
    for s in sig:
        s2 = s * s
        a = sxy / s2                                         # (J,)
        inv = 1.0 / (sxx / s2 + c[:, None])                  # (T, J) conditional variances
        # Sums over cells of (a + mu c)^2 / prec expand into three per-tau sums.
        sa2, sa, s1 = (a * a * inv).sum(1), (a * inv).sum(1), inv.sum(1)
        const = (-0.5 * n * np.log(2 * np.pi * s2) - syy / (2 * s2)).sum() + 0.5 * np.log(inv * c[:, None]).sum(1)
        m = mu[None, :]
        ct = c[:, None]
        ll = (const[:, None] - cells * m * m * ct / 2
              + (sa2[:, None] + 2 * m * ct * sa[:, None] + m * m * ct * ct * s1[:, None]) / 2)
        lp = ll + log_prior + np.log(s)
        top = lp.max()
        if top > best:
            scale = np.exp(best - top) if np.isfinite(best) else 0.0
            weight, acc, best = weight * scale, acc * scale, top
        w = np.exp(lp - best)                                # (T, M)
        w_t, wmu_t = w.sum(1), (w * mu[None, :]).sum(1)
        weight += w_t.sum()
        acc += (inv * (a[None, :] * w_t[:, None] + (c * wmu_t)[:, None])).sum(0)
    return acc / weight


BETA_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("region", "banner", "section_master", "metric",
                                                  "merged_cluster", "need_state", "item_no")],
    T.StructField("beta", T.DoubleType()), T.StructField("error", T.StringType()),
])

FIT_KEYS = [*SECTION, "metric", "merged_cluster", "need_state", "item_no"]


def posterior_table(obs: DataFrame) -> DataFrame:
    """Posterior-mean slope per cell, one task per section and metric; a failed section carries an error.

    Spark reduces observations to sufficient statistics per cell; each
    section and metric (a few hundred cells at most) is then one task that
    integrates the posterior (``posterior_betas``).
    """
    s = cell_statistics(metric_rows(obs)).where(F.col("sxx") > 0)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["merged_cluster", "need_state", "item_no"], na_position="first")
        out = pdf[FIT_KEYS].copy()
        try:
            beta = posterior_betas(pdf["n_obs"].to_numpy(float), pdf["sxx"].to_numpy(float),
                                   pdf["sxy"].to_numpy(float), pdf["syy"].to_numpy(float))
            if not np.all(np.isfinite(beta)):
                raise FloatingPointError("posterior mean is not finite")
            out["beta"], out["error"] = beta, None
        except Exception as exc:  # a failing section is reported, the others still fit
            out["beta"], out["error"] = np.nan, repr(exc)
        return out

    return s.select(*FIT_KEYS, "n_obs", "sxx", "sxy", "syy").groupBy(*SECTION, "metric").applyInPandas(run, BETA_SCHEMA)


def failed_fits(posteriors: DataFrame) -> DataFrame:
    """Sections and metrics whose fit failed, with the error."""
    return posteriors.where(F.col("error").isNotNull()).select(*SECTION, "metric", "error").distinct()


def fit_curves(obs: DataFrame, posteriors: DataFrame | None = None) -> DataFrame:
    """Curve per cell: posterior mean of the slope under the hierarchical model, with R^2 and RMSE.

    Cells of failed sections and cells with R^2 < 0 are dropped.
    """
    s = cell_statistics(metric_rows(obs)).where(F.col("sxx") > 0)
    betas = (posterior_table(obs) if posteriors is None else posteriors).where(F.col("error").isNull())
    j = s.join(betas, [c for c in FIT_KEYS if c != "need_state"], "inner").where(
        s.need_state.eqNullSafe(betas.need_state)
    ).select(s["*"], betas.beta)
    r2, rmse = _fit_quality(F.col("beta"))
    return (
        j.select(*SECTION, "metric", "merged_cluster", "need_state", "item_no", "beta", r2.alias("r2"),
                 rmse.alias("rmse"), "n_obs")
        .where(F.col("r2").isNull() | (F.col("r2") >= -R2_NOISE))
    )


def curve_points(betas: DataFrame, *, max_facings: int = MAX_FACINGS) -> DataFrame:
    """Each curve at 0..max facings, with the non-negative value the allocator uses."""
    return betas.select(*CELL, "metric", "beta", F.explode(F.sequence(F.lit(0), F.lit(max_facings))).alias("facings")).select(
        *CELL, "metric", "facings",
        (F.col("beta") * ln1p(F.col("facings"))).alias("value"),
    ).withColumn("value_alloc", F.greatest(F.col("value"), F.lit(0.0)))


def fit_diagnostics(obs: DataFrame, betas: DataFrame) -> DataFrame:
    """Centred R^2 and RMSE per cell ('posterior') and per section ('prior'); posterior R^2 >= 0 kept."""
    rows = metric_rows(obs).join(betas.select(*CELL, "metric", "beta"), [*CELL, "metric"], "inner")
    rows = rows.withColumn("_e", F.col("y") - F.col("beta") * F.col("x"))

    def summarize(keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_obs"), F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
            F.sum("y").alias("_sy"), F.sum(F.col("y") * F.col("y")).alias("_syy"),
        ).withColumn("_sst", F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("n_obs")).select(
            *keys, "n_obs",
            F.when(F.abs(F.col("_sst")) > 1e-12, 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"),
            F.sqrt(F.col("_sse") / F.col("n_obs")).alias("rmse"),
        )

    post = summarize([*CELL, "metric"]).where(F.col("r2").isNull() | (F.col("r2") >= -R2_NOISE)).withColumn("level", F.lit("posterior"))
    prior = summarize([*SECTION, "metric"]).select(
        *SECTION, F.lit(None).cast("string").alias("merged_cluster"), F.lit(None).cast("string").alias("need_state"),
        F.lit(None).cast("string").alias("item_no"), "metric", "n_obs", "r2", "rmse", F.lit("prior").alias("level"),
    )
    cols = ["level", *CELL, "metric", "n_obs", "r2", "rmse"]
    return post.select(*cols).unionByName(prior.select(*cols))


def _cosine_long(a: DataFrame, b: DataFrame, keys: list[str], left: str, right: str) -> DataFrame:
    """Cosine between vectors stored long as (keys, id, feature, v), for id pairs sharing keys."""
    dots = (
        a.select(*keys, F.col("id").alias(left), "feature", F.col("v").alias("va"))
        .join(b.select(*keys, F.col("id").alias(right), "feature", F.col("v").alias("vb")), [*keys, "feature"])
        .groupBy(*keys, left, right).agg(F.sum(F.col("va") * F.col("vb")).alias("_dot"))
    )
    na = a.groupBy(*keys, "id").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("_na"))
    return (
        dots.join(na.withColumnRenamed("id", left), [*keys, left])
        .join(na.withColumnRenamed("id", right).withColumnRenamed("_na", "_nb"), [*keys, right])
        .select(*keys, left, right, safe_div(F.col("_dot"), F.col("_na") * F.col("_nb")).alias("cos"))
    )


def cluster_similarity(mix: DataFrame, scaled: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Similarity of merged clusters in a scope: mean of internal and external centroid cosines.

    ``mix``: (store_physical_location_no, section_master, need_state, ns_share);
    ``scaled``: (store_physical_location_no, feature, scaled) over all stores;
    ``reviewed``: (region, banner, store_physical_location_no, internal_cluster,
    external_cluster, merge_cluster). Centroids divide by the cluster's store count.
    """
    r = reviewed.select(*SCOPE, "store_physical_location_no", "internal_cluster", "external_cluster", "merge_cluster")

    def centroids(values: DataFrame, cluster_col: str) -> DataFrame:
        n = r.groupBy(*SCOPE, cluster_col).agg(F.count(F.lit(1)).alias("_n"))
        s = values.join(r, "store_physical_location_no").groupBy(*SCOPE, cluster_col, "feature").agg(F.sum("v").alias("_s"))
        return s.join(n, [*SCOPE, cluster_col]).select(*SCOPE, F.col(cluster_col).alias("id"), "feature",
                                                         (F.col("_s") / F.col("_n")).alias("v"))

    internal = centroids(
        mix.select("store_physical_location_no", F.concat_ws("\u0001", "section_master", F.coalesce("need_state", F.lit(""))).alias("feature"),
                   F.coalesce("ns_share", F.lit(0.0)).alias("v")),
        "internal_cluster",
    )
    external = centroids(
        scaled.select("store_physical_location_no", "feature", F.coalesce("scaled", F.lit(0.0)).alias("v")),
        "external_cluster",
    )
    ci = _cosine_long(internal, internal, SCOPE, "ia", "ib")
    ce = _cosine_long(external, external, SCOPE, "ea", "eb")
    merged = r.select(*SCOPE, "merge_cluster", "internal_cluster", "external_cluster").distinct()
    m1 = merged.select(*SCOPE, F.col("merge_cluster").alias("cluster"), F.col("internal_cluster").alias("ia"), F.col("external_cluster").alias("ea"))
    m2 = merged.select(*SCOPE, F.col("merge_cluster").alias("other_cluster"), F.col("internal_cluster").alias("ib"), F.col("external_cluster").alias("eb"))
    pairs = m1.join(m2, SCOPE).where(F.col("cluster") != F.col("other_cluster"))
    sim = (
        pairs.join(ci.withColumnRenamed("cos", "_ci"), [*SCOPE, "ia", "ib"], "left")
        .join(ce.withColumnRenamed("cos", "_ce"), [*SCOPE, "ea", "eb"], "left")
        .withColumn("similarity", (F.coalesce("_ci", F.lit(0.0)) + F.coalesce("_ce", F.lit(0.0))) / 2.0)
    )
    # Similarities equal up to rounding noise share a rank.
    w = Window.partitionBy(*SCOPE, "cluster").orderBy(F.round("similarity", 9).desc())
    return sim.select(*SCOPE, "cluster", "other_cluster", "similarity").withColumn("rank", F.dense_rank().over(w).cast("int"))


def average_curves(cells: DataFrame, betas: DataFrame) -> DataFrame:
    """Beta per stocked cell: its own, else the need state's mean, else the section's mean."""
    c = cells.select(*CELL).distinct().withColumn("metric", F.explode(F.array(*[F.lit(m) for m in METRICS])))
    own = betas.select(*CELL, "metric", F.col("beta").alias("_own"))
    ns = betas.groupBy(*SECTION, "need_state", "metric").agg(F.avg("beta").alias("_ns"))
    sec = betas.groupBy(*SECTION, "metric").agg(F.avg("beta").alias("_sec"))
    j = c.join(own, [*CELL, "metric"], "left").join(ns, [*SECTION, "need_state", "metric"], "left").join(sec, [*SECTION, "metric"], "left")
    source = (
        F.when(F.col("_own").isNotNull(), "own").when(F.col("_ns").isNotNull(), "need_state")
        .when(F.col("_sec").isNotNull(), "section")
    )
    return j.select(*CELL, "metric", F.coalesce("_own", "_ns", "_sec").alias("beta"), source.alias("source"))


def borrow_from_similar_clusters(cells: DataFrame, betas: DataFrame, similarity: DataFrame, keys: list[str]) -> DataFrame:
    """Cells without a beta take it from the most similar cluster (by rank) that has one for the same ``keys``.

    Returns every cell with its beta, whether it was imputed, the donor
    cluster, and ``resolved`` = a beta was found.
    """
    own = betas.select(*keys, "merged_cluster", "metric", F.col("beta").alias("_own"))
    c = cells.select(*keys, "merged_cluster", "metric").distinct().join(own, [*keys, "merged_cluster", "metric"], "left")
    missing = c.where(F.col("_own").isNull())
    donors = betas.select(*keys, F.col("merged_cluster").alias("other_cluster"), "metric", F.col("beta").alias("_db"))
    sim = similarity.select(*SCOPE, F.col("cluster").alias("merged_cluster"), "other_cluster", "rank", "similarity")
    cand = missing.join(sim, [*SCOPE, "merged_cluster"]).join(donors, [*keys, "other_cluster", "metric"])
    w = Window.partitionBy(*keys, "merged_cluster", "metric").orderBy("rank", F.col("similarity").desc(), "other_cluster")
    best = cand.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        *keys, "merged_cluster", "metric", F.col("other_cluster").alias("donor_cluster"), "_db"
    )
    out = c.join(best, [*keys, "merged_cluster", "metric"], "left")
    return out.select(
        *keys, "merged_cluster", "metric", F.coalesce("_own", "_db").alias("beta"),
        (F.col("_own").isNull() & F.col("_db").isNotNull()).alias("imputed"),
        F.when(F.col("_own").isNull(), F.col("donor_cluster")).alias("donor_cluster"),
        F.coalesce("_own", "_db").isNotNull().alias("resolved"),
    )


def borrow_from_similar_need_states(filled: DataFrame, betas: DataFrame, ns_similarity: DataFrame,
                                    cluster_similarity: DataFrame) -> DataFrame:
    """Second fallback for cells still without a beta: the most similar need state of the section.

    ``filled`` is the output of ``borrow_from_similar_clusters`` keyed by
    article; ``ns_similarity`` (scope, section, need_state_a, need_state_b,
    similarity, rank) ranks need states of a section. Candidates are other need
    states with similarity >= 0 whose mean beta exists in some cluster; the
    best has the lowest need-state rank, then the lowest cluster rank (the
    cell's own cluster first). Adds ``donor_need_state`` and ``tier``.
    """
    keys = [*SECTION, "need_state", "item_no", "merged_cluster", "metric"]
    open_cells = filled.where(~F.col("resolved"))
    ns_beta = betas.groupBy(*SECTION, "need_state", "merged_cluster", "metric").agg(F.avg("beta").alias("_nb"))
    sim_ns = ns_similarity.where(F.col("similarity") >= 0).select(
        *SECTION, F.col("need_state_a").alias("need_state"), F.col("need_state_b").alias("donor_need_state"),
        F.col("rank").alias("_ns_rank"))
    own = open_cells.select(*SCOPE, F.col("merged_cluster").alias("cluster")).distinct().withColumn(
        "other_cluster", F.col("cluster")).withColumn("_c_rank", F.lit(0))
    clusters = cluster_similarity.select(*SCOPE, "cluster", "other_cluster", F.col("rank").alias("_c_rank")).unionByName(own)
    cand = (
        open_cells.join(sim_ns, [*SECTION, "need_state"])
        .join(clusters.withColumnRenamed("cluster", "merged_cluster"), [*SCOPE, "merged_cluster"])
        .join(ns_beta.select(*SECTION, F.col("need_state").alias("donor_need_state"),
                             F.col("merged_cluster").alias("other_cluster"), "metric", "_nb"),
              [*SECTION, "donor_need_state", "other_cluster", "metric"])
    )
    w = Window.partitionBy(*keys).orderBy("_ns_rank", "_c_rank", "donor_need_state", "other_cluster")
    best = cand.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        *keys, F.col("_nb").alias("_b2"), F.col("other_cluster").alias("_dc2"), "donor_need_state")
    out = filled.join(best, keys, "left")
    tier = F.when(~F.col("imputed") & F.col("resolved"), "own").when(F.col("imputed"), "cluster").when(
        F.col("_b2").isNotNull(), "need_state")
    return out.select(
        *keys, F.coalesce("beta", "_b2").alias("beta"),
        (F.col("imputed") | F.col("_b2").isNotNull()).alias("imputed"),
        F.coalesce("donor_cluster", "_dc2").alias("donor_cluster"), "donor_need_state", tier.alias("tier"),
        (F.col("resolved") | F.col("_b2").isNotNull()).alias("resolved"),
    )
