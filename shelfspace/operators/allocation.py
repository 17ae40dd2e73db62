"""Shelf allocation: inputs per store-section and a marginal-gain allocation.

The allocator works on concave curves (value_alloc is non-negative and
``beta * ln(f + 1)`` has falling increments), so an article's facing steps
are worth less and less and can be ranked jointly. Each store's department is
planned as one group: its facing steps are ranked by value per inch to find what
each break of space is worth; then each section's room is filled step by step.
It is a heuristic, not an exact integer program; ``allocation_status`` reports
every constraint it breaks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspace.functions import ln1p, safe_div

SCOPE = ["region", "banner"]
MAX_FACINGS = 12
#: Share of its value that a section may give up so that unit shares hold.
VALUE_FOR_SHARES = 0.1
#: Changes of an article's own facings and of its need state's, for which its missed unit share is compared.
OWN_CHANGE, STATE_CHANGE = np.array([[0, 0, 0, -1, 1, -1, 1], [0, -1, 1, -1, 1, 0, 0]])[:, :, None]
#: Stores of a cluster that are planned by one task.
STORES_A_TASK = 32
PLAN_COLUMNS = ["store_no", "section_master", "need_state", "item_no", "current_facings", "planned_facings", "frozen",
                "planned_value", "planned_width", "current_breaks", "planned_breaks"]
PLAN_SCHEMA = ("store_no string, section_master string, need_state string, item_no string, current_facings int, planned_facings int, "
               "frozen boolean, planned_value double, planned_width double, current_breaks int, planned_breaks int")


def local_items(lines: DataFrame, stores: DataFrame, *, ratio: float = 0.2, min_units: float = 1.0) -> DataFrame:
    """Articles whose units concentrate in one store of the scope.

    ``lines`` carry store_no (any key version); ``stores`` are current records with scope.
    """
    s = stores.select("store_no", F.col("region_desc").alias("region"), F.col("national_banner_desc").alias("banner"))
    per = lines.where(F.col("item_no").isNotNull()).join(s, "store_no", "inner").groupBy(*SCOPE, "store_no", "item_no").agg(F.sum("item_qty").alias("units"))
    scope_units = F.sum("units").over(Window.partitionBy(*SCOPE, "item_no"))
    share = F.round(safe_div(F.col("units"), scope_units), 3)
    return per.withColumn("share", share).withColumn(
        "local", F.coalesce((F.col("share") > ratio) & (F.col("units") > min_units), F.lit(False))
    )


def local_space(planogram: DataFrame, local: DataFrame) -> DataFrame:
    """Local and total linear space and their ratio per store-section."""
    p = planogram.join(local.select("store_no", "item_no", "local"), ["store_no", "item_no"], "left")
    space = F.col("facings") * F.col("width")
    return p.groupBy("store_no", "section_master").agg(
        F.sum(space).alias("total_space"),
        F.coalesce(F.sum(F.when(F.coalesce("local", F.lit(False)), space)), F.lit(0.0)).alias("local_space"),
    ).withColumn("local_ratio", safe_div(F.col("local_space"), F.col("total_space")))


def reserved_space(shelves: DataFrame, local: DataFrame, *, override_share: float | None = 0.02,
                   requested: DataFrame | None = None) -> DataFrame:
    """Space held back per store-section: override share, else requested share, else local space, else 0."""
    s = shelves.select("store_no", "section_master", "theoretical_space").join(
        local.select("store_no", "section_master", "local_space"), ["store_no", "section_master"], "left"
    )
    if requested is not None:
        s = s.join(requested.select("store_no", "section_master", F.col("share").alias("_req")), ["store_no", "section_master"], "left")
    else:
        s = s.withColumn("_req", F.lit(None).cast("double"))
    theo = F.col("theoretical_space")
    if override_share is not None:
        reserve, source = F.lit(override_share) * theo, F.lit("override")
    else:
        reserve = (
            F.when(F.col("_req").isNotNull(), F.col("_req") * theo)
            .when(F.col("local_space").isNotNull(), F.col("local_space")).otherwise(F.lit(0.0))
        )
        source = (
            F.when(F.col("_req").isNotNull(), "requested").when(F.col("local_space").isNotNull(), "local").otherwise("none")
        )
    return s.select("store_no", "section_master", "theoretical_space", reserve.alias("reserve"), source.alias("source"))


def facing_caps(planogram: DataFrame, *, percentile: float = 0.98, offset: int = 0) -> DataFrame:
    """Largest facing count per scope-section: the interpolated quantile, rounded half to even, plus an offset.

    ``percentile`` is exact and keeps one counter per distinct facing value.
    """
    return planogram.groupBy(*SCOPE, "section_master").agg(
        F.percentile(F.col("facings").cast("double"), percentile).alias("p98_facings")
    ).withColumn("cap", F.greatest(F.lit(1), (F.bround("p98_facings", 0) + offset).cast("int")))


def section_budgets(breaks: DataFrame, *, extra: int = 2, lower_factor: float = 1.0, upper_factor: float = 1.0) -> DataFrame:
    """Break bounds per store-section and the department's break budget."""
    dept = Window.partitionBy("store_no", "department")
    return breaks.select(
        "store_no", "department", "section_master", "breaks",
        F.when(F.col("breaks") <= 2, F.lit(1)).otherwise(F.col("breaks") - extra).alias("min_breaks"),
        (F.col("breaks") + extra).alias("max_breaks"),
        (F.col("used_space") * lower_factor).alias("space_low"),
        (F.col("used_space") * upper_factor).alias("space_high"),
        F.sum("breaks").over(dept).cast("bigint").alias("dept_budget"),
    )


def frozen_items(planogram: DataFrame, *, items: Sequence[str] = (), sections: Sequence[str] = ("Eggs",)) -> DataFrame:
    """Articles held at current facings: listed, or found only in listed sections."""
    listed = F.col("item_no").isin(list(items)) if items else F.lit(False)
    in_listed = F.col("section_master").isin(list(sections)) if sections else F.lit(False)
    g = planogram.groupBy("item_no").agg(F.bool_or(listed).alias("_li"), F.bool_and(in_listed).alias("_ls"))
    return g.select(
        "item_no", (F.col("_li") | F.col("_ls")).alias("frozen"),
        F.when(F.col("_li"), "item").when(F.col("_ls"), "section").alias("reason"),
    )


def candidate_assortment(planogram: DataFrame, store_clusters: DataFrame, need_states: DataFrame, betas: DataFrame) -> DataFrame:
    """Every article with a curve that a store's cluster stocks, within sections the store carries.

    ``store_clusters``: store_no -> merged_cluster; ``betas``: sales curves per cell.
    """
    p = planogram.join(store_clusters.select("store_no", "merged_cluster"), "store_no", "inner").join(
        need_states.select("item_no", "need_state"), "item_no", "left"
    )
    cell = [*SCOPE, "section_master", "merged_cluster", "need_state", "item_no"]
    stocked = p.select(*cell).distinct().join(
        betas.where(F.col("beta").isNotNull()).select(*cell), cell, "left_semi"
    )
    store_sections = p.select("store_no", *SCOPE, "merged_cluster", "section_master").distinct()
    cand = store_sections.join(stocked, [*SCOPE, "merged_cluster", "section_master"], "inner")
    own = planogram.select("store_no", "item_no", F.col("facings").alias("_own"))
    return cand.join(own, ["store_no", "item_no"], "left").select(
        "store_no", *SCOPE, "merged_cluster", "section_master", "need_state", "item_no",
        F.coalesce("_own", F.lit(0)).cast("int").alias("current_facings"), F.col("_own").isNull().alias("new"),
    ).dropDuplicates(["store_no", "item_no"])


def candidate_counts(planogram: DataFrame, store_clusters: DataFrame, need_states: DataFrame, betas: DataFrame) -> DataFrame:
    """Candidates of ``candidate_assortment`` per store-section, and how many are new there.

    All stores of a cluster are offered the same articles, so these are counted
    once per cluster and section and never listed per store.
    """
    cell, cluster = [*SCOPE, "section_master", "merged_cluster", "need_state", "item_no"], [*SCOPE, "merged_cluster", "section_master"]
    p = planogram.join(store_clusters.select("store_no", "merged_cluster"), "store_no").join(need_states.select("item_no", "need_state"), "item_no", "left")
    priced = p.join(betas.where(F.col("beta").isNotNull()).select(*cell), cell, "left_semi")
    offered = priced.groupBy(*cluster).agg(F.count_distinct("item_no").alias("candidates"))
    own = priced.groupBy("store_no", "section_master").agg(F.count("facings").alias("_own"))
    return p.select("store_no", *cluster).distinct().join(offered, cluster).join(own, ["store_no", "section_master"], "left").select(
        "store_no", "section_master", "candidates", (F.col("candidates") - F.coalesce("_own", F.lit(0))).alias("new_candidates"))


def facing_options(candidates: DataFrame, caps: DataFrame, widths: DataFrame, points: DataFrame) -> DataFrame:
    """Width and curve value of each allowed facing count 0..cap per store and candidate.

    A curve's points are joined as one map, and facing counts are spelled out
    last, so that candidates are moved once and not once per count.
    """
    cell = [*SCOPE, "section_master", "merged_cluster", "need_state", "item_no"]
    curves = points.where(F.col("metric") == "sales").groupBy(*cell).agg(
        F.map_from_entries(F.collect_set(F.struct("facings", "value_alloc"))).alias("_values"))
    return (
        candidates.join(caps.select(*SCOPE, "section_master", "cap"), [*SCOPE, "section_master"], "inner")
        .join(widths.where(F.col("width").isNotNull()), "item_no", "inner")
        .join(curves, cell, "left")
        .select("store_no", "item_no", "width", "_values", F.explode(F.sequence(F.lit(0), F.col("cap"))).alias("facings"))
        .select("store_no", "item_no", "facings", (F.col("facings") * F.col("width")).alias("option_width"),
                F.coalesce(F.try_element_at("_values", F.col("facings")), F.lit(0.0)).alias("value"))
    )


def curve_options(candidates: DataFrame, caps: DataFrame, widths: DataFrame, betas: DataFrame, frozen: DataFrame) -> DataFrame:
    """Width of each candidate and the values of 0, 1, 2, ... facings that the allocator may choose, one row per store and article.

    Counts run from 0 to the section's cap, and for frozen articles at least
    to their current count. ``betas``: one slope per curve cell.
    """
    cell = [*SCOPE, "section_master", "merged_cluster", "need_state", "item_no"]
    held = F.when(F.col("frozen"), F.col("current_facings")).otherwise(0)
    value = lambda f: F.greatest(F.coalesce(F.col("beta") * ln1p(f), F.lit(0.0)), F.lit(0.0))
    return (
        candidates.join(caps.select(*SCOPE, "section_master", "cap"), [*SCOPE, "section_master"], "inner")
        .join(widths.where(F.col("width").isNotNull()), "item_no", "inner")
        .join(betas.select(*cell, "beta"), cell, "left")
        .join(frozen.select("item_no", "frozen"), "item_no", "left")
        .select("store_no", "item_no", "width", F.transform(F.sequence(F.lit(0), F.greatest(F.col("cap"), held)), value).alias("values"))
    )


def options_by_article(options: DataFrame) -> DataFrame:
    """Options as one row per store and article (width, values by facing count), whether they come so or one row per count."""
    if "values" in options.columns:
        return options.select("store_no", "item_no", "width", "values")
    return options.groupBy("store_no", "item_no").agg(
        F.sort_array(F.collect_list(F.struct("facings", "value"))).alias("_v"),
        F.max(F.when(F.col("facings") == 1, F.col("option_width"))).alias("width"),
    ).select("store_no", "item_no", "width", F.col("_v.value").alias("values"))


def unit_share_bounds(planogram: DataFrame, units: DataFrame, store_clusters: DataFrame, need_states: DataFrame,
                      *, tolerance: float = 0.15) -> DataFrame:
    """Each article's share of its need state's cluster-average units, plus or minus ``tolerance``."""
    p = (
        planogram.join(store_clusters.select("store_no", "store_physical_location_no", "merged_cluster"), "store_no", "inner")
        .join(need_states.select("item_no", "need_state"), "item_no", "left")
        .join(units.select("store_physical_location_no", "item_no", "units"), ["store_physical_location_no", "item_no"], "left")
    )
    keys = [*SCOPE, "merged_cluster", "section_master", "need_state"]
    avg = p.groupBy(*keys, "item_no").agg(F.avg(F.coalesce("units", F.lit(0.0))).alias("avg_units"))
    share = F.bround(safe_div(F.col("avg_units"), F.sum("avg_units").over(Window.partitionBy(*keys))), 3)
    return avg.withColumn("share", share).select(
        *keys, "item_no", "avg_units", "share",
        F.greatest(F.lit(0.0), F.col("share") - tolerance).alias("lower"),
        F.least(F.lit(1.0), F.col("share") + tolerance).alias("upper"),
    )


def section_capacity(shelves: DataFrame, breaks: DataFrame, reserve: DataFrame, *, extra: int = 2) -> DataFrame:
    """Per store-section: department, current breaks, break bounds, space per break, reserve and current capacity.

    Bounds are current breaks +- ``extra`` (1 at least, and 1 when current is 2 or fewer).
    """
    return (
        breaks.select("store_no", "section_master", "department", "breaks")
        .join(shelves.select("store_no", "section_master", F.col("space_per_break_new").alias("space_per_break")),
              ["store_no", "section_master"])
        .join(reserve.select("store_no", "section_master", "reserve"), ["store_no", "section_master"], "left")
        .withColumn("reserve", F.coalesce("reserve", F.lit(0.0)))
        .withColumn("min_breaks", F.when(F.col("breaks") <= 2, F.lit(1)).otherwise(F.col("breaks") - extra))
        .withColumn("max_breaks", F.col("breaks") + extra)
        .withColumn("capacity", F.col("space_per_break") * F.col("breaks") - F.col("reserve"))
    )


class _Offers:
    """The articles offered in one section as arrays, in the order of ``item_no``; stores that are offered the same share them."""

    def __init__(self, pdf: pd.DataFrame):
        self.rows, priced = pdf, pdf["width"].notna().to_numpy() & pdf["values"].notna().to_numpy()
        most = pdf["values"].map(lambda v: 0 if v is None else len(v) - 1).to_numpy(int)
        self.every, self.values = np.arange(len(pdf)), np.zeros((len(pdf) + 1, most.max() + 1))
        if most.any():
            valued = np.flatnonzero(most)
            counts = most[valued] + 1
            place = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
            self.values[np.repeat(valued, counts), place] = np.concatenate(pdf["values"].to_numpy()[valued])
        # One more place, the last, stands for no article: it takes no width, is worth nothing and is its own need state.
        self.most = np.append(most, 0)
        self.gains = np.diff(self.values, axis=1, append=0.0) * (np.arange(most.max() + 1) < self.most[:, None])
        self.width = np.append(pdf["width"].fillna(0.0).to_numpy(float), 0.0)
        self.lower, self.upper = np.append(pdf["lower"].fillna(0.0).to_numpy(float), 0.0), np.append(pdf["upper"].fillna(1.0).to_numpy(float), 1.0)
        state = pd.factorize(pdf["need_state"], use_na_sentinel=False)[0]
        self.state = np.append(state, state.max() + 1)
        # An article of unknown width can't be planned and stays as it is.
        self.frozen = np.append(pdf["frozen"].to_numpy(bool), True)
        self.held = self.frozen | np.append(pdf["width"].isna().to_numpy(), True)
        # Articles that queue up by need state where they are new, the one worth most first.
        queued = np.flatnonzero(~self.held & (self.most > 0) & (self.lower <= 0))
        self.queued = queued[np.lexsort((queued, -self.gains[queued, 0], self.state[queued]))]
        self.fixed, free = np.flatnonzero(priced & self.frozen[:-1]), np.flatnonzero(priced & ~self.frozen[:-1])
        self.step_gains, self.step_room = self._steps(free)
        self.lists = [a.tolist() for a in (self.most, self.width, self.lower, self.upper, self.state, self.gains)]

    def _steps(self, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each useful facing step is worth, the best per inch first, and the width of all steps up to it."""
        article = np.repeat(free, self.most[free])
        facings = np.arange(len(article)) - np.repeat(self.most[free].cumsum() - self.most[free], self.most[free]) + 1
        gain, step = self.gains[article, facings - 1], facings * self.width[article] - (facings - 1) * self.width[article]
        useful = gain > 0
        article, facings, gain, step = article[useful], facings[useful], gain[useful], step[useful]
        # Each need state's best first facing goes ahead of the rest.
        ones = np.flatnonzero(facings == 1)
        ones = ones[np.lexsort((article[ones], -gain[ones]))]
        seed = np.zeros(len(gain), bool)
        seed[ones[np.unique(self.state[article[ones]], return_index=True)[1]]] = True
        order = np.lexsort((facings, article, -gain / np.maximum(step, 1e-9), ~seed))
        return gain[order], step[order].cumsum()


class _Section:
    """One store's section: what it is offered, its own facings and room, and what can be done with them."""

    def __init__(self, offers: _Offers, current: np.ndarray, shelf: dict):
        self.offers, self.shelf, self.current = offers, shelf, np.append(current.astype(int), 0)
        self.budget, self.per_break, self.reserve = int(shelf["current_breaks"]), shelf["space_per_break"], shelf["reserve"]
        self.breaks, self.least, self.largest = (int(shelf.get(c, self.budget)) for c in ("planned_breaks", "min_breaks", "max_breaks"))
        self.filled: dict[int, np.ndarray] = {}
        self.lines: dict[tuple[int, frozenset], list[int]] = {}
        # New articles without a lower unit share queue up; all others are always considered.
        queued = offers.queued[self.current[offers.queued] == 0]
        self.waits = np.zeros(len(self.current), bool)
        self.waits[queued] = True
        self.queues, self.others = ([[] for _ in range(offers.state[-1] + 1)] for _ in range(2))
        for members, articles in ((self.queues, queued), (self.others, np.flatnonzero(~self.waits & ~offers.held & (offers.most > 0)))):
            for i, s in zip(articles.tolist(), offers.state[articles].tolist()):
                members[s].append(i)
        self.narrowest = [min((offers.lists[1][i] for i in queue), default=0.0) for queue in self.queues]

    def in_line(self, state: int, placed: frozenset) -> list[int]:
        """The queued articles of ``state`` that need considering: those with facings (``placed``) and those next in line.

        An article waits as long as one without facings in its queue is worth
        more and no wider: that one would always be taken before it.
        """
        if (state, placed) not in self.lines:
            width, narrowest, line = self.offers.lists[1], np.inf, [*placed]
            for i in self.queues[state]:
                if i not in placed and width[i] < narrowest:
                    line.append(i)
                    narrowest = width[i]
                    if narrowest <= self.narrowest[state]:
                        break
            self.lines[state, placed] = line
        return self.lines[state, placed]

    def placed(self, facings: np.ndarray) -> list[frozenset]:
        """The queued articles with facings, by need state."""
        placed = [[] for _ in self.queues]
        for i in np.flatnonzero(self.waits & (facings > 0)).tolist():
            placed[self.offers.lists[4][i]].append(i)
        return [frozenset(p) for p in placed]

    def room(self, breaks: int) -> float:
        space = self.per_break * breaks - self.reserve
        return 0.0 if np.isnan(space) else space

    def value(self, facings: np.ndarray) -> float:
        at = np.flatnonzero(facings)
        return (self.offers.gains[at] * (np.arange(self.offers.gains.shape[1]) < facings[at, None])).sum()

    def break_values(self) -> tuple[int, dict[int, float]]:
        """The section's least breaks, given its frozen articles, and what each break above them is worth, never rising."""
        offers, least = self.offers, self.least
        fixed = (offers.width[offers.fixed] * np.minimum(self.current, offers.most)[offers.fixed]).sum()
        if not self.per_break > 0:
            return least, dict.fromkeys(range(least + 1, self.largest + 1), 0.0)
        if fixed > 0:
            least = max(least, min(self.budget, int(np.ceil((fixed + self.reserve) / self.per_break - 1e-9))))
        fits_at = np.maximum(1, np.ceil((offers.step_room + fixed + self.reserve) / self.per_break - 1e-9))
        worth, lowest = {}, np.inf
        for q in range(least + 1, self.largest + 1):
            lowest = worth[q] = min(lowest, offers.step_gains[fits_at == q].sum())
        return least, worth

    def fill(self, breaks: int) -> np.ndarray:
        """Facings step by step: next comes the one worth most per inch among those that still fit.

        Need states without any article come first, then articles more than one
        facing below their lower unit share. No article goes more than one facing
        above its upper share. Last, stocked articles left out get one facing.
        A step changes only its own need state, so each need state's best step is
        kept until then or until it no longer fits.
        """
        if breaks in self.filled:
            return self.filled[breaks]
        offers = self.offers
        facings = np.where(offers.held, self.current, 0)
        room, picks = self.room(breaks) - (facings * offers.width).sum(), []
        if breaks < self.largest and self.per_break >= 0:
            # With less room the same articles come next, until one no longer fits.
            self.fill(self.largest)
            rooms = np.subtract.accumulate(np.append(room, offers.width[self.picks]))
            fitting = np.append(offers.width[self.picks] <= rooms[:-1] + 1e-9, False).argmin()
            facings += np.bincount(self.picks[:fitting], minlength=len(facings))
            room = float(rooms[fitting])
        most, width, lower, upper, state, gains = offers.lists
        totals, placed = np.bincount(offers.state, facings).tolist(), self.placed(facings)
        f, stocked = facings.tolist(), self.current

        def best(s: int) -> tuple[int, float, int]:
            """The next step of a need state: how urgent it is, what it is worth per inch (negative) and its article."""
            total, found = totals[s], (4, 0.0, -1)
            for i in (*self.others[s], *self.in_line(s, placed[s])):
                n = f[i]
                if n < most[i] and width[i] <= room + 1e-9 and n <= upper[i] * (total + 1):
                    gain = gains[i][n]
                    urgency = (0 if gain > 0 and total == 0 else 1 if n < lower[i] * total - 1 else 2 if gain > 0
                               else 3 if n == 0 and stocked[i] > 0 else 4)
                    if urgency < 4:
                        found = min(found, (urgency, -gain / max(width[i], 1e-9), i))
            return found

        steps = [best(s) for s in range(len(totals))]
        while True:
            urgency, _, i = min(steps)
            if urgency == 4:
                break
            s = state[i]
            if width[i] <= room + 1e-9:
                f[i] += 1
                picks.append(i)
                room -= width[i]
                totals[s] += 1
                if f[i] == 1 and self.waits[i]:
                    placed[s] |= {i}
            steps[s] = best(s)
        self.filled[breaks] = np.array(f)
        if breaks == self.largest:
            self.picks = np.array(picks, int)
        return self.filled[breaks]

    def exchange(self, facings: np.ndarray, breaks: int, spare: float) -> np.ndarray:
        """Take a facing from one article and give one to another, or do one of both, while that helps.

        A move helps if the plan gains value and misses no unit share by more, or
        if it misses them by less and costs no more than ``spare`` and what earlier
        moves gained. Stocked articles and need states keep their last facing.
        """
        offers, facings = self.offers, facings.copy()
        room = self.room(breaks) - (facings * offers.width).sum()
        placed, at = self.placed(facings), None
        while True:
            if at is None:
                considered = ~self.waits
                considered[[i for s, p in enumerate(placed) for i in self.in_line(s, p)]] = True
                at = np.flatnonzero(considered)
                state, width, most, lower, upper = (x[at] for x in (offers.state, offers.width, offers.most, offers.lower, offers.upper))
                free, planned, stocked, none = ~offers.held[at], ~offers.frozen[at], self.current[at] > 0, at == len(offers.every)
            f = facings[at]
            by_state = lambda x: np.bincount(state, x)[state]
            total = by_state(f)
            # By how many facings, beyond one, each article misses its unit share: now, and with a facing less or more of its own or its need state's.
            own, all_ = f + OWN_CHANGE, total + STATE_CHANGE
            now, fewer, more, gave, took, gave_on, took_on = planned * np.maximum(np.maximum(lower * all_ - 1 - own, own - upper * all_ - 1), 0.0)
            # Only articles with facings can give one.
            givers, takers = np.flatnonzero(free & (f > stocked) | none), np.flatnonzero(free & (f < most) | none)
            loss, gain = offers.gains[at[givers], np.clip(f[givers] - 1, 0, most[givers])], offers.gains[at[takers], f[takers]]
            given = (by_state(fewer - now) - fewer + gave)[givers], (gave_on - now)[givers]
            taken = by_state(more - now) - more + took, took_on - now

            def best(rows: np.ndarray, columns: np.ndarray, good) -> tuple[float, int, int] | None:
                """The allowed move worth most between some givers and takers, if any is good."""
                i, j = givers[rows], takers[columns]
                worth, same = gain[columns] - loss[rows, None], state[i, None] == state[j]
                broken = np.where(same, given[1][rows, None] + taken[1][j], given[0][rows, None] + taken[0][j])
                allowed = (width[j] - width[i, None] <= room + 1e-9) & (same | (none | (total > 1))[i, None]) & (i[:, None] != j)
                worth = np.where(allowed & good(broken, worth), worth, -np.inf)
                row, column = np.unravel_index(worth.argmax(), worth.shape) if worth.size else (0, 0)
                return (worth[row, column], i[row], j[column]) if worth.size and worth[row, column] > -np.inf else None

            # A move gains value only if more is gained than the least loss, or if the facing fits without one.
            least = loss[~none[givers]].min(initial=np.inf)
            columns = np.flatnonzero((gain > least) | (gain > 0) & (width[takers] <= room + 1e-9) | none[takers] & (least < 0))
            move = best(np.flatnonzero(loss < gain[columns].max(initial=-np.inf)), columns, lambda broken, worth: (broken <= 1e-9) & (worth > 1e-9))
            if move is None and now.any():
                # Only moves of which one side misses less can do so in all.
                less, fewest = np.minimum(*given), np.minimum(*taken)[takers]
                move = best(np.flatnonzero(less + fewest.min() < 0), np.flatnonzero(fewest + less.min() < 0),
                            lambda broken, worth: (broken < -1e-9) & (worth >= -spare))
            if move is None:
                return facings
            worth, i, j = move
            spare += worth
            room -= width[j] - width[i]
            for k, change in ((int(at[i]), -1), (int(at[j]), 1)):
                if k < len(offers.every):
                    facings[k] += change
                    if self.waits[k] and facings[k] == max(change, 0):
                        placed[offers.state[k]] ^= {k}
                        at = None

    def planned(self, facings: np.ndarray, breaks: int) -> dict[str, np.ndarray]:
        """The section's articles with their planned facings, and what these are worth and take up."""
        offers, facings = self.offers, facings[:-1]
        offered, rows = facings <= offers.most[:-1], offers.rows
        same = {c: np.full(len(facings), self.shelf[c], object) for c in ("store_no", "section_master")}
        return same | {c: rows[c].to_numpy() for c in ("need_state", "item_no", "frozen")} | {
            "current_facings": self.current[:-1].astype(np.int32), "planned_facings": facings.astype(np.int32),
            "planned_value": np.where(offered, offers.values[offers.every, np.minimum(facings, offers.most[:-1])], 0.0),
            "planned_width": np.where(offered, facings * offers.width[:-1], 0.0),
            "current_breaks": np.full(len(facings), self.budget, np.int32), "planned_breaks": np.full(len(facings), breaks, np.int32)}


def _plan_sections(sections: list[_Section]) -> list[dict[str, np.ndarray]]:
    """Breaks and facings of one store's department: breaks move to where the filled shelves gain more than others lose."""
    breaks, budget = [s.breaks for s in sections], sum(s.budget for s in sections)
    value = functools.cache(lambda k, q: sections[k].value(sections[k].fill(q)))
    while True:
        gains = [value(k, q + 1) - value(k, q) if q < s.largest else -np.inf for k, (s, q) in enumerate(zip(sections, breaks))]
        losses = [value(k, q) - value(k, q - 1) if q > s.least else np.inf for k, (s, q) in enumerate(zip(sections, breaks))]
        moves = [(g, -1, k) for k, g in enumerate(gains)] if sum(breaks) < budget else [
            (g - loss, i, k) for k, g in enumerate(gains) for i, loss in enumerate(losses) if i != k]
        best, giver, taker = max(moves, default=(0.0, 0, 0))
        if best <= 1e-9:
            break
        breaks[taker] += 1
        if giver >= 0:
            breaks[giver] -= 1
    return [s.planned(s.exchange(s.fill(q), q, VALUE_FOR_SHARES * value(k, q)), q) for k, (s, q) in enumerate(zip(sections, breaks))]


def _plan_table(plans: list[dict[str, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate([p[c] for p in plans]) if plans else [] for c in PLAN_COLUMNS})


def _sections(pdf: pd.DataFrame) -> list[_Section]:
    """The sections of one store's department from one row per article."""
    own = [rows.sort_values("item_no", ignore_index=True) for _, rows in pdf.groupby("section_master")]
    return [_Section(_Offers(rows), rows["current_facings"].to_numpy(), rows.iloc[0].to_dict()) for rows in own]


def _plan_department(pdf: pd.DataFrame) -> pd.DataFrame:
    """Plan one store's department from the breaks it comes with."""
    return _plan_table(_plan_sections(_sections(pdf)))


def _start_and_plan(sections: list[_Section]) -> list[dict[str, np.ndarray]]:
    """Start a store's department with its spare breaks where they are worth most, then plan it."""
    spare, steps = int(sections[0].shelf["spare"]), []
    for k, section in enumerate(sections):
        least, worth = section.break_values()
        spare -= least - section.least
        section.least = section.breaks = least
        steps += [(-v, k, q) for q, v in worth.items() if v > 0]
    for _, k, _ in sorted(steps)[:max(spare, 0)]:
        sections[k].breaks += 1
    for section in sections:
        section.largest = max(section.largest, section.breaks)
    return _plan_sections(sections)


def _plan_store(pdf: pd.DataFrame) -> pd.DataFrame:
    """Plan one store's department from one row per article."""
    return _plan_table(_start_and_plan(_sections(pdf.assign(current_breaks=pdf["breaks"]))))


def allocate_space(options: DataFrame, candidates: DataFrame, sections: DataFrame, frozen: DataFrame,
                   *, reallocate_breaks: bool = True, share_bounds: DataFrame | None = None) -> DataFrame:
    """Facings per store and article, and breaks per section, maximising curve value.

    Frozen articles keep their facings and their width is taken first. Every
    other facing step is ranked within its store-section, each need state's
    best first facing ahead of the rest, then by gain per inch; the running
    width of that order gives each step the smallest break count at which it
    fits (``space_per_break x breaks - reserve``). Each section starts at its
    minimum breaks, or those its frozen articles need; the department's spare
    breaks go to the section increments worth most, in order within a section,
    while their value is positive. With ``reallocate_breaks=False`` every
    section keeps its current breaks.

    From there each store's department is planned as a whole
    (``_plan_department``): sections are filled within ``share_bounds``
    (store_no, item_no, lower, upper) of each article's share of its need state's
    facings, breaks move between sections as long as the department gains, and
    articles exchange facings. It is a heuristic; ``allocation_status`` reports
    any constraint broken. ``options`` hold one row per article, as from
    ``curve_options``, or one per article and facing count.

    A store is offered every article its cluster stocks, so candidates outgrow
    stores and catalogue; each is one row here, whatever its facing counts, and
    the work on a section grows with what its shelves can hold.
    """
    section, article = ["store_no", "section_master"], ["store_no", "item_no"]
    # Only sections with fixture data are allocated; others keep no plan rather than zero facings.
    sec = sections.select(*section, "department", "breaks", "space_per_break", "reserve", "min_breaks", "max_breaks")
    if not reallocate_breaks:
        sec = sec.withColumn("min_breaks", F.col("breaks")).withColumn("max_breaks", F.col("breaks"))
    sec = sec.withColumn("spare", F.sum(F.col("breaks") - F.col("min_breaks")).over(Window.partitionBy("store_no", "department")))
    bounds = F.lit(0.0).alias("lower"), F.lit(1.0).alias("upper")
    articles = candidates.select(*section, "need_state", "item_no", "current_facings").join(options_by_article(options), article, "left")
    if share_bounds is None:
        articles = articles.select("*", *bounds)
    else:
        articles = articles.join(share_bounds.select(*article, "lower", "upper"), article, "left")
    articles = articles.join(frozen.select("item_no", "frozen"), "item_no", "left").withColumn("frozen", F.coalesce("frozen", F.lit(False)))
    return articles.join(sec, section).groupBy("store_no", "department").applyInPandas(_plan_store, PLAN_SCHEMA)


def cluster_offers(planogram: DataFrame, store_clusters: DataFrame, need_states: DataFrame, stocked_betas: DataFrame, betas: DataFrame,
                   caps: DataFrame, widths: DataFrame, frozen: DataFrame, share_bounds: DataFrame) -> DataFrame:
    """Every article that a cluster stocks and offers to its stores, once per cluster and section.

    Each row has the article's width, the values of 0, 1, 2, ... facings and the
    bounds of its unit share, which are the same in all stores of the cluster.
    ``stocked_betas`` are the curves an article needs to be offered, ``betas``
    those that value it; ``share_bounds`` come from ``unit_share_bounds``.
    """
    cell = [*SCOPE, "section_master", "merged_cluster", "need_state", "item_no"]
    stocked = (
        planogram.join(store_clusters.select("store_no", "merged_cluster"), "store_no")
        .join(need_states.select("item_no", "need_state"), "item_no")
        .groupBy(*cell).agg(F.max("facings").cast("int").alias("_most"))
        .join(stocked_betas.where(F.col("beta").isNotNull()).select(*cell), cell, "left_semi")
    )
    value = lambda f: F.greatest(F.coalesce(F.col("beta") * ln1p(f), F.lit(0.0)), F.lit(0.0))
    held = F.when(F.col("frozen"), F.col("_most")).otherwise(0)
    counts = F.sequence(F.lit(0), F.greatest(F.col("cap"), held))
    return (
        stocked.join(caps.select(*SCOPE, "section_master", "cap"), [*SCOPE, "section_master"], "left")
        .join(widths.select("item_no", "width"), "item_no", "left")
        .join(betas.select(*cell, "beta"), cell, "left")
        .join(share_bounds.select(*cell, "lower", "upper"), cell, "left")
        .join(frozen.select("item_no", "frozen"), "item_no", "left")
        .select(*cell, "width", F.when(F.col("width").isNotNull() & F.col("cap").isNotNull(), F.transform(counts, value)).alias("values"),
                "lower", "upper", F.coalesce("frozen", F.lit(False)).alias("frozen"))
    )


def _plan_stores(offers: pd.DataFrame, shelves: pd.DataFrame) -> pd.DataFrame:
    """Plan a department in several stores of a cluster; each section is offered all articles of its cluster."""
    offered = {section: _Offers(own.sort_values("item_no", ignore_index=True)) for section, own in offers.groupby("section_master")}
    places = {section: pd.Index(own.rows["item_no"]) for section, own in offered.items()}
    plans = []
    for _, own in shelves.sort_values("section_master").groupby("store_no"):
        sections = []
        for shelf in own.to_dict("records"):
            section = shelf["section_master"]
            if section in offered:
                facings, place = np.zeros(len(places[section]), np.int32), places[section].get_indexer(shelf["items"])
                facings[place[place >= 0]] = shelf["facings"][place >= 0]
                sections.append(_Section(offered[section], facings, shelf | {"current_breaks": shelf["breaks"]}))
        if sections:
            plans += _start_and_plan(sections)
    return _plan_table(plans)


def placed_options(plans: Sequence[DataFrame], offers: DataFrame, planogram: DataFrame, store_clusters: DataFrame) -> DataFrame:
    """Width and values of the articles that have facings in any of ``plans``, one row per store and article."""
    article = ["store_no", "section_master", "item_no"]
    placed = functools.reduce(DataFrame.union, [p.where("planned_facings > 0").select(*article) for p in plans]).distinct()
    stores = planogram.select("store_no", *SCOPE).distinct().join(store_clusters.select("store_no", "merged_cluster"), "store_no")
    return placed.join(stores, "store_no").join(offers, [*SCOPE, "merged_cluster", "section_master", "item_no"]).select(
        "store_no", "item_no", "width", "values")


def allocate_clusters(offers: DataFrame, planogram: DataFrame, store_clusters: DataFrame, sections: DataFrame) -> DataFrame:
    """The plan of ``allocate_space`` for stores that are all offered what their cluster stocks.

    What a store is offered grows with stores and catalogue, so it is never
    spelled out as a table: ``offers`` (from ``cluster_offers``) are sent once to
    each block of stores of the cluster, and a task sets them against the facings
    of one store at a time.
    """
    section = ["store_no", "section_master"]
    stores = store_clusters.select("store_no", "merged_cluster")
    spare = F.sum(F.col("breaks") - F.col("min_breaks")).over(Window.partitionBy("store_no", "department"))
    shelves = planogram.groupBy(*SCOPE, *section).agg(F.collect_list(F.struct("item_no", F.coalesce("facings", F.lit(0)).cast("int").alias("f"))).alias("_own"))
    sec = sections.select(*section, "department", "breaks", "space_per_break", "reserve", "min_breaks", "max_breaks").withColumn("spare", spare)
    cluster = [*SCOPE, "merged_cluster"]
    blocks = stores.join(planogram.select(*SCOPE, "store_no").distinct(), "store_no").withColumn(
        "block", F.floor((F.row_number().over(Window.partitionBy(*cluster).orderBy("store_no")) - 1) / STORES_A_TASK))
    placed = shelves.join(sec, section).join(blocks, [*SCOPE, "store_no"]).select(
        *cluster, "block", *sec.columns, F.col("_own.item_no").alias("items"), F.col("_own.f").alias("facings"))
    task = [*cluster, "department", "block"]
    sent = placed.select(*task, "section_master").distinct().join(offers, [*cluster, "section_master"]).select(
        *task, "section_master", "need_state", "item_no", "width", "values", "lower", "upper", "frozen")
    # Offers are small for the work they make, so their partitions must not be merged by size.
    partitions = int(sections.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent, placed = (side.repartition(partitions, *task) for side in (sent.toDF(*sent.columns), placed))
    return sent.groupBy(*task).cogroup(placed.groupBy(*task)).applyInPandas(_plan_stores, PLAN_SCHEMA)


def allocation_status(plan: DataFrame, sections: DataFrame, share_bounds: DataFrame | None = None) -> DataFrame:
    """Status, objective and broken constraints per store and department.

    Checks section capacity at the planned breaks, break bounds, the
    department break budget and need-state coverage; with ``share_bounds``
    also articles more than one facing outside their unit-share bounds.
    """
    if share_bounds is not None:
        group = Window.partitionBy("store_no", "section_master", "need_state")
        p = plan.join(share_bounds.select("store_no", "item_no", "lower", "upper"), ["store_no", "item_no"], "left")
        p = p.withColumn("_fn", F.sum("planned_facings").over(group))
        outside = (F.col("planned_facings") < F.col("lower") * F.col("_fn") - 1 - 1e-9) | (
            F.col("planned_facings") > F.col("upper") * F.col("_fn") + 1 + 1e-9)
        share_misses = p.where(~F.col("frozen") & F.coalesce(outside, F.lit(False))).groupBy(
            "store_no", "section_master").agg(F.count(F.lit(1)).alias("_usv"))
    else:
        share_misses = plan.select("store_no", "section_master").limit(0).withColumn("_usv", F.lit(0).cast("bigint"))
    planned_breaks = plan.groupBy("store_no", "section_master").agg(
        F.sum("planned_value").alias("_value"), F.sum("planned_width").alias("_width"),
        F.count_if(F.col("planned_facings") > 0).alias("_items"), F.max("planned_breaks").alias("_q"),
    )
    sec = planned_breaks.join(sections, ["store_no", "section_master"], "right").withColumn(
        "_q", F.coalesce("_q", "breaks")
    )
    ns = plan.groupBy("store_no", "section_master", "need_state").agg(F.max("planned_facings").alias("_m"))
    uncovered = ns.where(F.col("_m") == 0).groupBy("store_no", "section_master").agg(F.count(F.lit(1)).alias("_unc"))
    s = sec.join(uncovered, ["store_no", "section_master"], "left").join(share_misses, ["store_no", "section_master"], "left")
    cap = F.col("space_per_break") * F.col("_q") - F.col("reserve")
    return s.groupBy("store_no", "department").agg(
        F.coalesce(F.sum("_value"), F.lit(0.0)).alias("objective"),
        F.sum("_q").alias("planned_breaks"), F.sum("breaks").alias("break_budget"),
        F.count_if(F.col("_width") > cap + 1e-6).alias("capacity_violations"),
        F.count_if((F.col("_q") < F.col("min_breaks")) | (F.col("_q") > F.col("max_breaks"))).alias("bound_violations"),
        F.coalesce(F.sum("_unc"), F.lit(0)).alias("uncovered_need_states"),
        F.coalesce(F.sum("_usv"), F.lit(0)).alias("unit_share_violations"),
        F.count_if(F.col("_items").isNull()).alias("sections_without_plan"),
    ).withColumn("budget_violation", F.col("planned_breaks") > F.col("break_budget")).withColumn(
        "status",
        F.when(F.col("sections_without_plan") > 0, "no_plan").when(
            (F.col("capacity_violations") > 0) | (F.col("bound_violations") > 0) | F.col("budget_violation")
            | (F.col("uncovered_need_states") > 0) | (F.col("unit_share_violations") > 0), "violations"
        ).otherwise("found"),
    )


def penetration_bounds(obs: DataFrame, *, tolerance: float = 0.05) -> DataFrame:
    """Optional bounds on a need state's share of section facings: its share of section sales +- ``tolerance``.

    ``obs``: observations with region, banner, merged_cluster, section_master,
    need_state and weekly_sales.
    """
    keys = [*SCOPE, "merged_cluster", "section_master"]
    g = obs.groupBy(*keys, "need_state").agg(F.sum("weekly_sales").alias("_s"))
    share = safe_div(F.col("_s"), F.sum("_s").over(Window.partitionBy(*keys)))
    return g.withColumn("target", share).select(
        *keys, "need_state", "target",
        F.greatest(F.lit(0.0), F.col("target") - tolerance).alias("lower"),
        F.least(F.lit(1.0), F.col("target") + tolerance).alias("upper"),
    )
