"""Dimensions, calendars and generic projections.

Stores and products are versioned: several surrogate keys per store number or
article number. Facts join on any version; these operators give the current
view when a single row per entity is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspace.functions import guard, norm_banner, norm_region

# Default sales window of the till lines, inclusive at both ends.
WINDOW_START = dt.date(2025, 3, 2)
WINDOW_END = dt.date(2026, 2, 28)


def in_window(c: str | Column, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.between(F.lit(start), F.lit(end))


def conform_schema(df: DataFrame, contract: Sequence[tuple[str, str, str]], *, drop_others: bool = True) -> DataFrame:
    """Rename and cast by a ``(source, target, type)`` list; bad values become NULL."""
    cols = [F.col(src).try_cast(typ).alias(dst) for src, dst, typ in contract]
    if not drop_others:
        named = {src for src, _, _ in contract}
        cols += [F.col(c) for c in df.columns if c not in named]
    return df.select(*cols)


def recode_values(c: str | Column, mapping: Mapping[str, str], default: str | Column | None = None) -> Column:
    """Map values through a dictionary, with a default (a value or a column) for unmatched ones."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    col = F.col(c) if isinstance(c, str) else c
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.try_element_at(m, col), fallback)


def union_aligned(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by name; missing columns become NULL; a type conflict is an error."""
    frames = list(frames)
    types: dict[str, T.DataType] = {}
    for f in frames:
        for field in f.schema.fields:
            seen = types.setdefault(field.name, field.dataType)
            if seen != field.dataType and not isinstance(field.dataType, T.NullType):
                raise TypeError(f"column {field.name!r} has types {seen.simpleString()} and {field.dataType.simpleString()}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def current_location(store_location: DataFrame) -> DataFrame:
    """One current record per store number.

    Rows not marked inactive win (NULL counts as active), then the highest
    surrogate key. Stores with only inactive rows keep their highest key.
    """
    w = Window.partitionBy("store_no").orderBy(
        F.coalesce(F.col("active_status_cd") == "I", F.lit(False)).asc(),
        F.col("retail_outlet_location_sk").desc(),
    )
    return (
        store_location.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "store_no", "retail_outlet_location_sk", "store_physical_location_no", "active_status_cd",
            "national_banner_desc", norm_region("region_desc").alias("region_desc"), "postal_cd",
        )
    )


def store_scope(store_location: DataFrame) -> DataFrame:
    """Store number to its scope: region lower-cased, banner as the current record states it."""
    return current_location(store_location).select(
        "store_no", "store_physical_location_no",
        F.col("region_desc").alias("region"), F.col("national_banner_desc").alias("banner"),
    )


def current_product(product_dim: DataFrame) -> DataFrame:
    """The highest surrogate key per article number, columns unchanged."""
    cols = [c for c in product_dim.columns if c != "item_no"]
    latest = product_dim.groupBy("item_no").agg(
        F.max_by(F.struct(*cols), F.col("item_sk")).alias("p")
    )
    return latest.select("item_no", "p.*")


def correct_stores(
    store_location: DataFrame,
    corrections: DataFrame | None = None,
    excluded: Sequence[str] = (),
    remap: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert correction rows by surrogate key, drop excluded stores, remap store numbers."""
    out = store_location
    if corrections is not None:
        out = out.join(corrections.select("retail_outlet_location_sk"), "retail_outlet_location_sk", "left_anti")
        out = out.unionByName(corrections.select(*store_location.columns))
    if excluded:
        out = out.where(~F.col("store_no").isin(list(excluded)))
    if remap:
        out = out.withColumn("store_no", recode_values("store_no", remap, F.col("store_no")))
    return out


def enrich_transactions(
    txn_item: DataFrame, product_dim: DataFrame, store_location: DataFrame,
    *, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
) -> DataFrame:
    """Till lines in the window with product and store attributes (any key version)."""
    prod = product_dim.select("item_sk", "item_no", "lvl2_name")
    loc = store_location.select("retail_outlet_location_sk", "store_no", "national_banner_desc")
    return (
        txn_item.where(in_window("calendar_dt", start, end))
        .join(prod, "item_sk", "left")
        .join(loc, "retail_outlet_location_sk", "left")
        .select(
            "transaction_rk", "item_sk", "item_no", "lvl2_name", "retail_outlet_location_sk", "store_no",
            "national_banner_desc", "customer_sk", "item_qty", "selling_retail_amt", "calendar_dt",
            F.year("calendar_dt").alias("year"), F.month("calendar_dt").alias("month"),
        )
    )


def retail_calendar(fiscal_calendar: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Week key per date and region: fiscal year followed by the two-digit ad week.

    ``overrides`` (start_date, end_date, region_desc, year_wk) replaces the key
    within listed date ranges; it is a small rule table.
    """
    cal = fiscal_calendar.select(
        "calendar_dt", norm_region("region_desc").alias("region_desc"),
        F.concat(F.col("fiscal_year_no").cast("string"), F.lpad(F.col("ad_week_no").cast("string"), 2, "0")).alias("year_wk"),
    ).dropDuplicates(["calendar_dt", "region_desc"])
    if overrides is None:
        return cal
    o = overrides.select(
        F.col("start_date"), F.col("end_date"), norm_region("region_desc").alias("o_region"),
        F.col("year_wk").alias("o_year_wk"),
    )
    joined = cal.join(
        F.broadcast(o),
        (cal.region_desc == o.o_region) & cal.calendar_dt.between(o.start_date, o.end_date),
        "left",
    )
    return joined.select("calendar_dt", "region_desc", F.coalesce("o_year_wk", "year_wk").alias("year_wk"))


def normalized_rules(section_lookup: DataFrame) -> DataFrame:
    """Section rules keyed by normalised region and banner, one row per source name."""
    return (
        section_lookup.select(
            norm_region("region_desc").alias("r_region"), norm_banner("banner").alias("r_banner"),
            "section_name_src", "section_master", "department", "in_scope",
        )
        .groupBy("r_region", "r_banner", "section_name_src")
        .agg(
            F.min("section_master").alias("section_master"),
            F.min("department").alias("department"),
            F.min("in_scope").alias("in_scope"),
        )
    )


def attach_department(planogram: DataFrame, section_lookup: DataFrame) -> DataFrame:
    """Department of each scope-section from the rule table, in-scope rules only."""
    rules = (
        section_lookup.where("in_scope")
        .select(
            norm_region("region_desc").alias("r_region"), norm_banner("banner").alias("r_banner"),
            "section_master", F.col("department").alias("r_department"),
        )
        .groupBy("r_region", "r_banner", "section_master")
        .agg(F.min("r_department").alias("department"))
    )
    p = planogram.withColumn("_r", norm_region("region")).withColumn("_b", norm_banner("banner"))
    j = p.join(
        F.broadcast(rules),
        (p._r == rules.r_region) & (p._b == rules.r_banner) & (p.section_master == rules.section_master),
        "inner",
    )
    return j.select(*[p[c] for c in planogram.columns], rules.department)


def scope_filter(
    df: DataFrame,
    *, regions: Sequence[str] = (), banners: Sequence[str] = (), departments: Sequence[str] = (),
    sections: Sequence[str] = (),
) -> DataFrame:
    """Rows whose values are in every non-empty list; an empty result fails the job."""
    out = df
    for col, values in (("region", regions), ("banner", banners), ("department", departments),
                        ("section_master", sections)):
        if values:
            out = out.where(F.col(col).isin(list(values)))
    rows = out.select(F.count(F.lit(1))).scalar()
    return guard(out, rows == 0, "scope filter left no rows")


def normalize_feed(df: DataFrame, *, prefix: str = "", null_tokens: Sequence[str] = ("null", "nan", "none", "na", "")) -> DataFrame:
    """Clean a delivered feed: headers without punctuation, blanks as '_', lower case; null-like text as '0'.

    Text columns holding a null-like token (compared trimmed and lower-cased)
    become '0', as numeric feeds expect before casting.
    """
    import re

    def clean(name: str) -> str:
        bare = re.sub(r"[^0-9A-Za-z ]+", "", name).strip().lower()
        return prefix + re.sub(r" +", "_", bare)

    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if types[c] == "string":
            col = F.when(F.lower(F.trim(col)).isin(list(null_tokens)) | col.isNull(), F.lit("0")).otherwise(col)
        cols.append(col.alias(clean(c)))
    return df.select(*cols)
