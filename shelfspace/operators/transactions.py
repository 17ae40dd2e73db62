"""Till lines: keys, sections and per store-item sums.

Till lines are the one fact table that grows without bound. Every operator
here filters the window first (pushed to the Parquet scan), joins the small
versioned dimensions on their surrogate keys and aggregates before any
further join, so the shuffles carry reduced rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspace.functions import norm_region, safe_div
from shelfspace.operators.dimensions import WINDOW_END, WINDOW_START, in_window, retail_calendar

ANONYMOUS_CUSTOMER = 1
PROMO_CODES = ["B", "R"]


def keyed_lines(
    txn_item: DataFrame, store_location: DataFrame, product_dim: DataFrame,
    *, start: dt.date | None = WINDOW_START, end: dt.date | None = WINDOW_END,
) -> DataFrame:
    """Lines in the window with store number, physical store, banner and article number.

    The line's own region column is renamed ``line_region``.

    Store and product join on their surrogate keys, any version. Lines whose
    keys find nothing keep NULL attributes.
    """
    lines = txn_item
    if start is not None and end is not None:
        lines = lines.where(in_window("calendar_dt", start, end))
    loc = store_location.select(
        "retail_outlet_location_sk", "store_no", "store_physical_location_no",
        F.col("national_banner_desc").alias("line_banner"),
    )
    prod = product_dim.select("item_sk", "item_no")
    return (
        lines.withColumnRenamed("region", "line_region")
        .join(loc, "retail_outlet_location_sk", "left")
        .join(prod, "item_sk", "left")
    )


def sectioned_transactions(lines: DataFrame, planogram: DataFrame, *, keep_anonymous: bool = False) -> DataFrame:
    """Lines whose store and article sit on the clean planogram, with scope and section.

    Lines of the anonymous customer and lines without a product key are
    dropped unless ``keep_anonymous``; repeated lines stay repeated.
    """
    out = lines.where(F.col("item_sk").isNotNull())
    if not keep_anonymous:
        out = out.where(F.col("customer_sk") != ANONYMOUS_CUSTOMER)
    pg = planogram.select("store_no", "item_no", "region", "banner", "section_master")
    return out.join(pg, ["store_no", "item_no"], "inner")


def sales_and_margin(lines: DataFrame, fiscal_calendar: DataFrame, unit_margin: DataFrame) -> DataFrame:
    """Sales, margin and units per physical store and article.

    Each line's unit margin is the mean weekly margin of its article, banner
    and regional week; lines without one add nothing to margin and are counted.
    """
    weeks = retail_calendar(fiscal_calendar)
    margins = (
        unit_margin.where(F.col("e2e_margin").isNotNull())
        .groupBy("item_no", F.col("national_banner_desc").alias("line_banner"), "year_wk")
        .agg(F.avg("e2e_margin").alias("_unit_margin"))
    )
    l = lines.withColumn("_region", norm_region("line_region"))
    l = l.join(
        weeks.withColumnRenamed("region_desc", "_region"), ["calendar_dt", "_region"], "left"
    ).join(margins, ["item_no", "line_banner", "year_wk"], "left")
    return l.groupBy("store_physical_location_no", "item_no").agg(
        F.sum("selling_retail_amt").cast("decimal(38,2)").alias("sales"),
        F.sum(F.col("item_qty") * F.col("_unit_margin")).alias("margin"),
        F.sum("item_qty").alias("units"),
        F.count_if(F.col("_unit_margin").isNull()).alias("lines_without_margin"),
    )


def item_sales_by_store(lines: DataFrame) -> DataFrame:
    """Summed sales and units per store number and article."""
    return lines.groupBy("store_no", "item_no").agg(
        F.sum("selling_retail_amt").alias("sales"), F.sum("item_qty").alias("units")
    )


def selling_share(planogram: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of a store-section's planogram articles that sold in the window."""
    sold = item_sales_by_store(lines).select("store_no", "item_no", "sales")
    return (
        planogram.select("store_no", "section_master", "item_no")
        .join(sold, ["store_no", "item_no"], "left")
        .groupBy("store_no", "section_master")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("sales") > 0).alias("selling_items"),
        )
        .withColumn("selling_share", safe_div(F.col("selling_items").cast("double"), F.col("items")))
    )


def basket_kpis(lines: DataFrame) -> DataFrame:
    """Visits, units, sales, promotional measures and ratios per physical store."""
    promo = F.col("promo_sales_ind_cd").isin(PROMO_CODES)
    per_store = lines.groupBy("store_physical_location_no").agg(
        F.count_distinct("transaction_rk").alias("visits"),
        F.sum("item_qty").alias("units"),
        F.sum("selling_retail_amt").cast("decimal(38,2)").alias("sales"),
        F.sum(F.when(promo, F.col("selling_retail_amt"))).cast("decimal(38,2)").alias("promo_sales"),
        F.sum(F.when(promo, F.col("item_qty"))).alias("promo_units"),
    )
    total = per_store.select(F.sum("sales").alias("_t")).scalar()
    fill = {"promo_sales": 0, "promo_units": 0.0}
    s = per_store.fillna(fill)
    sales_d = F.col("sales").cast("double")
    return s.select(
        "store_physical_location_no", "visits", "units", "sales",
        F.col("promo_sales").cast("decimal(38,2)").alias("promo_sales"), "promo_units",
        safe_div(sales_d, F.col("visits")).alias("spend_per_visit"),
        safe_div(F.col("units"), F.col("visits")).alias("units_per_visit"),
        safe_div(sales_d, F.col("units")).alias("unit_price"),
        safe_div(F.col("promo_sales").cast("double"), sales_d).alias("promo_sales_share"),
        safe_div(F.col("promo_units"), F.col("units")).alias("promo_units_share"),
        safe_div(sales_d, total.cast("double")).alias("sales_share"),
    )
