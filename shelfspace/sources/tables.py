"""Declared schemas of the input tables and a reader that enforces them.

Every input is read with its declared ``StructType`` so that a drifting
feed fails at the scan instead of deep inside a job, and so that Spark
never has to infer a schema from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "txn_item": _schema(
        ("transaction_rk", L), ("item_sk", L), ("retail_outlet_location_sk", L), ("customer_sk", L),
        ("customer_card_sk", S), ("item_qty", D), ("item_weight", D),
        ("selling_retail_amt", T.DecimalType(12, 2)), ("selling_retail_price", T.DecimalType(10, 2)),
        ("calendar_dt", DATE), ("transaction_tm", S), ("promo_sales_ind_cd", S), ("region", S),
    ),
    "product_dim": _schema(
        ("item_sk", L), ("item_no", S), ("upc_no", S), ("item_name", S), ("item_eng_desc", S),
        ("item_frn_desc", S), ("lvl2_name", S), ("lvl3_name", S), ("lvl4_name", S), ("lvl5_name", S),
        ("lvl2_id", S), ("lvl3_id", S), ("lvl5_id", S), ("category_id", S), ("brand_eng_nm", S),
        ("item_uom_cd", S),
    ),
    "store_location": _schema(
        ("retail_outlet_location_sk", L), ("store_no", S), ("store_physical_location_no", S),
        ("active_status_cd", S), ("national_banner_cd", S), ("national_banner_desc", S),
        ("region_desc", S), ("postal_cd", S),
    ),
    "fiscal_calendar": _schema(
        ("calendar_dt", DATE), ("region_desc", S), ("fiscal_year_no", I), ("ad_week_no", I),
        ("fiscal_period_no", I), ("day_of_week_nm", S), ("holiday_flg", S),
    ),
    "unit_margin": _schema(("item_no", S), ("national_banner_desc", S), ("year_wk", S), ("e2e_margin", D)),
    "card_history": _schema(("customer_card_sk", S), ("customer_card_id", S), ("drop_modified_date", TS)),
    "pog_primary": _schema(
        ("retailer", S), ("retailer_name", S), ("store", S), ("store_name", S), ("status", S),
        ("section_name", S), ("upc", S), ("stockcode", S), ("long_description", S), ("uom", S),
        ("release_date", DATE), ("termination_date", DATE), ("publish_date", DATE), ("casepack", I),
        ("shelf_number", I), ("position", I), ("facings", I), ("capacity", I), ("height", D),
        ("depth", D), ("width", D), ("length_section_inches", D), ("length_section_feet", D),
    ),
    "pog_secondary": _schema(
        ("store", S), ("section_name", S), ("release_date", S), ("stockcode", S), ("facings", I),
        ("width", D), ("height", D), ("depth", D), ("shelf_number", I), ("length_section_inches", I),
    ),
    "store_profile": _schema(
        ("banner_key", S), ("store_physical_location_no", S), ("ban_no", S), ("ban_name", S),
        ("ban_desc", S), ("parent_desc", S), ("region", S), ("city", S), ("postal_cod", S),
        ("latitude", D), ("longitude", D), ("tot_wkly_sales", D), ("tot_sales_area", D),
        ("tot_gross_area", D),
        *[
            (f"{m}_{b}min", D)
            for b in (5, 10, 15)
            for m in ("pop_total", "households", "avg_hh_income", "share_age_65_plus",
                      "share_recent_movers", "share_french_speaking")
        ],
    ),
    "competitor_sites": _schema(
        ("bk", S), ("comp_banner_key", S), ("comp_parent_co", S), ("comp_banner_format", S),
        ("comp_ban_type", S), ("drive_time", S),
    ),
    "reviewed_clusters": _schema(
        ("region", S), ("banner", S), ("banner_key", S), ("store_physical_location_no", S),
        ("internal_cluster", S), ("external_cluster", S), ("merge_cluster", S),
    ),
    "section_lookup": _schema(
        ("region_desc", S), ("banner", S), ("section_name_src", S), ("section_master", S),
        ("department", S), ("in_scope", B),
    ),
    "supplier_item": _schema(("item_no", S), ("supplier_id", S), ("supplier_name", S), ("own_brand", B)),
    "space_request": _schema(
        ("region_desc", S), ("banner", S), ("section_master", S), ("supplier_id", S), ("own_brand", B), ("requested_share", D),
    ),
}

# Demographic measures of store_profile, one column per drive band.
DEMOGRAPHIC_COLUMNS = [f.name for f in SCHEMAS["store_profile"].fields if f.name.endswith("min")]
STORE_MEASURE_COLUMNS = ["tot_wkly_sales", "tot_sales_area", "tot_gross_area"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, root).txn_item``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
