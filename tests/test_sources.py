"""Readers, writers and generic projections: exact round trips and small known answers."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from shelfspace.operators import dimensions as dims
from shelfspace.sources import files


def test_parquet_round_trip_and_refusal_to_replace(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5), (2, None, 2.5)], "k int, s string, v double")
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    files.sink_parquet(df, target, partition_by=["k"])
    back = files.scan_parquet(spark, target).select("k", "s", "v")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        files.sink_parquet(df, target)
    with pytest.raises(Exception):
        files.sink_parquet(df.limit(0), os.path.join(os.path.dirname(target), "empty")).collect()


def test_csv_round_trip_with_declared_schema(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    df = spark.createDataFrame([(1, "Crème"), (2, "a,b"), (3, None)], schema)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    files.sink_csv(df, target)
    back = files.scan_delimited(spark, target, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert len([f for f in os.listdir(target) if f.endswith(".csv")]) == 1


def test_conform_schema_renames_and_casts_bad_values_to_null(spark):
    df = spark.createDataFrame([("1", "x", "keep"), ("oops", "y", "keep")], "a string, b string, c string")
    out = dims.conform_schema(df, [("a", "qty", "int"), ("b", "label", "string")])
    assert out.columns == ["qty", "label"]
    assert sorted(out.collect(), key=str) == sorted([(1, "x"), (None, "y")], key=str)
    assert dims.conform_schema(df, [("a", "qty", "int")], drop_others=False).columns == ["qty", "b", "c"]


def test_union_aligned_fills_missing_columns_and_rejects_type_conflicts(spark):
    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([(2,)], "k int")
    out = dims.union_aligned([a, b])
    assert sorted(out.collect(), key=str) == sorted([(1, "x"), (2, None)], key=str)
    with pytest.raises(TypeError):
        dims.union_aligned([a, spark.createDataFrame([("3",)], "k string")])


def test_correct_stores_upserts_excludes_and_remaps(spark):
    cols = "retail_outlet_location_sk long, store_no string, store_physical_location_no string, active_status_cd string, " \
           "national_banner_cd string, national_banner_desc string, region_desc string, postal_cd string"
    base = spark.createDataFrame([(1, "10", "p1", "A", "HM", "H", "north", "x"), (2, "20", "p2", "A", "HM", "H", "north", "y"),
                                  (3, "30", "p3", "A", "HM", "H", "north", "z")], cols)
    fix = spark.createDataFrame([(2, "20", "p2", "I", "HM", "H", "south", "y")], cols)
    out = dims.correct_stores(base, fix, excluded=["30"], remap={"10": "11"})
    got = {r["retail_outlet_location_sk"]: (r["store_no"], r["region_desc"]) for r in out.collect()}
    assert got == {1: ("11", "north"), 2: ("20", "south")}


def test_normalize_feed_cleans_headers_and_null_tokens(spark):
    df = spark.createDataFrame([(" NULL ", "5"), ("x", "na")], "`Pop. Total (5 min)` string, `HH Income` string")
    out = dims.normalize_feed(df, prefix="d_")
    assert out.columns == ["d_pop_total_5_min", "d_hh_income"]
    assert sorted(map(tuple, out.collect())) == [("0", "5"), ("x", "0")]


def test_regional_filter_reaches_the_scan_and_missing_regions_are_noticed(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([(1, " North"), (2, "north"), (3, "East"), (4, None), (2, "north")], "id int, region string").write.parquet(path)
    lines = spark.read.parquet(path)
    kept = files.scan_regional(lines, "region", ["NORTH"])
    assert sorted(r.id for r in kept.collect()) == [1, 2, 2]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(region, [ North,north])]" in plan
    assert files.scan_regional(lines, "region", []).count() == 5
    with pytest.raises(ValueError, match="south"):
        files.scan_regional(lines, "region", ["north", "south"])
