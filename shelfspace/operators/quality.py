"""Data-quality reports: duplicate keys, missing values, lookup coverage, contracts.

Each report is one lazy aggregate over the table (a single pass of
conditional counts) rather than one job per assertion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspace.functions import is_missing, safe_div


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once, with ``dup_count`` = rows sharing the key."""
    w = Window.partitionBy(*keys)
    return df.withColumn("dup_count", F.count(F.lit(1)).over(w)).where("dup_count > 1")


def key_errors(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """(table, key, reason, rows) for keys of ``df`` that are incomplete or occur more than once."""
    missing = F.concat(*keys).isNull()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(missing | (F.col("rows") > 1)).select(
        F.lit(table).alias("table"), F.to_json(F.struct(*keys)).alias("key"),
        F.when(missing, "missing").otherwise("repeated").alias("reason"), "rows")


def latest_card_duplicates(card_history: DataFrame) -> DataFrame:
    """Card records at each card's latest modification time whose (card, time) key repeats."""
    latest = card_history.withColumn(
        "_max", F.max("drop_modified_date").over(Window.partitionBy("customer_card_sk"))
    ).where(F.col("drop_modified_date") == F.col("_max")).drop("_max")
    return duplicate_keys(latest, ["customer_card_sk", "drop_modified_date"]).select(
        "customer_card_sk", "drop_modified_date", "customer_card_id", "dup_count"
    )


def invalid_values(df: DataFrame) -> DataFrame:
    """Per column: rows, missing rows (NULL, NaN, blank or null-like text) and the valid percentage."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(c, types[c])).alias(f"m_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    stacked = one.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing"))
            for i, c in enumerate(df.columns)
        ])).alias("s"),
    )
    return stacked.select(
        "s.column_name", F.col("_rows").alias("rows"), "s.missing",
        safe_div(100.0 * (F.col("_rows") - F.col("s.missing")), F.col("_rows")).alias("valid_pct"),
    )


def lookup_coverage(facts: DataFrame, lookup: DataFrame, key: str, *, threshold: float = 0.01) -> DataFrame:
    """Share of fact rows whose key is NULL or finds no lookup row; passes at or below ``threshold``."""
    keys = lookup.select(F.col(key).alias("_k"), F.lit(True).alias("_hit")).distinct()
    j = facts.select(key).join(keys, facts[key] == keys["_k"], "left")
    return j.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_hit").isNull()).alias("unmatched"),
    ).select(
        "lines", "unmatched", safe_div(F.col("unmatched").cast("double"), F.col("lines")).alias("miss_rate"),
    ).withColumn("passed", F.coalesce(F.col("miss_rate") <= threshold, F.lit(True)))


def contract_report(
    df: DataFrame, *, key: Sequence[str] = (), not_null: Sequence[str] = (),
    patterns: Mapping[str, str] | None = None, min_rows: int = 1,
) -> DataFrame:
    """One row per rule with the rows breaking it; all rules are checked in one pass.

    For the key rule every row sharing a repeated key fails; NULL never
    breaks a pattern rule; the row-count rule fails with 1.
    """
    patterns = dict(patterns or {})
    d = df
    if key:
        d = d.withColumn("_kc", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    if key:
        names.append(f"unique:{','.join(key)}")
        aggs.append(F.count_if(F.col("_kc") > 1).alias(f"r{len(names) - 1}"))
    for c in not_null:
        names.append(f"not_null:{c}")
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"r{len(names) - 1}"))
    for c, p in patterns.items():
        names.append(f"pattern:{c}")
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(p)).alias(f"r{len(names) - 1}"))
    one = d.agg(*aggs)
    rules = [F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").cast("bigint").alias("failing")) for i, n in enumerate(names)]
    rules.append(F.struct(F.lit(f"min_rows:{min_rows}").alias("rule"),
                          F.when(F.col("_rows") >= min_rows, 0).otherwise(1).cast("bigint").alias("failing")))
    return one.select(F.explode(F.array(*rules)).alias("s")).select(
        "s.rule", "s.failing", (F.col("s.failing") == 0).alias("passed")
    )


def entity_consistency(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Key values present in at least one but not all tables, with the sorted table names holding them."""
    tagged = None
    for name, df in tables.items():
        t = df.select(F.trim(F.col(key)).alias(key)).where(F.col(key).isNotNull()).distinct().withColumn("_t", F.lit(name))
        tagged = t if tagged is None else tagged.unionByName(t)
    return (
        tagged.groupBy(key).agg(F.sort_array(F.collect_set("_t")).alias("present_in"))
        .where(F.size("present_in") < len(tables))
    )


def replication_check(df: DataFrame, group: str, member: str, payload: Sequence[str]) -> DataFrame:
    """Per group: distinct payloads times distinct members must equal the row count."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*payload)).alias("payloads"),
        F.count_distinct(member).alias("members"),
    ).withColumn("passed", F.col("payloads") * F.col("members") == F.col("rows"))


def entity_counts(lines: DataFrame, *, example_count: int = 5) -> DataFrame:
    """Lines and distinct stores, items and customers overall, per region and per scope.

    Lines are first reduced to the distinct stores, items and customers of each
    scope, which executors do before the shuffle; only those keys are counted
    again for regions and overall. Examples are the smallest item keys per
    level, found by a ranked window over distinct keys, so no level ever
    collects more than ``example_count`` values.
    """
    scope, entities = ["region", "banner"], ["store_no", "item_sk", "customer_sk"]
    keys = lines.groupingSets([[*scope, e] for e in entities], *scope, *entities).agg(
        F.count(F.lit(1)).alias("lines"), F.grouping("store_no").alias("_other"))
    distinct = [*entities, "_other"]
    levels = keys.groupingSets([[*scope, *distinct], ["region", *distinct], distinct], *scope, *distinct).agg(
        F.sum("lines").alias("lines"), (F.grouping("region") + F.grouping("banner")).alias("_gid"))
    # A row has the key of one entity and null for the others; every line is in one row with a store.
    g = levels.groupBy("_gid", *scope).agg(
        F.sum(F.when(F.col("_other") == 0, F.col("lines"))).alias("lines"),
        F.count("store_no").alias("stores"), F.count("item_sk").alias("items"), F.count("customer_sk").alias("customers"))
    level = F.when(F.col("_gid") == 0, "scope").when(F.col("_gid") == 1, "region").otherwise("overall")
    counts = g.select(level.alias("level"), "region", "banner", "lines", "stores", "items", "customers")
    items = lines.where(F.col("item_sk").isNotNull()).select("region", "banner", "item_sk").distinct()
    item_levels = (
        items.select(F.lit("scope").alias("level"), "region", "banner", "item_sk")
        .unionByName(items.select(F.lit("region").alias("level"), "region", F.lit(None).cast("string").alias("banner"), "item_sk"))
        .unionByName(items.select(F.lit("overall").alias("level"), F.lit(None).cast("string").alias("region"),
                                 F.lit(None).cast("string").alias("banner"), "item_sk"))
        .distinct()
    )
    w = Window.partitionBy("level", "region", "banner").orderBy("item_sk")
    examples = (
        item_levels.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= example_count)
        .groupBy("level", "region", "banner")
        .agg(F.sort_array(F.collect_list("item_sk")).alias("examples"))
    )
    return counts.join(
        examples,
        (counts.level == examples.level) & counts.region.eqNullSafe(examples.region)
        & counts.banner.eqNullSafe(examples.banner),
        "left",
    ).select(counts["*"], examples.examples)
