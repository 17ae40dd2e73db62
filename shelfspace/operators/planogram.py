"""Planogram preparation: from two raw feeds to one clean planogram.

The clean planogram has one row per store and article with its canonical
section, facings, width and section length. Every step is a join, an
aggregate or a window keyed by store, section or article, so the work
partitions by those keys and nothing is collected.

Steps, in the order the clean planogram applies them:

1. read each feed and derive the source section from the planogram name
2. choose the latest planogram version per store and source section
3. map source sections to canonical sections per scope (rule table)
4. fill missing second-feed facings from the most similar complete store
5. union the feeds, requiring disjoint stores; drop rows without facings
6. merge planograms of one store and canonical section, adding lengths
7. give each article one width and keep it only in its modal section
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspace.functions import empty_to_null, guard, norm_banner, norm_region, strip_leading_zeros
from shelfspace.operators.dimensions import normalized_rules, store_scope

# Whole words removed from first-feed section names.
SECTION_STOP_WORDS = ["the", "and", "more"]

# Second-feed names: a prefix 'SM', optional blanks, '-', optional blanks, the
# section, then a blank and the length number.
SECOND_FEED_SECTION_PATTERN = r"(?i)^SM *- *(.*?) +[0-9]"


def section_from_name(name: str | Column) -> Column:
    """Source section of a first-feed planogram name; NULL for names not kept.

    Names must start with a letter and contain a digit. The text before the
    first digit loses punctuation and stop words, then all blanks, and gets a
    capital first letter: 'THE ICE CREAM & MORE 7FT' gives 'Icecream'.
    """
    n = F.col(name) if isinstance(name, str) else name
    head = F.regexp_extract(n, r"^([^0-9]*)[0-9]", 1)
    words = F.lower(F.regexp_replace(head, r"[^A-Za-z0-9]+", " "))
    stop = "|".join(SECTION_STOP_WORDS)
    bare = F.regexp_replace(F.regexp_replace(words, rf"\b({stop})\b", ""), " ", "")
    cap = F.concat(F.upper(F.substring(bare, 1, 1)), F.substring(bare, 2, 1 << 20))
    kept = n.rlike(r"^[A-Za-z]") & n.rlike(r"[0-9]")
    return F.when(kept, empty_to_null(cap))


def section_names(pog_primary: DataFrame) -> DataFrame:
    """Distinct first-feed planogram names that yield a section, with that section."""
    return (
        pog_primary.select("section_name").distinct()
        .select("section_name", section_from_name("section_name").alias("section_src"))
        .where(F.col("section_src").isNotNull())
    )


def parse_feed_date(c: str | Column) -> Column:
    """``ddMMMyyyy`` text (month in any case) to a date; NULL when unparseable."""
    col = F.col(c) if isinstance(c, str) else c
    fixed = F.concat(F.substring(col, 1, 2), F.initcap(F.substring(col, 3, 3)), F.substring(col, 6, 4))
    return F.try_to_date(fixed, "ddMMMyyyy")


def clean_second_feed(pog_secondary: DataFrame) -> DataFrame:
    """Second feed with canonical article numbers, source section and typed dates."""
    return pog_secondary.select(
        "store", "section_name",
        empty_to_null(F.regexp_extract("section_name", SECOND_FEED_SECTION_PATTERN, 1)).alias("section_src"),
        strip_leading_zeros("stockcode").alias("item_no"),
        parse_feed_date("release_date").alias("release_date"),
        "facings", "width", "length_section_inches",
    )


def primary_rows(pog_primary: DataFrame) -> DataFrame:
    """Released first-feed rows in the common row shape."""
    return pog_primary.where(F.col("status") == "Released").select(
        "store", "section_name", section_from_name("section_name").alias("section_src"),
        strip_leading_zeros("stockcode").alias("item_no"), "release_date", "facings",
        "width", F.col("length_section_inches").cast("double").alias("length_section_inches"), "casepack",
    )


def secondary_rows(pog_secondary: DataFrame) -> DataFrame:
    """Second-feed rows in the common row shape."""
    return clean_second_feed(pog_secondary).select(
        "store", "section_name", "section_src", "item_no", "release_date", "facings", "width",
        F.col("length_section_inches").cast("double").alias("length_section_inches"),
        F.lit(None).cast("int").alias("casepack"),
    )


def latest_planogram(rows: DataFrame, *, dummy_stores: Sequence[str] = ()) -> DataFrame:
    """One planogram version per store and source section, then one row per store and article.

    A version is a planogram name. The latest release date wins, then the
    most distinct articles, then the first name in binary order. An article
    left under several sections keeps the first section; repeated rows keep
    the largest facings.
    """
    rows = rows.where(F.col("section_src").isNotNull())
    if dummy_stores:
        rows = rows.where(~F.col("store").isin(list(dummy_stores)))
    versions = rows.groupBy("store", "section_src", "section_name").agg(
        F.max("release_date").alias("_rd"), F.count_distinct("item_no").alias("_n")
    )
    pick = Window.partitionBy("store", "section_src").orderBy(
        F.col("_rd").desc_nulls_last(), F.col("_n").desc(), F.col("section_name").asc()
    )
    chosen = versions.withColumn("_rn", F.row_number().over(pick)).where("_rn = 1").select(
        "store", "section_src", "section_name"
    )
    kept = rows.join(chosen, ["store", "section_src", "section_name"], "left_semi")
    one = Window.partitionBy("store", "item_no").orderBy(
        F.col("section_src").asc(), F.col("facings").desc_nulls_last(), F.col("width").desc_nulls_last()
    )
    return kept.withColumn("_rn", F.row_number().over(one)).where("_rn = 1").drop("_rn")


def with_scope(rows: DataFrame, store_location: DataFrame) -> DataFrame:
    """Attach each planogram store's scope from its current store record; unknown stores drop out."""
    scope = store_scope(store_location).select(F.col("store_no").alias("store"), "region", "banner")
    return rows.join(scope, "store", "inner")


def _match_rules(rows: DataFrame, section_lookup: DataFrame) -> DataFrame:
    rules = normalized_rules(section_lookup)
    r = rows.withColumn("_r", norm_region("region")).withColumn("_b", norm_banner("banner"))
    return r.join(
        F.broadcast(rules),
        (r._r == rules.r_region) & (r._b == rules.r_banner) & (r.section_src == rules.section_name_src),
        "left",
    ).select(
        *[r[c] for c in rows.columns],
        rules.section_master.alias("rule_section"), rules.in_scope.alias("rule_in_scope"),
    )


def _unmapped_shares(store_sections: DataFrame) -> tuple[Column, Column]:
    """Scalar subqueries: unmapped share of store-sections and of distinct sections."""
    ss = store_sections.select(
        F.avg(F.col("rule_section").isNull().cast("double"))
    ).scalar()
    sections = store_sections.groupBy("region", "banner", "section_src").agg(
        F.max(F.col("rule_section").isNull().cast("int")).alias("_u")
    )
    sec = sections.select(F.avg(F.col("_u").cast("double"))).scalar()
    return ss, sec


def translate_sections(rows: DataFrame, section_lookup: DataFrame, *, limit: float = 0.01) -> DataFrame:
    """Second-feed source sections to canonical ones, per store and source section.

    Fails when unmapped distinct sections or unmapped store-sections exceed ``limit``.
    """
    ss = (
        _match_rules(rows.select("store", "region", "banner", "section_src").distinct(), section_lookup)
    )
    ss_share, sec_share = _unmapped_shares(ss)
    out = ss.select(
        "store", "section_src", F.col("rule_section").alias("section_master"),
        F.col("rule_in_scope").alias("in_scope"),
    )
    return guard(out, (ss_share > limit) | (sec_share > limit),
                 f"more than {limit:.0%} of second-feed sections are untranslated")


def override_sections(
    rows: DataFrame, section_lookup: DataFrame, *, store_section_limit: float = 0.15, section_limit: float = 0.70,
) -> DataFrame:
    """First-feed source sections renamed per scope; excluded ones dropped.

    Unmatched sections keep their source name. Fails when unmapped
    store-sections or distinct sections exceed their limits.
    """
    ss = _match_rules(rows.select("store", "region", "banner", "section_src").distinct(), section_lookup)
    ss_share, sec_share = _unmapped_shares(ss)
    out = ss.where(F.coalesce(F.col("rule_in_scope"), F.lit(True))).select(
        "store", "section_src", F.coalesce("rule_section", "section_src").alias("section_master"),
        F.col("rule_section").isNotNull().alias("mapped"),
    )
    return guard(out, (ss_share > store_section_limit) | (sec_share > section_limit),
                 "too many first-feed store-sections or sections have no section rule")


def map_sections(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply a store-section mapping; unmatched sections keep their source name."""
    m = mapping.select("store", "section_src", F.col("section_master").alias("_sm"),
                       F.coalesce(F.col("in_scope") if "in_scope" in mapping.columns else F.lit(True),
                                  F.lit(True)).alias("_keep"))
    return (
        rows.join(m, ["store", "section_src"], "inner")
        .where("_keep")
        .withColumn("section_master", F.coalesce("_sm", "section_src"))
        .drop("_sm", "_keep")
    )


def impute_facings(rows: DataFrame) -> DataFrame:
    """Fill NULL facings from the most similar complete store with the same planogram name.

    Donors are other stores whose planogram under that name has no NULL
    facings. The donor shares the most articles, then has the smallest summed
    absolute facing difference over shared articles, then the smallest store
    number. Stores with the same articles and facings form a class and are
    compared once, as its smallest store, however many use a planogram.
    """
    base = rows.select("store", "section_name", "item_no", "facings")
    pog = ["section_name", "store"]
    classes = base.groupBy(*pog).agg(
        F.bool_and(F.col("facings").isNotNull()).alias("_complete"), F.sort_array(F.collect_list(F.struct("item_no", "facings"))).alias("_pattern"),
    ).select(*pog, "_complete", F.min("store").over(Window.partitionBy("section_name", "_pattern")).alias("_class"))
    firsts = classes.where("store = _class")
    donors = base.join(firsts.where("_complete"), pog, "left_semi").select(
        "section_name", F.col("store").alias("donor_store"), "item_no", F.col("facings").alias("_fd")
    )
    recipients = base.join(firsts.where("not _complete"), pog, "left_semi")
    overlap = (
        recipients.join(donors, ["section_name", "item_no"], "inner")
        .groupBy("section_name", F.col("store").alias("_class"), "donor_store")
        .agg(
            F.count(F.lit(1)).alias("_common"),
            F.coalesce(F.sum(F.abs(F.col("facings") - F.col("_fd"))), F.lit(0)).alias("_diff"),
        )
    )
    best = overlap.groupBy("section_name", "_class").agg(
        F.min(F.struct((-F.col("_common")).alias("c"), "_diff", "donor_store")).alias("_best")
    ).select("section_name", "_class", "_best.donor_store")
    filled = (
        rows.join(classes.where("not _complete").join(best, ["section_name", "_class"]).select(*pog, "donor_store"), pog, "left")
        .join(donors, ["section_name", "donor_store", "item_no"], "left")
    )
    imputed = F.col("facings").isNull() & F.col("_fd").isNotNull()
    return filled.select(
        *[c for c in rows.columns if c != "facings"],
        F.coalesce("facings", "_fd").alias("facings"),
        imputed.alias("imputed"),
        F.when(imputed, F.col("donor_store")).alias("donor_store"),
    )


def merge_feeds(primary: DataFrame, secondary: DataFrame, *, carry: Sequence[str] = ()) -> DataFrame:
    """Both feeds in one schema with a source tag; stores must be disjoint.

    Rows without facings are dropped; repeated rows stay. ``carry`` names
    further columns both inputs hold.
    """
    cols = ["store", "section_name", "item_no", "release_date", "facings", "width", "length_section_inches", *carry]
    p = primary.select(*cols, F.lit("primary").alias("feed"))
    s = secondary.select(*cols, F.lit("secondary").alias("feed"))
    shared = (
        p.select("store").distinct().join(s.select("store").distinct(), "store", "inner")
        .select(F.count(F.lit(1))).scalar()
    )
    out = p.unionByName(s).where(F.col("facings").isNotNull())
    return guard(out, shared > 0, "a store appears in both planogram feeds")


def consistent_widths(pog_primary: DataFrame, pog_secondary: DataFrame) -> DataFrame:
    """Each article's largest width over all planogram rows, rounded half up to 2 places."""
    p = pog_primary.where(F.col("status") == "Released").select(
        strip_leading_zeros("stockcode").alias("item_no"), "width"
    )
    s = pog_secondary.select(strip_leading_zeros("stockcode").alias("item_no"), "width")
    return p.unionByName(s).groupBy("item_no").agg(F.round(F.max("width"), 2).alias("width"))


def modal_section(rows: DataFrame) -> DataFrame:
    """Each article's section with the most stores in its scope; ties to the first name."""
    counts = rows.groupBy("region", "banner", "item_no", "section_master").agg(
        F.count_distinct("store").alias("stores")
    )
    w = Window.partitionBy("region", "banner", "item_no").orderBy(F.col("stores").desc(), F.col("section_master").asc())
    return counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def combine_planograms(rows: DataFrame) -> DataFrame:
    """One planogram per store and canonical section: names joined, lengths added.

    A merge whose planograms share an article is dropped.
    """
    per_pog = rows.groupBy("store", "section_master", "section_name").agg(
        F.max("length_section_inches").alias("_len"),
    )
    lengths = per_pog.groupBy("store", "section_master").agg(
        F.sort_array(F.collect_list("section_name")).alias("planogram_names"),
        F.count(F.lit(1)).cast("int").alias("n_planograms"),
        F.sum("_len").cast("double").alias("section_length_in"),
    )
    overlap = rows.groupBy("store", "section_master").agg(
        (F.count("item_no") > F.count_distinct("item_no")).alias("_shared")
    )
    return lengths.join(overlap.where(~F.col("_shared")), ["store", "section_master"], "left_semi")


def primary_latest(pog_primary: DataFrame, store_location: DataFrame, *, dummy_stores: Sequence[str] = ()) -> DataFrame:
    """First-feed rows of the chosen planogram versions, with their store's scope."""
    return with_scope(latest_planogram(primary_rows(pog_primary), dummy_stores=dummy_stores), store_location)


def secondary_latest(pog_secondary: DataFrame, store_location: DataFrame, *, dummy_stores: Sequence[str] = ()) -> DataFrame:
    """Second-feed rows of the chosen versions with imputed facings and their store's scope."""
    s = latest_planogram(secondary_rows(pog_secondary), dummy_stores=dummy_stores)
    return with_scope(impute_facings(s), store_location)


def mapped_rows(primary: DataFrame, secondary: DataFrame, section_lookup: DataFrame) -> DataFrame:
    """Both feeds mapped to canonical sections and merged, rows without facings dropped."""
    p = map_sections(primary, override_sections(primary, section_lookup))
    s = map_sections(secondary, translate_sections(secondary, section_lookup))
    return merge_feeds(p, s, carry=("section_src", "section_master", "region", "banner"))


def assemble_clean_planogram(rows: DataFrame, widths: DataFrame) -> DataFrame:
    """Merge planograms per store-section, keep modal sections and attach widths."""
    sections = combine_planograms(rows)
    modal = modal_section(rows).select("region", "banner", "item_no", "section_master")
    return (
        rows.drop("width").join(modal, ["region", "banner", "item_no", "section_master"], "left_semi")
        .join(sections.select("store", "section_master", "section_length_in"), ["store", "section_master"], "inner")
        .join(widths, "item_no", "left")
        .select(
            F.col("store").alias("store_no"), "region", "banner", "section_master", "item_no",
            F.col("facings").cast("int").alias("facings"), "width", "section_length_in", "feed",
        )
    )


def clean_planograms(pog_primary: DataFrame, pog_secondary: DataFrame, store_location: DataFrame,
                     section_lookup: DataFrame, *, dummy_stores: Sequence[str] = ()) -> DataFrame:
    """The clean planogram: one row per store and article.

    Columns: store_no, region, banner, section_master, item_no, facings,
    width, section_length_in, feed. ``shelfspace.plans`` runs the same steps
    with the intermediate tables written out once.
    """
    rows = mapped_rows(
        primary_latest(pog_primary, store_location, dummy_stores=dummy_stores),
        secondary_latest(pog_secondary, store_location, dummy_stores=dummy_stores),
        section_lookup,
    )
    return assemble_clean_planogram(rows, consistent_widths(pog_primary, pog_secondary))


def case_pack_and_product(planogram: DataFrame, pog_primary: DataFrame, product: DataFrame) -> DataFrame:
    """Case pack, barcode and unit of measure for every clean planogram row.

    First-feed stores take the case pack of their own chosen row; second-feed
    stores take the article's most frequent first-feed case pack (ties to the
    smallest), counted over rows of every status. ``product`` is the current product view.
    """
    own = latest_planogram(primary_rows(pog_primary)).select(
        F.col("store").alias("store_no"), "item_no", F.col("casepack").alias("_own")
    )
    freq = (
        pog_primary.select(strip_leading_zeros("stockcode").alias("item_no"), "casepack").where(F.col("casepack").isNotNull())
        .groupBy("item_no", "casepack").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_rn", F.row_number().over(
            Window.partitionBy("item_no").orderBy(F.col("_n").desc(), F.col("casepack").asc())))
        .where("_rn = 1").select("item_no", F.col("casepack").alias("_mode"))
    )
    return (
        planogram.select("store_no", "item_no", "feed")
        .join(own, ["store_no", "item_no"], "left")
        .join(freq, "item_no", "left")
        .join(product.select("item_no", "upc_no", "item_uom_cd"), "item_no", "left")
        .select(
            "store_no", "item_no",
            F.when(F.col("feed") == "primary", F.col("_own")).otherwise(F.col("_mode")).cast("int").alias("casepack"),
            "upc_no", "item_uom_cd",
        )
    )
