"""Need states: groups of substitutable articles within a scope and section.

Two articles are substitutes when one card customer bought both, in
different baskets. The pair build reduces lines to distinct customer, basket
and article first, then to one row per customer and section with each article's
first and last basket. Pairs are formed within such a row, so none are shuffled.

Embeddings are trained per scope and section on pair counts (bounded by the
section's vocabulary, not by its customers) with ``applyInPandas``; a Ward
tree over them gives the need states.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspace.functions import cosine
from shelfspace.operators.hierarchy import cut_dynamic_vectors, cut_k, ward_of_vectors

SECTION = ["region", "banner", "section_master"]
UNLINKED_CARD_ID = "-2"


def latest_cards(card_history: DataFrame) -> DataFrame:
    """Distinct (card key, customer id) of each card's latest records, unlinked ids dropped.

    The stored card key carries a one-letter prefix that till lines lack.
    """
    latest = card_history.withColumn(
        "_max", F.max("drop_modified_date").over(Window.partitionBy("customer_card_sk"))
    ).where(F.col("drop_modified_date") == F.col("_max"))
    return (
        latest.select(F.substring("customer_card_sk", 2, 1 << 20).alias("card_key"), "customer_card_id")
        .where(F.col("customer_card_id") != UNLINKED_CARD_ID)
        .distinct()
    )


def resolve_customers(sectioned_lines: DataFrame, card_history: DataFrame) -> DataFrame:
    """Distinct (scope, section, customer, basket, article) rows of card customers.

    A customer's rows lie in one partition, so ``count_visits`` moves nothing again.
    """
    cards = latest_cards(card_history)
    return (
        sectioned_lines.join(cards, sectioned_lines.customer_card_sk == cards.card_key, "inner")
        .select(*SECTION, "customer_card_id", "transaction_rk", "item_no")
        .repartition("customer_card_id").distinct()
    )


def count_visits(rows: DataFrame) -> DataFrame:
    """Rows with ``visits``, the number of different baskets of their customer."""
    customer, basket = Window.partitionBy("customer_card_id"), F.col("transaction_rk")
    starts = basket.isNotNull() & ~basket.eqNullSafe(F.lag(basket).over(customer.orderBy(basket)))
    return rows.withColumn("_starts", starts).withColumn("visits", F.count_if("_starts").over(customer)).drop("_starts")


def support_filters(rows: DataFrame, *, visits: int = 2, buyers: int = 0) -> tuple[DataFrame, DataFrame]:
    """Keep customers with more than ``visits`` baskets, then articles with more than ``buyers`` customers.

    Both counts run over the whole input; ``rows`` may come from ``count_visits``.
    Returns (after the visit filter, after both).
    """
    counted = rows if "visits" in rows.columns else count_visits(rows)
    after_visits = counted.where(F.col("customer_card_id").isNotNull() & (F.col("visits") > visits)).drop("visits")
    if buyers < 1:  # every article left has a customer
        return after_visits, after_visits.where(F.col("item_no").isNotNull())
    popular = (
        after_visits.groupBy("item_no").agg(F.count_distinct("customer_card_id").alias("_b"))
        .where(F.col("_b") > buyers).select("item_no")
    )
    return after_visits, after_visits.join(popular, "item_no", "left_semi")


def customer_articles(rows: DataFrame) -> DataFrame:
    """One row per customer and section with its different ``articles``, each with its first and last basket."""
    keys = [*SECTION, "customer_card_id"]
    return (
        rows.select(*keys, "item_no", "transaction_rk").dropna(subset=[*keys, "item_no"]).repartition(*keys)
        .groupBy(*keys, "item_no").agg(F.min("transaction_rk").alias("first"), F.max("transaction_rk").alias("last"))
        .groupBy(*keys).agg(F.collect_list(F.struct("item_no", "first", "last")).alias("articles"))
    )


def substitute_pairs(rows: DataFrame) -> DataFrame:
    """Ordered pairs of different articles one customer bought in different baskets.

    A pair fails only when both articles occur in exactly one basket, the
    same one; so each customer-article is reduced to its first and last basket.
    ``rows`` may come from ``customer_articles``.
    """
    own = rows if "articles" in rows.columns else customer_articles(rows)
    keys = [*SECTION, "customer_card_id"]
    pairs = own.where(F.size("articles") > 1).select(*keys, "articles", F.explode("articles").alias("a")).select(
        *keys, "a", F.explode("articles").alias("b"))
    same_single = (F.col("a.first") == F.col("a.last")) & (F.col("b.first") == F.col("b.last")) & (F.col("a.first") == F.col("b.first"))
    return pairs.where((F.col("a.item_no") != F.col("b.item_no")) & ~same_single).select(
        *keys, F.col("a.item_no").alias("item_a"), F.col("b.item_no").alias("item_b"))


def item_attrition(stages: Sequence[tuple[str, DataFrame]], final_pairs: DataFrame, start: DataFrame) -> DataFrame:
    """Articles present at the start but missing from the final pairs, with the first stage that lost them.

    ``stages`` lists (reason, rows) in order; each rows frame holds the
    section keys and ``item_no``.
    """
    base = start.select(*SECTION, "item_no").distinct()
    reasons = None
    presence = base
    for i, (reason, df) in enumerate([*stages, ("pairing", final_pairs.select(*SECTION, F.col("item_a").alias("item_no")))]):
        flag = df.select(*SECTION, "item_no").distinct().withColumn(f"_p{i}", F.lit(True))
        presence = presence.join(flag, [*SECTION, "item_no"], "left")
        cond = F.col(f"_p{i}").isNull()
        reasons = F.when(cond, F.lit(reason)) if reasons is None else reasons.when(cond, F.lit(reason))
    last = len(stages)
    return presence.where(F.col(f"_p{last}").isNull()).select(*SECTION, "item_no", reasons.alias("reason"))


def training_pairs(pairs: DataFrame, *, min_items: int = 9, deny: Sequence[str] = (),
                   both_orders: bool = False) -> tuple[DataFrame, DataFrame]:
    """One unordered pair per customer; sections too small or denied are set aside.

    With ``both_orders``, ``pairs`` hold each pair once in either order, as from
    ``substitute_pairs``; one of the two is then kept without a shuffle.
    Returns (pairs kept, excluded sections with a reason).
    """
    unordered = (pairs.where(F.col("item_a") < F.col("item_b")) if both_orders else pairs).select(
        *SECTION, "customer_card_id",
        F.least("item_a", "item_b").alias("item_lo"), F.greatest("item_a", "item_b").alias("item_hi"),
    )
    if not both_orders:
        unordered = unordered.distinct()
    items = unordered.select(*SECTION, F.explode(F.array("item_lo", "item_hi")).alias("item_no")).distinct()
    sizes = items.groupBy(*SECTION).agg(F.count(F.lit(1)).alias("items"))
    reason = (
        F.when(F.col("section_master").isin(list(deny)) if deny else F.lit(False), F.lit("denied"))
        .when(F.col("items") < min_items, F.lit("few_items"))
    )
    excluded = sizes.withColumn("reason", reason).where(F.col("reason").isNotNull())
    # Sections are few, pairs are many.
    kept = unordered.join(F.broadcast(excluded.select(*SECTION)), SECTION, "left_anti")
    return kept, excluded


def item_vocabulary(pairs: DataFrame) -> DataFrame:
    """Articles of a section numbered 1.. by falling pair frequency (0 stays reserved)."""
    counts = (
        pairs.select(*SECTION, F.explode(F.array("item_lo", "item_hi")).alias("item_no"))
        .groupBy(*SECTION, "item_no").agg(F.count(F.lit(1)).alias("pairs"))
    )
    w = Window.partitionBy(*SECTION).orderBy(F.col("pairs").desc(), F.col("item_no").asc())
    return counts.withColumn("item_index", F.row_number().over(w).cast("int"))


def _unit_hash(*cols: Column) -> Column:
    """A deterministic number in [0, 1) from the given columns."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def training_samples(pairs: DataFrame, vocabulary: DataFrame, *, max_pairs: int = 50,
                     negatives: int = 5, seed: int = 7, draws: int = 40) -> DataFrame:
    """Up to ``max_pairs`` pairs per customer, each with distinct negatives drawn log-uniformly.

    Sampling is hash-driven, so the same input gives the same sample on any
    cluster. A negative index k in 1..V has probability
    log((k+1)/k)/log(V+1) (inverse CDF of a uniform draw). Repeated draws are
    skipped. Where ``draws`` of them give too few, mostly in small vocabularies,
    the other indices follow in the order of exponential keys with the same
    weights, so only a vocabulary without enough articles gives fewer.
    """
    w = Window.partitionBy(*SECTION, "customer_card_id").orderBy(
        _unit_hash(F.lit(seed), "customer_card_id", "item_lo", "item_hi"), "item_lo", "item_hi"
    )
    chosen = pairs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_pairs)
    vocab_size = vocabulary.groupBy(*SECTION).agg(F.max("item_index").alias("_v"))
    idx = vocabulary.select(*SECTION, F.col("item_no").alias("item_hi"), F.col("item_index").alias("_hi_idx"))
    j = chosen.join(vocab_size, SECTION).join(idx, [*SECTION, "item_hi"], "left")

    def draw(i: Column) -> Column:
        u = _unit_hash(F.lit(seed), "customer_card_id", "item_lo", "item_hi", i)
        return F.floor(F.exp(u * F.log(F.col("_v") + 1.0))).cast("int")

    cands = F.transform(F.sequence(F.lit(0), F.lit(draws - 1)), draw)
    drawn = F.array_distinct(F.filter(cands, lambda x: (x != F.col("_hi_idx")) & (x >= 1) & (x <= F.col("_v"))))

    def wait(k: Column) -> Column:
        u = _unit_hash(F.lit(seed + 1), "customer_card_id", "item_lo", "item_hi", k)
        return F.struct((-F.log(1.0 - u) / F.log((k + 1) / k)).alias("wait"), k.alias("index"))

    others = F.filter(F.sequence(F.lit(1), F.col("_v")), lambda k: k != F.col("_hi_idx"))
    ranked = F.array_sort(F.transform(others, wait))["index"]
    j = j.withColumn("_drawn", drawn)
    enough = F.size("_drawn") >= negatives
    negs = F.slice(F.when(enough, F.col("_drawn")).otherwise(F.array_distinct(F.concat("_drawn", ranked))), 1, negatives)
    return j.select(*SECTION, "customer_card_id", F.col("item_lo").alias("target"), F.col("item_hi").alias("context"),
                    negs.alias("negative_indices"))


EMBED_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("banner", T.StringType()),
    T.StructField("section_master", T.StringType()), T.StructField("item_no", T.StringType()),
    T.StructField("vector", T.ArrayType(T.DoubleType())), T.StructField("error", T.StringType()),
])


def train_skipgram(counts: pd.DataFrame, dim: int, epochs: int, negatives: int, lr: float, seed: int,
                   batch: int = 1024) -> tuple[list[str], np.ndarray]:
    """Skip-gram with negative sampling on weighted pairs (both directions), plain numpy SGD."""
    items = sorted(set(counts["item_lo"]).union(counts["item_hi"]))
    pos = {x: i for i, x in enumerate(items)}
    a = counts["item_lo"].map(pos).to_numpy()
    b = counts["item_hi"].map(pos).to_numpy()
    wgt = counts["n"].to_numpy(dtype=float)
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    weight = np.concatenate([wgt, wgt])
    weight = weight / weight.max()
    rng = np.random.default_rng(seed)
    n = len(items)
    w_in = (rng.random((n, dim)) - 0.5) / dim
    w_out = np.zeros((n, dim))
    freq = np.bincount(src, weights=weight, minlength=n) ** 0.75
    p_neg = freq / freq.sum()
    for _ in range(epochs):
        order = rng.permutation(len(src))
        for start in range(0, len(order), batch):
            idx = order[start:start + batch]
            s, t, wt = src[idx], dst[idx], weight[idx]
            neg = rng.choice(n, size=(len(idx), negatives), p=p_neg)
            vs = w_in[s]
            ctx = np.concatenate([t[:, None], neg], axis=1)
            vo = w_out[ctx]
            score = np.einsum("bd,bkd->bk", vs, vo)
            label = np.zeros_like(score)
            label[:, 0] = 1.0
            g = (label - 1.0 / (1.0 + np.exp(-score))) * lr * wt[:, None]
            grad_in = np.einsum("bk,bkd->bd", g, vo)
            grad_out = g[:, :, None] * vs[:, None, :]
            w_out += _scatter_rows(ctx.ravel(), grad_out.reshape(-1, dim), n)
            w_in += _scatter_rows(s, grad_in, n)
    return items, w_in


def _scatter_rows(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum ``values`` into an (n, dim) array by row index (an unbuffered scatter-add via bincount)."""
    dim = values.shape[1]
    flat = (rows[:, None] * dim + np.arange(dim)[None, :]).ravel()
    return np.bincount(flat, weights=values.ravel(), minlength=n * dim).reshape(n, dim)


def item_embeddings(pairs: DataFrame, *, dim: int = 128, epochs: int = 10, negatives: int = 5,
                    lr: float = 0.1, seed: int = 11) -> DataFrame:
    """Article vectors per scope and section from customer pairs; a failed section gives an error row.

    Spark first reduces the pairs to counts per article pair, so each task
    holds one section's vocabulary and pair counts. Training is seeded from
    the section key.
    """
    counts = pairs.groupBy(*SECTION, "item_lo", "item_hi").agg(F.count(F.lit(1)).alias("n"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[SECTION].iloc[0].tolist()
        try:
            pdf = pdf.sort_values(["item_lo", "item_hi"])
            section_seed = (seed + sum(ord(c) for c in "|".join(map(str, key)))) % (2 ** 32)
            items, vec = train_skipgram(pdf, dim, epochs, negatives, lr, section_seed)
            return pd.DataFrame({
                "region": key[0], "banner": key[1], "section_master": key[2], "item_no": items,
                "vector": [v.tolist() for v in vec], "error": None,
            })
        except Exception as exc:  # a failing section yields an error row instead of failing the job
            return pd.DataFrame({"region": [key[0]], "banner": [key[1]], "section_master": [key[2]],
                                 "item_no": [None], "vector": [None], "error": [repr(exc)]})

    return counts.groupBy(*SECTION).applyInPandas(run, EMBED_SCHEMA)


DISTANCE_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in (*SECTION, "item_a", "item_b")],
    T.StructField("cosine", T.DoubleType()), T.StructField("distance", T.DoubleType()),
])


def _unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1; a zero vector stays zero."""
    x = np.vstack(vectors.to_numpy()).astype(float)
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, norm, out=np.zeros_like(x), where=norm > 0)


def _nearest(similarity: np.ndarray, same: np.ndarray, k: int) -> np.ndarray:
    """Marks each row's ``k`` highest values outside ``same``, the first of equal ones; NaN ranks highest, as in Spark."""
    order = np.where(same, np.inf, -np.where(np.isnan(similarity), np.inf, similarity))
    last = np.partition(order, min(k, order.shape[1]) - 1, axis=1)[:, min(k, order.shape[1]) - 1, None]
    better, tied = order < last, order == last
    return (better | tied & (tied.cumsum(axis=1) <= k - better.sum(axis=1, keepdims=True))) & ~same


def item_distances(embeddings: DataFrame, *, block: int = 1000, nearest: int | None = None) -> DataFrame:
    """Cosine similarity and distance 1 - max(cos, 0) for every ordered article pair of a section.

    A section's articles are cut into blocks; each pair of blocks is one task
    with one matrix product, so no task holds all pairs of a large section.
    With ``nearest``, a task returns only each article's so many most similar
    other articles of the block, which is all that ``nearest_items`` needs;
    blocks can then be larger, so that vectors are sent to fewer tasks.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, columns = (own.sort_values("item_no") for own in (pdf[pdf["row"]], pdf[~pdf["row"]]))
        x, y, a, b = _unit_vectors(rows["vector"]), _unit_vectors(columns["vector"]).T, rows["item_no"].to_numpy(), columns["item_no"].to_numpy()
        parts = []
        step = max(1, 1_000_000 // len(b)) if nearest else len(a)
        for at in range(0, len(a), step):
            same = a[at:at + step, None] == b
            cos = np.where(same, 1.0, x[at:at + step] @ y)
            i, j = np.nonzero(_nearest(cos, same, nearest) if nearest else np.ones_like(same))
            parts.append((a[at + i], b[j], cos[i, j], same[i, j]))
        a, b, cos, same = (np.concatenate(p) for p in zip(*parts))
        key = pdf[SECTION].iloc[0].tolist()
        return pd.DataFrame({"region": key[0], "banner": key[1], "section_master": key[2], "item_a": a, "item_b": b,
                             "cosine": cos, "distance": np.where(same, 0.0, 1.0 - np.maximum(cos, 0.0))})

    section = Window.partitionBy(*SECTION)
    own = F.floor((F.row_number().over(section.orderBy("item_no")) - 1) / block)
    e = embeddings.where(F.col("error").isNull()).select(*SECTION, "item_no", "vector", own.alias("own")).withColumn(
        "last", F.max("own").over(section)).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    sides = e.withColumns({"i": F.col("own"), "j": F.col("other"), "row": F.lit(True)}).unionByName(
        e.withColumns({"i": F.col("other"), "j": F.col("own"), "row": F.lit(False)}))
    return sides.drop("own", "last", "other").groupBy(*SECTION, "i", "j").applyInPandas(run, DISTANCE_SCHEMA)


def nearest_items(distances: DataFrame, *, k: int = 5) -> DataFrame:
    """The ``k`` most similar other articles of each article."""
    w = Window.partitionBy(*SECTION, "item_a").orderBy(F.col("cosine").desc(), F.col("item_b"))
    return (
        distances.where(F.col("item_a") != F.col("item_b"))
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    )


LABEL_SCHEMA = "region string, banner string, section_master string, item_no string, need_state string"


def need_state_labels(embeddings: DataFrame, *, min_cluster_size: int = 5, deep_split: int = 3) -> DataFrame:
    """Need state per article: a Ward tree over the section's unit vectors, cut into as many groups as the dynamic cut finds.

    A section is one task that holds its articles' vectors but no distances.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("item_no")
        x = _unit_vectors(pdf["vector"])
        merges = ward_of_vectors(x)
        groups = cut_dynamic_vectors(merges, x, min_cluster_size=min_cluster_size, deep_split=deep_split).max()
        return pdf[[*SECTION, "item_no"]].assign(need_state=cut_k(merges, len(x), int(groups)).astype(str))

    return embeddings.where(F.col("error").isNull()).select(*SECTION, "item_no", "vector").groupBy(*SECTION).applyInPandas(run, LABEL_SCHEMA)


def finalize_need_states(labels: DataFrame, sold: DataFrame, lost: DataFrame, excluded: DataFrame, product: DataFrame) -> DataFrame:
    """A need state for every article in ``sold``, with the product hierarchy.

    Articles without a label get '-1' and a reason: that of the filter that
    lost them, that of their excluded section, or 'not_trained'.
    """
    articles = sold.select(*SECTION, "item_no").distinct()
    reasons = lost.groupBy(*SECTION, "item_no").agg(F.min("reason").alias("_lost"))
    out = (
        articles.join(labels.select(*SECTION, "item_no", "need_state"), [*SECTION, "item_no"], "left")
        .join(reasons, [*SECTION, "item_no"], "left")
        .join(excluded.select(*SECTION, F.col("reason").alias("_section")), SECTION, "left")
        .select(*SECTION, "item_no", F.coalesce("need_state", F.lit("-1")).alias("need_state"),
                F.when(F.col("need_state").isNull(), F.coalesce("_lost", "_section", F.lit("not_trained"))).alias("reason"))
    )
    return out.join(product.select("item_no", "item_name", "lvl2_name", "lvl4_name", "lvl5_name"), "item_no", "left")


def need_state_similarity(embeddings: DataFrame, need_states: DataFrame) -> DataFrame:
    """Mean article vector per need state; cosine and dense rank between need states of a section."""
    e = embeddings.where(F.col("error").isNull()).join(need_states.select(*SECTION, "item_no", "need_state"), [*SECTION, "item_no"])
    mean = (
        e.select(*SECTION, "need_state", F.posexplode("vector").alias("d", "v"))
        .groupBy(*SECTION, "need_state", "d").agg(F.avg("v").alias("v"))
        .groupBy(*SECTION, "need_state").agg(F.sort_array(F.collect_list(F.struct("d", "v"))).alias("_dv"))
        .select(*SECTION, "need_state", F.col("_dv.v").alias("vector"))
    )
    a = mean.select(*SECTION, F.col("need_state").alias("need_state_a"), F.col("vector").alias("va"))
    b = mean.select(*SECTION, F.col("need_state").alias("need_state_b"), F.col("vector").alias("vb"))
    w = Window.partitionBy(*SECTION, "need_state_a").orderBy(F.col("similarity").desc())
    return (
        a.join(b, SECTION).where(F.col("need_state_a") != F.col("need_state_b"))
        .select(*SECTION, "need_state_a", "need_state_b", cosine(F.col("va"), F.col("vb")).alias("similarity"))
        .withColumn("rank", F.dense_rank().over(w))
    )
