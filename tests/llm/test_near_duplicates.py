import random
import re

import pytest

from shelfspace.llm.components import connected_components
from shelfspace.llm.near_duplicates import document_components, keep_one_of_each, near_duplicate_components


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width):
    """Every pair compared, then the least reachable id per document."""
    sets = {i: shingle_set(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[:k]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= 80 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def as_dict(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_equals_all_pairs_compared(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert as_dict(document_components(spark, folder)) == brute_force(rows, 2)


def test_chains_of_edits_and_odd_rows(spark):
    # Made-up words; each text differs from the one before in a few words, so only neighbours are near.
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "Word"), (1004, "word"), (1005, "two words"), (1006, "x" * 70_000)]
    for i in range(40):
        rows.append((40 - i, " ".join(words)))
        for _ in range(8):
            words[rng.randrange(300)] = f"w{rng.randrange(10**6)}"
    rows += [(i, "the same text in many rows") for i in range(200, 260)]
    got = as_dict(near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), width=2))
    assert got == brute_force(rows, 2)


def test_filter_keeps_columns_nulls_and_one_of_each(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(3, text, "a"), (2, text, None), (9, None, "c"), (None, text, "d"), (5, "short", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.component_id) for r in kept.collect()), key=str) == [(2, None), (5, "e"), (9, "c"), (None, "d")]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(500, i) for i in range(100, 400)] + [(7, 7)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in [500, *range(100, 400)]}
