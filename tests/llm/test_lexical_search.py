import math
import random
import re
from collections import Counter

import pytest

from shelfspace.llm import lexical_search
from shelfspace.llm.lexical_search import benchmark_sources, index_documents, search
from shelfspace.llm.storage import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def every_score(docs, queries, k):
    """All documents scored for all queries, one by one."""
    texts = [(i, Counter(words(t))) for i, t in docs if i is not None]
    texts = [(i, tf, sum(tf.values())) for i, tf in texts if tf]
    n_docs, n_words, df = len(texts), sum(n for *_, n in texts), Counter(w for _, tf, _ in texts for w in tf)
    asked = {}
    for i, t in queries:
        if i is not None and t is not None:
            asked.setdefault(i, set()).update(words(t))
    out = []
    for item, own in asked.items():
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) for w in own}
        found = []
        for i, tf, n in texts:
            m = 50 + 50 * n * n_docs // n_words
            score = sum(weight[w] * (10**9 * tf[w] // (1000 * tf[w] + 20 * m)) for w in own if w in tf)
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def rows(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_all_documents_scored(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    read = lambda name, key: [tuple(r) for r in table(spark, folder, name).select(key, "text").collect()]
    assert rows(benchmark_sources(spark, folder)) == every_score(read("documents", "doc_id"), read("benchmark", "item_id"), 50)


def test_many_segments_ties_and_odd_rows(spark, monkeypatch):
    # Made-up words; some rows repeat, so scores tie.
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(300)]
    docs = [(k % 280, t.replace("w1 ", "W1, ")) for k, t in enumerate(texts)] + [(k, "same words é2") for k in range(900, 960)]
    docs += [(1, None), (2, ""), (3, "... \n"), (None, "w1 w2 same"), (4, "w5 " * 50_000)]
    queries = [(1, "w1 w2 w3 w3"), (2, "same É2 é2"), (3, "absent"), (4, None), (5, ""), (None, "w1"), (6, "w9"), (6, "W5"), (6, "W5")]
    monkeypatch.setattr(lexical_search, "SEGMENT_WORDS", 500)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 3)
    frame = spark.createDataFrame([(*r, 7) for r in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert rows(search(index_documents(frame), asked, 10)) == every_score(docs, queries, 10)
    assert search(index_documents(frame.limit(0)), asked, 10).isEmpty() and search(index_documents(frame), asked.limit(0), 10).isEmpty()
