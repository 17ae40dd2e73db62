import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspace.llm.labelled import held_out
from shelfspace.llm.language import CHARGE, document_languages, document_mixtures, identify_languages, learn_languages, mixtures
from shelfspace.llm.storage import table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_documents_get_their_language(spark, data_dir, scale):
    docs = table(spark, f"{data_dir}/{scale}", "documents")
    found = document_languages(spark, f"{data_dir}/{scale}").cache()
    assert found.count() == docs.count() and found.where("score is null or score not between 0 and 1").isEmpty()
    silent = docs.where(r"text is null or not text rlike '\\p{L}'").select("doc_id")
    assert {r.lang_pred for r in found.join(silent, "doc_id").collect()} <= {"und"}
    rows = found.where("held_out").join(docs.where(r"text rlike '\\p{L}'").select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_a_text_in_two_languages_shows_both(spark, data_dir):
    docs = table(spark, f"{data_dir}/sf0.01", "documents")
    apart = held_out(3, 1)
    languages, logs = learn_languages(docs.where(~apart))
    texts = {lang: docs.where(apart & (F.col("lang") == lang) & (F.length("text") > 1500)).orderBy("doc_id").first().text for lang in ("de", "fr")}
    mixed = [(1, texts["de"][:1500] + " " + texts["fr"][:500]), (2, texts["fr"][:1500] + "\n" + texts["de"][:500]), (3, texts["de"]), (3, texts["de"])]
    rows = {r.doc_id: r.languages for r in document_mixtures(spark.createDataFrame(mixed, "doc_id long, text string"), languages, logs).collect()}
    assert [[x.lang for x in rows[k]] for k in (1, 2, 3)] == [["de", "fr"], ["fr", "de"], ["de"]]
    assert abs(rows[1][0].share - 0.75) < 0.08 and abs(sum(x.share for x in rows[2]) - 1) < 0.01


def slow_mixture(logs):
    """The same choice for one text, without arrays over texts."""
    runs, count = logs.shape
    best = logs.max(axis=1)
    p = np.exp(logs - best[:, None])

    def fit(allowed):
        w = np.array([float(k in allowed) / len(allowed) for k in range(count)])
        for _ in range(3000):
            w = sum(w * row / (w @ row) for row in p) / runs
        return w, sum(math.log(w @ row) for row in p)

    order = list(np.argsort(-fit(range(count))[0], kind="stable"))
    options = [fit([int((logs - best[:, None]).sum(axis=0).argmax())])]
    for size in range(2, count + 1):
        w, value = fit(order[:size])
        if value - (size - 1) * CHARGE * math.log(1 + runs) <= options[-1][1] - (len(options) - 1) * CHARGE * math.log(1 + runs):
            break
        options.append((w, value))
    return options[-1][0]


def test_mixtures_of_many_texts_equal_those_of_each():
    rng = np.random.default_rng(4)
    texts = []
    for size in [1, 2, 3, 30, 60, 80, 200]:
        spoken = rng.integers(0, 4, size) % rng.integers(1, 5)
        texts.append(-rng.gamma(2, 4, (size, 4)) * (spoken[:, None] != np.arange(4)))
    sizes = [len(t) for t in texts]
    shares, certainty = mixtures(np.concatenate(texts), np.cumsum(sizes) - sizes)
    for own, text in zip(shares, texts):
        plain = slow_mixture(text)
        assert ((own > 0.01) == (plain > 0.01)).all() and np.abs(own - plain).max() < 0.03
    assert ((certainty >= 0) & (certainty <= 1)).all()


def test_odd_rows_and_nothing_to_learn_from(spark):
    rows = [(1, "the house", "en", 1), (2, None, "en", 1), (3, "", None, 1), (4, "12 ... \n", "de", 1), (None, "das Haus", "de", 1), (5, "das Haus " * 99_999, "de", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = {r.doc_id: [x.lang for x in r.languages] for r in identify_languages(docs, F.lit(False)).collect()}
    assert found == {1: ["en"], 2: [], 3: [], 4: [], None: ["de"], 5: ["de"]}
    assert all(not r.languages for r in identify_languages(docs, F.lit(True)).collect())
    assert identify_languages(docs.limit(0), F.lit(False)).isEmpty()
