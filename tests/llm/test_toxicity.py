import itertools

import numpy as np
from pyspark.sql import functions as F

from shelfspace.llm.toxicity import (
    AIMED, CLAUSES, DENIED, QUOTED, SYMBOLS, THREATENED, WEIGHTS, ClauseScorer, drop_toxic, fit_weights, learn_scorer)


def test_the_composed_transducer_equals_the_single_ones_in_sequence():
    for clause in itertools.product(SYMBOLS, repeat=6):
        states, at = [0] * 4, 0
        for symbol in clause:
            at, got, weight = CLAUSES.step(at, symbol)
            total = 1.0
            for k, single in enumerate((DENIED, QUOTED, AIMED, THREATENED)):
                states[k], symbol, own = single.step(states[k], symbol)
                total *= own
            assert (got, weight) == (symbol, total), clause


def labelled(spark, n=400):
    """Texts made up for the test: the same invented insult is thrown at somebody in some, and denied or quoted in others."""
    clauses = ["you {} zorgle", "that {} zorgle again", "he is not a {} zorgle", "she said {} zorgle"]
    rng, words = np.random.default_rng(1), ["".join(w) for w in itertools.product("bdfk", "aeu", "lmpt")]
    some = lambda count: " ".join(rng.choice(words, count))
    rows = [(k, f"{some(20)}. {clauses[k % 4].format(some(1))}.", int(k % 4 < 2)) for k in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return df.drop("toxic"), df.drop("text"), rows


def test_patterns_decide_where_words_cannot(spark):
    docs, labels, rows = labelled(spark)
    scorer = learn_scorer(docs, labels, F.col("doc_id") % 5 == 0)
    apart = [r for r in rows if r[0] % 5 == 0]
    right = lambda s: sum((s.score(text) >= 0.5) == toxic for _, text, toxic in apart) / len(apart)
    assert right(scorer) == 1 and right(ClauseScorer(scorer.weights, dict.fromkeys(WEIGHTS, 1.0))) == 0.5


def test_weights_follow_the_labels_and_stay_without_them():
    assert fit_weights(np.zeros((0, 5)), np.zeros(0)) == WEIGHTS
    quoted = np.repeat([[0, 0, 0, 0, 1.0]], 2000, axis=0)
    assert fit_weights(quoted, np.ones(2000))["Q"] > 0.8 and fit_weights(quoted, np.zeros(2000))["Q"] < 0.1
    assert fit_weights(quoted, np.ones(2000))["I"] == WEIGHTS["I"]


def test_odd_rows_stay_and_missing_labels_do_no_harm(spark):
    docs, labels, _ = labelled(spark, 200)
    odd = spark.createDataFrame([(None, "you zorgle"), (900, None), (901, ""), (902, "fine"), (902, "fine")], "doc_id long, text string")
    both = docs.unionByName(odd).withColumn("evidence", F.lit(1)).withColumn("label", F.lit("x"))
    kept = drop_toxic(both, labels)
    assert kept.columns == both.columns and kept.where("doc_id >= 900").count() == 4 and kept.where("doc_id is null").isEmpty()
    assert drop_toxic(both, labels.limit(0)).count() == both.count() and drop_toxic(both.limit(0), labels).isEmpty()
