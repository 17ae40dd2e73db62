"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Words are read as classes: insult, threat, target, negation and reported
speech. One transducer for each tells what an insult or threat is in its
clause: plain, aimed at somebody, denied or quoted. A last one gives each of
these patterns its weight, and their composition reads a clause in one pass. A
document's evidence is the sum over its matched clauses, so a word counts by
its clause and not by itself.

Both the insults and the patterns' weights come from labelled documents.
Insults are beginnings of words that occur in toxic documents, next to many
different words, and hardly elsewhere, where clauses that deny or quote are
left out. That finds inflected insults of any language.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspace.llm.labelled import held_out, training_sample
from shelfspace.llm.storage import table, written
from shelfspace.llm.transducers import Transducer, compose, window

#: Labelled documents that insults and weights are learned from at most.
TRAINING_ROWS = 10_000
#: Word beginnings, by class. A full stop ends a whole word.
THREATS = ["kill", "murder", "hurt", "destroy", "strangl", "stab.", "beat.", "burn.", "shoot", "hunt."]
TARGETS = ["you.", "your.", "he.", "she.", "him.", "her.", "they.", "them.", "these.", "those.", "people."]
NEGATIONS = ["not.", "no.", "never.", "isn't.", "aren't.", "wasn't.", "don't.", "didn't.", "nicht.", "kein", "pas.", "jamais."]
REPORTS = ["said.", "says.", "called.", "wrote.", "quoted.", "reported.", "alleged", "accused."]

#: Classes read: Insult, Threat, tarGet, Negation, Report, other.
SYMBOLS = "ITGNR-"
#: Patterns found, with their weights before any label is seen: a plain insult, one Aimed at a target, a
#: tHreat against a target, a Denied insult and a Quoted one.
WEIGHTS = {"I": 1.0, "A": 1.5, "H": 1.5, "D": 0.2, "Q": 0.4}
DENIED = window("N", {"I": ("D", 1.0), "T": ("-", 1.0)}, 3)
QUOTED = window("R", {"I": ("Q", 1.0), "T": ("-", 1.0)}, None)
AIMED = window("G", {"I": ("A", 1.0)}, 4)
THREATENED = window("T", {"G": ("H", 1.0)}, 3)
CLAUSES = compose(compose(compose(DENIED, QUOTED, SYMBOLS), AIMED, SYMBOLS), THREATENED, SYMBOLS)

CLAUSE = re.compile(r"[.!?;:\n|]+\s*")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Weight of a word that takes a second one to count.
ONE_OF_TWO = 0.3
#: Evidence at which a text is as likely toxic as not, and how fast the odds rise with it.
EVEN, STEEPNESS = 0.5, 4.0
#: How firmly patterns keep their first weights: about as much as thirty undecided documents could move them.
FIRMNESS = 100.0


def _pattern(beginnings: list[str]) -> str:
    return "|".join(re.escape(b.rstrip(".")) + r"(?!\w)" * b.endswith(".") for b in sorted(beginnings, reverse=True))


class ClauseScorer:
    """Sums what the grammar makes of every clause that has an insult or a threat."""

    def __init__(self, insults: dict[str, float], weights: Mapping[str, float] = WEIGHTS):
        self.weights = insults
        self.grammar = compose(CLAUSES, Transducer({(0, p): (0, p, w) for p, w in weights.items()}), SYMBOLS)
        self.core = re.compile(rf"\b(?:{_pattern([*insults, *THREATS])})")
        self.classes = [(c, re.compile(_pattern(words))) for c, words in (
            ("N", NEGATIONS), ("R", REPORTS), ("G", TARGETS), ("T", THREATS))]
        self.insults = [(re.compile(_pattern([b])), insults[b]) for b in sorted(insults, key=len, reverse=True)]

    def classify(self, word: str) -> tuple[str, float]:
        """The word's class and weight; the longest known beginning of an insult decides."""
        insult = next((w for p, w in self.insults if p.match(word)), None)
        if insult is not None:
            return "I", insult
        return next(((c, 1.0) for c, p in self.classes if p.match(word)), ("-", 0.0))

    def evidence(self, text: str | None) -> dict[str, float]:
        """What each pattern adds up to in all clauses of a text."""
        found, text = dict.fromkeys(WEIGHTS, 0.0), (text or "").lower()
        for clause in CLAUSE.split(text) if self.core.search(text) else ():
            if self.core.search(clause):
                state = 0
                for word in WORD.findall(clause):
                    symbol, own = self.classify(word)
                    state, pattern, weight = self.grammar.step(state, symbol)
                    if pattern in found:
                        found[pattern] += own * weight
        return found

    def score(self, text: str | None) -> float:
        """From 0 to 1, rising with the evidence; without any it is 0.12."""
        return 1 / (1 + math.exp(-STEEPNESS * (min(sum(self.evidence(text).values()), 50) - EVEN)))


def fit_weights(evidence: np.ndarray, labels: np.ndarray) -> dict[str, float]:
    """Pattern weights that make the labels likeliest, held near ``WEIGHTS`` where labels say little; none is below 0.

    ``evidence`` has a row for each document and a column for each pattern, all at weight 1.
    """
    first = np.array(list(WEIGHTS.values()))

    def loss(w: np.ndarray) -> float:
        odds = STEEPNESS * (evidence @ w - EVEN)
        return float(np.sum(np.logaddexp(0, odds) - labels * odds) + FIRMNESS / 2 * np.sum((w - first) ** 2))

    weights = first
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(STEEPNESS * (evidence @ weights - EVEN), -500, 500)))
        slope = STEEPNESS * evidence.T @ (chance - labels) + FIRMNESS * (weights - first)
        bend = STEEPNESS**2 * (evidence.T * (chance * (1 - chance))) @ evidence + FIRMNESS * np.eye(len(first))
        step = np.linalg.solve(bend, slope)
        while loss(np.maximum(weights - step, 0)) > loss(weights) and np.abs(step).max() > 1e-6:
            step = step / 2
        if np.abs(step).max() <= 1e-6:
            break
        weights = np.maximum(weights - step, 0)
    return dict(zip(WEIGHTS, weights.tolist()))


def learn_insults(docs: DataFrame, labels: DataFrame, kept_apart: Column, training_rows: int = TRAINING_ROWS) -> dict[str, float]:
    """Word beginnings that mark documents with ``labels.toxic`` = 1, each with a weight up to 1.

    A word counts once for each word before it and each document, so copies of
    one document count about once. A beginning is taken if chance would hardly
    give it to toxic documents alone, among all beginnings there are. If most
    documents with a single such word are clean, one word counts for too little
    and two are needed. Clauses that deny or quote don't count.
    """
    sample = F.broadcast(training_sample(labels, "toxic", kept_apart, training_rows))  # two numbers for each of its rows
    turned = rf"(?<![\p{{L}}'])(?:{_pattern([*NEGATIONS, *REPORTS])})"
    clauses = F.filter(F.split(F.lower("text"), CLAUSE.pattern), lambda c: ~c.rlike(turned))
    words = F.regexp_extract_all(F.array_join(clauses, "\n"), F.lit(r"\p{L}+"), F.lit(0))
    texts = written(docs.select(F.col("doc_id").cast("long"), "text").join(sample, "doc_id")
                    .select("doc_id", "label", words.alias("words")), "sample")
    pairs = texts.select("doc_id", "label", F.explode(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words").alias("before"))).alias("w"))
    seen = (pairs.where("w.words is not null").groupBy("w.words", "w.before", "label").agg(F.min("doc_id").alias("doc_id"))
            .groupBy("words", "label").agg(F.countDistinct("doc_id").alias("n")))
    lengths = F.array([F.lit(k) for k in range(3, 11)])
    beginnings = F.concat(F.transform(F.filter(lengths, lambda k: k <= F.length("words")), lambda k: F.substring("words", F.lit(1), k)),
                          F.array(F.concat("words", F.lit("."))))
    counted = written(seen.select(F.explode(beginnings).alias("word"), "label", "n").groupBy("word").agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum("n").alias("n")), "beginnings")
    all_words = counted.where("word like '%.'").agg(F.sum("toxic"), F.sum("n"), F.count("*")).first()
    if not all_words[0] or all_words[0] == all_words[1]:
        return {}
    base = all_words[0] / all_words[1]
    share = F.col("toxic") / F.col("n")
    surprise = F.col("toxic") * F.log(share / base) + F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0)
    strong = counted.where((F.col("toxic") > 0) & (share > max(0.8, base))).withColumn("surprise", surprise)
    chosen: dict[str, float] = {}
    # At most the sample's distinct word beginnings, and in practice some dozens, pass this test.
    for r in strong.where(F.col("surprise") > math.log(8 * all_words[2]) + 5).orderBy(F.desc("surprise"), F.desc(F.length("word")), "word").toLocalIterator():
        if not any(r.word.startswith(c.rstrip(".")) or c.startswith(r.word) for c in chosen):
            chosen[r.word] = (r.toxic / r.n - base) / (1 - base)
    if not chosen:
        return {}
    word = F.explode(F.filter("words", lambda w: w.rlike(rf"^(?:{_pattern(list(chosen))})"))).alias("word")
    owner = F.regexp_extract(F.col("word"), f"^({_pattern(list(chosen))})", 1)
    single = (texts.select("doc_id", "label", word).groupBy("doc_id", "label", owner.alias("word")).count().where("count = 1")
              .groupBy("word").agg(F.avg("label").alias("toxic")).where("toxic < 0.5"))
    rare = {r.word for r in single.toLocalIterator()}
    return {c: min(w, ONE_OF_TWO) if c.rstrip(".") in rare else w for c, w in chosen.items()}


def learn_scorer(docs: DataFrame, labels: DataFrame, kept_apart: Column, training_rows: int = TRAINING_ROWS) -> ClauseScorer:
    """A scorer with insults and pattern weights from labelled documents, at most ``training_rows`` of them.

    Without usable labels it knows no insults, only threats at the first weights.
    """
    insults = learn_insults(docs, labels, kept_apart, training_rows)
    plain = ClauseScorer(insults, dict.fromkeys(WEIGHTS, 1.0))

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([list(plain.evidence(t).values()) for t in texts], dtype=object)

    sample = F.broadcast(training_sample(labels, "toxic", kept_apart, training_rows))  # two numbers for each of its rows
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample, "doc_id")
            .groupBy(evidence("text").alias("evidence"), "doc_id").agg(F.max("label").alias("label"))
            .groupBy("evidence", "label").count().toLocalIterator())
    # One row for each different outcome, so never more than sampled documents but for ids with several texts.
    seen = [(r.evidence, r.label, r["count"]) for r in rows if any(r.evidence)]
    if not seen:
        return ClauseScorer(insults)
    times = [n for *_, n in seen]
    return ClauseScorer(insults, fit_weights(np.repeat([e for e, *_ in seen], times, axis=0), np.repeat([y for _, y, _ in seen], times)))


def toxicity(scorer: ClauseScorer, text: str = "text") -> Column:
    """The score of a text column; null and empty texts have the lowest one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer.score(t) for t in texts], dtype=float)

    return score(F.col(text).cast("string"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; all columns stay, and so do null and empty texts and repeated rows."""
    return docs.where(toxicity(learn_scorer(docs, labels, held_out(5, 0))) < 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, a fifth of them held out from learning."""
    docs, apart = table(spark, folder, "documents"), held_out(5, 0)
    scorer = learn_scorer(docs, table(spark, folder, "labels"), apart)
    scored = docs.select("doc_id", apart.alias("held_out"), toxicity(scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
