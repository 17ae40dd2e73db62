"""Languages of documents as mixtures: expectation-maximisation over n-gram likelihoods.

1. Texts of known language give each language's n-gram probabilities.
2. A document is cut into runs of a few words, each taken to be in one
   language. Expectation-maximisation finds the shares of the languages under
   which the runs are likeliest.
3. A further language always makes a text a little likelier. The set of
   languages whose likelihood less a charge for each language is highest wins,
   so that a few odd words don't count as a language of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspace.llm import textbytes as tb
from shelfspace.llm.labelled import held_out
from shelfspace.llm.storage import table

#: About so many texts of each language are learnt from, all if there are fewer.
TRAINING_TEXTS = 20_000
#: N-grams are four bytes of a word and its borders, counted in so many slots; a language takes 512 KB.
SLOTS = 1 << 17
#: Words in a run.
RUN = 8
#: What a further language must add to the log-likelihood, times the logarithm of the number of runs.
CHARGE = 4.0
#: Shares are final when none changes by more than this.
TOLERANCE = 1e-3
UNKNOWN = "und"
_LETTERS = tb.byte_classes(frozenset(b for b in range(128) if not chr(b).isalpha()))
_SMALL = np.where(_LETTERS, np.arange(256), 32).astype(np.uint32)
_SMALL[65:91] = _SMALL[97:123]


def _grams(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slot of the n-gram at each letter, letters' places where words begin, first word of each text)."""
    letter = _LETTERS[content]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    texts = offsets[:-1][offsets[:-1] < len(content)]
    begins[texts] = letter[texts]
    last = letter.copy()
    last[:-1] &= ~letter[1:] | begins[1:]
    here = _SMALL[content]
    before = np.r_[np.uint32(32), here[:-1]]
    before[begins] = 32
    two_before = np.r_[np.uint32(32), before[:-1]]
    two_before[begins] = 32
    after = np.r_[here[1:], np.uint32(32)]
    after[last] = 32
    code = two_before << np.uint32(24) | before << np.uint32(16) | here << np.uint32(8) | after
    slots = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS.bit_length() + 1)
    at = np.flatnonzero(letter)
    words = np.flatnonzero(begins)
    return slots[at], np.searchsorted(at, words), np.searchsorted(words, offsets)


def gram_counts(texts: DataFrame) -> DataFrame:
    """(lang, slot, n) summed over all rows of ``texts`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for row, end, content, offsets in tb.slices(batch):
                slots, words, first = _grams(content, offsets)
                ends = np.r_[words, len(slots)][first]
                for lang in set(langs[row:end]):
                    own = [slots[ends[k]:ends[k + 1]] for k in range(end - row) if langs[row + k] == lang]
                    totals[lang] = totals.get(lang, 0) + np.bincount(np.concatenate(own), minlength=SLOTS)
        for lang, n in totals.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(n[some])], names=["lang", "slot", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def learn_languages(texts: DataFrame, training_texts: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages in order of name, and the logarithm of each one's n-gram probabilities.

    ``texts`` has doc_id, lang and text; rows with a null among them teach
    nothing. What is collected is one row for a language and slot.
    """
    texts = texts.select("doc_id", "lang", "text").where("doc_id is not null and lang is not null and text is not null")
    sizes = texts.groupBy(F.col("lang").alias("of")).count()  # a row for each language
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) * F.col("count") < F.lit(training_texts) * F.lit(1 << 32)
    counts = gram_counts(texts.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(chosen)).toPandas()
    languages = sorted(counts.lang.unique())
    n = np.full((len(languages), SLOTS), 0.5)
    np.add.at(n, (np.searchsorted(languages, counts.lang), counts.slot.to_numpy()), counts.n.to_numpy())
    return languages, np.log(n / n.sum(axis=1, keepdims=True)).astype(np.float32)


def _fit(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shares, log-likelihood) of each text by expectation-maximisation over the languages allowed for it."""
    runs = np.diff(np.r_[first, len(likelihood)])
    of = np.repeat(np.arange(len(first)), runs)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    while True:
        joint = shares[of] * likelihood
        total = joint.sum(axis=1, keepdims=True)
        new = np.add.reduceat(joint / total, first) / runs[:, None]
        if np.abs(new - shares).max() < TOLERANCE:
            return new, np.add.reduceat(np.log(total[:, 0]), first)
        shares = new


def mixtures(logs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shares, certainty) of the languages in each text, from every run's log-likelihood in each language.

    ``first`` has the first run of each text; each has one at least. Shares of
    languages outside the chosen set are 0. The certainty of a language is its
    mean probability over the runs when no language is ruled out beforehand,
    so it is lower for short texts that several languages might explain.
    """
    best = logs.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(logs - best, -600.0))
    runs, count = np.diff(np.r_[first, len(logs)]), logs.shape[1]
    alone = np.add.reduceat(logs - best, first)
    chosen = np.eye(count)[alone.argmax(axis=1)]
    value = alone.max(axis=1)
    if count > 1:
        order = np.argsort(-_fit(likelihood, first, np.ones_like(chosen))[0], axis=1, kind="stable").argsort(axis=1)
        open_ = np.arange(len(first))  # texts that the last language made likelier by more than its charge
        for size in range(2, count + 1):
            part = np.concatenate([np.arange(first[k], first[k] + runs[k]) for k in open_])
            starts = np.cumsum(runs[open_]) - runs[open_]
            shares, fit = _fit(likelihood[part], starts, (order[open_] < size).astype(float))
            fit -= (size - 1) * CHARGE * np.log1p(runs[open_])
            better = fit > value[open_]
            open_ = open_[better]
            chosen[open_], value[open_] = shares[better], fit[better]
            if not len(open_):
                break
    prior = (chosen * runs[:, None] + 1 / count) / (runs[:, None] + 1)
    joint = np.repeat(prior, runs, axis=0) * likelihood
    return chosen, np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), first) / runs[:, None]


def document_mixtures(docs: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """(doc_id, languages) for every row of ``docs`` (doc_id, text).

    ``languages`` lists lang, share and certainty, the largest share first. It
    is empty for texts that are null or have no letter, and if no language is
    known. Equal rows get equal results.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((languages, logs))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, logs = sent.value
        for batch in batches:
            for row, end, content, offsets in tb.slices(batch):
                slots, words, first = _grams(content, offsets)
                n_words = np.diff(first)
                some = np.flatnonzero(n_words > 0) if languages else np.zeros(0, np.int64)
                ends, of, lang, share, sure = np.zeros(end - row + 1, np.int32), *[np.zeros(0, np.int64)] * 2, *[np.zeros(0)] * 2
                if len(some):
                    runs = -(-n_words[some] // RUN)
                    place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
                    begin = words[np.repeat(first[:-1][some], runs) + place * RUN]
                    likely = np.stack([np.add.reduceat(own[slots], begin) for own in logs], axis=1).astype(np.float64)
                    shares, certain = mixtures(likely, np.cumsum(runs) - runs)
                    of, lang = np.nonzero(shares > 0)
                    order = np.lexsort((lang, -shares[of, lang], of))
                    of, lang = of[order], lang[order]
                    share, sure = shares[of, lang], certain[of, lang]
                    ends[1:] = np.cumsum(np.bincount(some[of], minlength=end - row))
                names = pa.array(languages, pa.string()).take(pa.array(lang))
                found = pa.StructArray.from_arrays([names, pa.array(share), pa.array(sure)], names=["lang", "share", "certainty"])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.ListArray.from_arrays(pa.array(ends), found)],
                                                 names=["doc_id", "languages"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.when(text.rlike(r"\p{L}"), text).alias("text")).mapInArrow(
        infer, "doc_id long, languages array<struct<lang: string, share: double, certainty: double>>")


def identify_languages(docs: DataFrame, kept_apart: Column, *, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """(doc_id, languages) for every row of ``docs`` (doc_id, text, lang), learnt from rows where ``kept_apart`` is false."""
    languages, logs = learn_languages(docs.where(~kept_apart), training_texts)
    return document_mixtures(docs, languages, logs)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of all documents, a third of them held out from learning."""
    apart, main = held_out(3, 1), F.try_element_at("languages", F.lit(1))
    found = identify_languages(table(spark, folder, "documents"), apart)
    return found.select("doc_id", apart.alias("held_out"), F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(main["certainty"], F.lit(0.0)).alias("score"), "languages")
