import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfspace.llm import boosting
from shelfspace.llm.decontamination import benchmark_leaks, contained_items, without_benchmark_text
from shelfspace.llm.licenses import HEADERS, licence_texts, scan_licenses
from shelfspace.llm.line_dedup import documents_without_repeats, drop_repeated_passages, remove_repeated_lines
from shelfspace.llm.near_duplicates import keep_one_of_each
from shelfspace.llm.quality import document_quality
from shelfspace.llm.storage import table
from shelfspace.llm.toxicity import ClauseScorer, document_toxicity
from shelfspace.llm.vector_search import nearest_vectors, top_k, whole_numbers


@pytest.mark.parametrize("job, label", [(document_toxicity, "toxic"), (document_quality, "quality")])
def test_held_out_documents_are_told_apart(spark, data_dir, job, label):
    folder = f"{data_dir}/sf0.1"
    scored = job(spark, folder)
    assert scored.count() == table(spark, folder, "documents").count() and scored.where("score is null or score not between 0 and 1").isEmpty()
    rows = scored.where("held_out").join(table(spark, folder, "labels"), "doc_id").select("predicted", F.col(label).alias("label")).collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.label == label]
        assert sum(own) >= 0.9 * len(own) > 0


def test_clauses_decide_and_not_single_words():
    # Insults made up for the test.
    score = ClauseScorer({"zorg": 1.0}).score
    assert score("you are a zorgling") > score("a zorgling came by") > 0.5
    assert score("he is not a zorgling") < 0.5 and score("she said that zorgling left") < 0.5
    assert score("I will kill you") > 0.5 > score("kill the process") == score("") == score(None)


def test_trees_learn_a_rule_and_cope_without_rows():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    model = boosting.fit(rows[:1500], labels[:1500])
    assert ((model.scores(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95
    assert boosting.fit(rows[:0], labels[:0]).scores(rows[:3]).tolist() == [0.5] * 3


def rows_of(text):
    """Lines, long ones cut after words that end in a, d, l, r, u, 3 or 7, and long parts after every 17 words."""
    lines = re.findall(r"\s*[^\n]+(?:\s+\Z)?", text or "")
    parts = [p for line in lines for p in (re.split(r"(?<=[adlru37])(?=[ \t\r])", line) if len(line) > 100 else [line])]
    return [r for p in parts for r in (re.findall(r"(?:\s*\S+){1,17}(?:\s+\Z)?", p) if len(p) > 100 else [p])]


def windows(texts):
    """Rows and repeated windows as plain loops."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        rows = rows_of(text)
        assert not (text or "").strip() or "".join(rows) == text
        gone = set()
        for k in range(len(rows) - 2):
            key = tuple(r.strip(" \t\n\x0b\f\r") for r in rows[k:k + 3])
            gone |= {k, k + 1, k + 2} if key in seen else set()
            seen.add(key)
        out[doc_id] = re.sub(r"^\n+", "", "".join(r for k, r in enumerate(rows) if k not in gone)) if gone else text
    return out


def test_repeated_lines_equal_plain_loops(spark):
    line = lambda k, n=5: " ".join(f"w{k}x{i}" for i in range(n))
    texts = {1: "\n".join(map(line, range(9))), 2: "\n".join(map(line, [90, 2, 3, 4, 5, 91])), 3: "\n".join(map(line, [92, 2, 3, 93])),
             4: "intro\n" + line(7, 60) + "\nend", 5: "other\n" + line(7, 60) + "\nlast", 6: None, 7: "", 8: "\n".join(map(line, range(9))), 9: " \n "}
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in texts.items()], "doc_id long, text string, n_chars long, removed_rows string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == windows(texts)
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(texts) - {8}
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_documents_without_repeats_equal_plain_loops(spark, data_dir):
    texts = {r.doc_id: r.text for r in table(spark, f"{data_dir}/odd", "documents").collect()}
    assert {r.doc_id: r.text for r in documents_without_repeats(spark, f"{data_dir}/odd").collect()} == windows(texts)


def test_a_passage_is_found_at_any_place_in_a_long_line(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    passages = {"p": words("p", 50), "tabs": words("t", 50), "same": "na " * 80 + "na"}
    texts = {0: "\n".join(passages.values())}
    for k in range(1, 40):
        name = list(passages)[k % 3]
        texts[k] = f"{words(f'a{k}x', 20 + k)} {passages[name]} {words(f'b{k}x', 30)}" + "\tend" * (name == "tabs")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert got[0].text.startswith(passages["p"] + "\n" + passages["tabs"])
    for k in range(1, 40):
        own = [w for w in texts[k].split() if w.startswith((f"a{k}x", f"b{k}x", "end"))]
        left = got[k].text.split()
        assert got[k].removed_rows >= 3 and len(left) - len(own) < 35, k


def test_rows_that_share_a_doc_id_lose_only_their_own_text(spark):
    words = lambda name, n=60: "\n".join(f"{name}{k} {name}{k}x" for k in range(n))
    item = " ".join(f"i{k}" for k in range(20))
    docs = spark.createDataFrame([(1, words("a")), (5, words("a")), (5, words("b")), (6, item), (6, words("c"))], "doc_id long, text string")
    texts = lambda df: sorted((r.doc_id, r.text) for r in df.collect())
    rest = [(5, words("b")), (6, words("c")), (6, item)]
    assert texts(drop_repeated_passages(docs)) == [(1, words("a")), *rest]
    assert set(texts(keep_one_of_each(docs))) >= {(1, words("a")), *rest}
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert texts(without_benchmark_text(docs, items)) == texts(docs.where("text not like 'i0 %'"))


def test_white_space_around_a_passage_does_not_count(spark):
    passage = "\n".join(" ".join(f"w{k}x{i}" for i in range(9)) for k in range(3))
    texts = [passage, f"one\n{passage}", f"two\n\n{passage}\n", f"three\n \t{passage}\r\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in remove_repeated_lines(docs).collect()} == {
        0: passage.split(), 1: ["one"], 2: ["two"], 3: ["three", "end"]}


def test_leaks_equal_all_items_tried(spark, data_dir):
    folder = f"{data_dir}/odd"
    split = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    sets = lambda t: {tuple(w[k:k + 5]) for w in [split(t)] for k in range(len(w) - 4)}
    items = {r.item_id: sets(r.text) for r in table(spark, folder, "benchmark").collect()}
    expected = {(r.doc_id, i) for r in table(spark, folder, "documents").collect() for own in [sets(r.text)]
                for i, s in items.items() if s and len(s & own) >= 0.8 * len(s)}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, folder).collect()} == expected != set()


def test_long_items_and_odd_rows_in_decontamination(spark):
    words = [f"w{k}" for k in range(400)]
    items = spark.createDataFrame([(1, " ".join(words[:300])), (2, "too short"), (3, None), (None, "x")], "item_id long, text string")
    rows = [(1, "a " * 5000 + " ".join(words), 0), (2, " ".join(words[:150]), 0), (3, None, 0), (None, "", 0), (4, "too short", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    assert [(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()] == [(1, 1)]
    kept = without_benchmark_text(docs, items)
    assert kept.columns == docs.columns and kept.count() == 4 == without_benchmark_text(docs, items.limit(0)).count() - 1


def test_nearest_vectors_equal_all_scores(spark, data_dir):
    rows = whole_numbers(table(spark, f"{data_dir}/odd", "embeddings"), "vec_id", "embedding", 1024).collect()
    ids, v = [r.id for r in rows], np.array([r.v for r in rows])
    expected = [(q, k + 1, i, s) for a, q in enumerate(ids) if q % 100 == 0
                for k, (s, i) in enumerate(sorted(((int(s), i) for s, i in zip(v @ v[a], ids) if i != q), key=lambda x: (-x[0], x[1]))[:10])]
    assert sorted(map(tuple, nearest_vectors(spark, f"{data_dir}/odd").collect())) == sorted(expected)


def test_ties_and_few_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(50, None), (51, [None, 1.0]), (52, [float("nan"), 1.0]), (53, [1.0])]
    numbers = whole_numbers(spark.createDataFrame(rows, "i long, x array<double>"), "i", "x", 1)
    asked = numbers.where("id in (0, 53)")
    assert sorted(map(tuple, top_k(numbers, asked.union(asked), 3).collect())) == [(0, 1, 1, 5), (0, 2, 2, 5), (0, 3, 3, 5)]
    assert top_k(numbers, asked.limit(0), 3).isEmpty() and top_k(numbers.limit(0), asked, 3).isEmpty()


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "# Licensed under the Apache License, Version 2.0"),
            ("a/b/c/x.py", "code"), ("a/y.py", None), ("a/b/z.py", "This work is licensed under the GNU General Public License, version 3."), (None, "x")]
    got = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"LICENSE": ("MIT", None), "a/b/COPYING": ("Apache-2.0", None), "a/b/c/x.py": ("Apache-2.0", "a/b"), "a/y.py": ("MIT", ""), "a/b/z.py": ("GPL-3.0", None)}


def test_licence_texts_headers_and_tags(spark):
    # Holders and programs are made up for the test.
    known = dict(licence_texts()[:11])
    owner = "Copyright (c) 2020 A. Holder. All Rights Reserved.\n"
    wrap = lambda text: "\n".join("# " + line for line in textwrap.wrap(text, 60))
    header = lambda name: next(text for k, text in HEADERS if k == name)
    rows = {"bsd/LICENSE": (owner + known["BSD-3-Clause"], "BSD-3-Clause"), "bsd/x.py": ("code", "BSD-3-Clause"),
            "gpl/COPYING": (known["GPL-2.0"], "GPL-2.0"), "lgpl/COPYING": (known["LGPL-3.0"], "LGPL-3.0"),
            "apache.py": (wrap(owner) + "\n#\n" + wrap(header("Apache-2.0")) + "\n\ncode", "Apache-2.0"),
            "gpl.py": (wrap(header("GPL-2.0")) + "\n\ncode", "GPL-2.0"), "tag.py": ("# SPDX-License-Identifier: Apache-2.0\ncode", "Apache-2.0"),
            "only.c": ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), "own.c": (owner, "LicenseRef-Proprietary")}
    files = spark.createDataFrame([(path, text) for path, (text, _) in rows.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(files).collect()} == {path: name for path, (_, name) in rows.items()}


def test_pipeline_stages_take_effect(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count() or name == "line_dedup", name
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
