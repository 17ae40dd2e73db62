"""Licences of files in a tree: TF-IDF cosine to licence texts, headers and notices, inherited from the nearest directory above.

Licence files as a whole and paragraphs about licensing, such as file headers,
are compared with the usual texts and headers; single lines are compared with
short notices. A text or header counts before a notice, and 'All rights
reserved' only where nothing else is found. Equal passages are compared once. A file without a licence of its own takes that of
the licence file in the nearest directory on its path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspace.llm.storage import written

#: Usual notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-Clause license"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("LicenseRef-Proprietary", "All rights reserved"),
]
PROPRIETARY = "LicenseRef-Proprietary"
GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
       "AGPL-3.0": ("Affero General", "3")}
TAGGED = ["Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", *GNU]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}{end}") for name in TAGGED for end in (["", "-only", "-or-later"] if name in GNU else [""])]
#: Usual file headers; paragraphs may also stand alone.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
the above copyright notice and this permission notice appear in all copies."""),
] + [(name, f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the
Free Software Foundation; either version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.

You should have received a copy of the GNU {kind} Public License along with this program. If not, see <https://www.gnu.org/licenses/>.""")
     for name, (kind, version) in GNU.items()]
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: A word about licensing with up to 15 words around it on its line.
PASSAGE = (r"(?i)(?:\S++[^\S\n]++){0,15}?\S*(?:licen[cs]|copyright|rights[^\S\n]reserved|public[^\S\n]domain|permission[^\S\n]is"
           r"|spdx)\S*+(?:[^\S\n]++\S++){0,15}+")
#: A line that may hold one; the test is cheaper than the search.
LINE = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission is|spdx"
#: What a block of a licence text or header says.
BLOCK = LINE + "|redistribut"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"
LEAST_COSINE = 0.6
#: Long texts share common words with any prose, so these must be closer.
LEAST_TEXT_COSINE = 0.8


def licence_texts() -> list[tuple[str, str]]:
    """Whole licences and file headers by SPDX identifier."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    # The Affero licence is version 3 under its own name, but for one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU General", "GNU Affero General", texts["GPL-3.0"])
    clauses = texts["BSD-3-Clause"]
    texts["BSD-2-Clause"] = clauses[:clauses.index("3. Neither")] + clauses[clauses.index("THIS SOFTWARE"):]
    return [*texts.items(), *HEADERS, *((name, text.split("\n\n")[0]) for name, text in HEADERS if "\n\n" in text)]


def template_vectors(templates: list[tuple[str, str]]) -> tuple[dict[str, float], list[tuple[int, str, str, float]]]:
    """The terms' inverse document frequencies, and unit vectors as rows (template, licence, term, weight)."""
    terms = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    idf = {t: 1 + math.log(len(terms) / sum(t in x for x in terms)) for x in terms for t in x}
    rows = []
    for k, x in enumerate(terms):
        norm = math.sqrt(sum((n * idf[t])**2 for t, n in x.items()))
        rows += [(k, templates[k][0], t, n * idf[t] / norm) for t, n in x.items()]
    return idf, rows


def recognised_passages(passages: DataFrame, known_texts: list[tuple[str, str]], least: float) -> DataFrame:
    """(passage, license, similarity) of distinct ``passages`` (passage, text) that are close enough to a template; the closest counts.

    Words that no template has carry no weight.
    """
    spark = passages.sparkSession
    idf, rows = template_vectors(known_texts)
    known = spark.createDataFrame(sorted(idf.items()), "term string, idf double")
    templates = spark.createDataFrame(rows, "template int, license string, term string, weight double")
    terms = (passages.select("passage", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))).alias("term"))
             .join(known, "term").groupBy("passage", "term").agg((F.count("*") * F.first("idf")).alias("tf_idf")))
    norms = terms.groupBy("passage").agg(F.sqrt(F.sum(F.col("tf_idf") ** 2)).alias("norm"))
    return (terms.join(templates, "term").groupBy("passage", "template", "license").agg(F.sum(F.col("tf_idf") * F.col("weight")).alias("dot"))
            .join(norms, "passage").withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 6)).where(F.col("similarity") >= least)
            .groupBy("passage").agg(F.max(F.struct(F.col("license") != PROPRIETARY, "similarity", "license")).alias("best")).select("passage", "best.license", "best.similarity"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """(path, license, similarity, inherited_from) for every path of ``files`` (path, text).

    ``inherited_from`` is the directory ('' for the root) whose licence file
    counts, or null if the file names a licence itself. Files without either
    have a null license. Null paths are left out; rows with equal paths are one
    file.
    """
    files = files.where("path is not null")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(LINE))
    passages = F.flatten(F.transform(lines, lambda line: F.regexp_extract_all(line, F.lit(PASSAGE), F.lit(0))))
    # A licence file is one block; elsewhere blank lines end a block.
    blocks = F.when(F.col("path").rlike(LICENCE_FILE), F.array("text")).otherwise(F.split("text", r"\n[^\S\n]*+\n"))
    blocks = F.filter(blocks, lambda block: block.rlike(BLOCK))
    found = []
    for kind, (part, templates, least) in enumerate([(passages, TEMPLATES, LEAST_COSINE), (blocks, licence_texts(), LEAST_TEXT_COSINE)]):
        said = written(files.select("path", F.explode(part).alias("text")).withColumn("passage", F.md5("text")), "passages")
        close = recognised_passages(said.select("passage", "text").dropDuplicates(["passage"]), templates, least)
        found.append(said.select("path", "passage").join(close, "passage")
                     .select("path", F.when(F.col("license") == PROPRIETARY, -1).otherwise(kind).alias("rank"), "similarity", "license"))
    own = found[0].unionByName(found[1]).groupBy("path").agg(F.max(F.struct("rank", "similarity", "license")).alias("own"))
    own = written(own.select("path", "own.*"), "licences")

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    licensed = (own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("directory"))
                .agg(F.max(F.struct("rank", "similarity", "license")).alias("given")))
    # Directories are few beside files, so the nearest is found for each directory and then joined to its files.
    paths = files.select("path").distinct().withColumn("directory", directory)
    nearest = (paths.select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("ancestor"))
               .join(licensed.withColumnRenamed("directory", "ancestor"), "ancestor")
               .groupBy("directory").agg(F.max_by(F.struct("ancestor", "given"), F.length("ancestor")).alias("up")))
    return (paths.join(own, "path", "left").join(nearest, "directory", "left")
            .select("path", F.coalesce("license", "up.given.license").alias("license"), F.coalesce("similarity", "up.given.similarity").alias("similarity"),
                    F.when(F.col("license").isNull(), F.col("up.ancestor")).alias("inherited_from")))
