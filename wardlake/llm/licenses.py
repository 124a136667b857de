"""Find the licence of every file: by what it says, or else by the directory that it lies in.

Texts that speak of a licence are compared with what common licences say, as
sparse TF-IDF vectors: whole licence files with the full texts of the licences,
comments at the top of a file and paragraphs with the standard headers, and
single sentences with short notices. A whole text says more than a header in it,
and a header more than a sentence, which may only mention another licence. A file
without any of them inherits from the nearest directory above it that holds a
licence file. Where no known licence matches that file, what lies below it has
terms of its own, and inherits nothing from further up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: SPDX identifiers and the notices by which their licences are usually declared.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "BSD-3-Clause": "Released under the BSD 3-Clause License. Redistribution and use in source and binary forms, with or without modification, are permitted",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This program is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This program is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by "
        "the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version.")
_GNU_REST = (" This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
             "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {2} for more details. You should have "
             "received a copy of the GNU {2} along with this {0}. If not, see <https://www.gnu.org/licenses/>.")
_GNU_NAMES = {
    "GPL-2.0": ("program", ";", "General Public License", ";", "2"),
    "GPL-3.0": ("program", ":", "General Public License", ",", "3"),
    "LGPL-2.1": ("library", ";", "Lesser General Public License", ";", "2.1"),
    "LGPL-3.0": ("library", ":", "Lesser General Public License", ",", "3"),
    "AGPL-3.0": ("program", ":", "Affero General Public License", ",", "3"),
}
#: Headers that licences ask for at the top of source files, where these are not the licence itself.
HEADERS = [
    *((name, _GNU.format(*words)) for name, words in _GNU_NAMES.items()),
    *((name, (_GNU + _GNU_REST).format(*words)) for name, words in _GNU_NAMES.items()),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                   'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                "software to the public domain worldwide. This software is distributed without any warranty. You should have received a "
                "copy of the CC0 Public Domain Dedication along with this software. If not, see "
                "<http://creativecommons.org/publicdomain/zero/1.0/>."),
]
#: Licences that are short enough to stand in full at the top of source files.
SHORT = ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Unlicense")
#: Similarity from which a whole licence file or header counts.
WHOLE = 0.6
#: What a sentence or a file name must hold to be looked at.
SPEAKS = r"(?i)licen[cs]|permission is hereby|redistribution and use|public domain|creative commons"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
#: Files that hold terms whatever they say; others, such as license_check.py, only count with a known licence.
TERMS_FILE = r"(?i)(^|/)(licen[cs]es?|copying|unlicense)([-_][^/.]*)?(\.(txt|md|rst|html?))?$"
WORD = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Comments of common languages at the top of a file.
TOP_COMMENT = (r"^\s*+(?:(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"\"\"(?s:.*?)\"\"\"|(?://|#|--|;|%)[^\n]*+)\s*+)++")
#: Lines without letters and digits, such as blank ones and those that only hold a comment mark.
PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"


def scan_licenses(files: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Licence of every file.

    ``files`` needs ``file_id``, ``path`` (parts separated by ``/``) and ``text``;
    other columns are ignored. ``threshold`` is the least similarity of a single
    sentence. Returns one row per input row: ``file_id``, ``license`` (SPDX
    identifier or null), ``similarity`` of its text, header or notice, and
    ``found_in``: ``file`` for a notice of its own, ``directory`` where it is
    inherited, null without any. A null or empty text has no notice, and no terms
    in a licence file; a null path has no directory. Ties go to the identifier that comes last in the alphabet.
    """
    rows = files.select("file_id", "path", "text", F.xxhash64("file_id", "path", "text").alias("row"))
    own = _matches(rows, threshold)
    base = rows.select("file_id", "path", "row").join(own, "row", "left")
    terms = F.col("path").rlike(TERMS_FILE) & F.col("text").rlike(r"\S")
    stated = rows.where(F.col("path").rlike(LICENCE_FILE)).select("row", _parent("path").alias("directory"), terms.alias("terms")).join(
        own, "row", "left").where("license is not null or terms")
    best = F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license")).alias("inherited")
    directories = stated.groupBy("directory").agg(best)
    missing = base.where("license is null and path is not null").select(_parent("path").alias("within")).distinct()
    parts = F.split("within", "/")
    above = missing.select("within", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).select(
        "within", "depth", F.array_join(F.slice(F.split("within", "/"), F.lit(1), F.col("depth")), "/").alias("directory"))
    nearest = above.join(directories, "directory").groupBy("within").agg(F.max_by("inherited", "depth").alias("inherited"))
    joined = base.join(nearest, _parent("path") == F.col("within"), "left")
    return joined.select(
        "file_id", F.coalesce("license", "inherited.license").alias("license"),
        F.coalesce("similarity", "inherited.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), "file").when(F.col("inherited").isNotNull(), "directory").alias("found_in"))


def _parent(path: str) -> Column:
    """Directory of a path; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def license_texts() -> dict[str, str]:
    """Full texts of the licences by SPDX identifier."""
    return {file.stem: file.read_text("utf-8") for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def template_weights(spark: SparkSession) -> tuple[DataFrame, dict[str, float]]:
    """TF-IDF weights of all templates, each of length 1, and the weight of a word that a single template of a kind has.

    The table has ``kind`` (``text``, ``header`` or ``notice``), ``part`` (number of the template), ``license``,
    ``word``, ``idf`` and ``weight``.
    """
    texts = license_texts()
    templates = {
        "text": list(texts.items()),
        "header": [*HEADERS, *((name, texts[name]) for name in SHORT)],
        "notice": [(name, part) for name, notice in NOTICES.items() for part in notice.split(". ")],
    }
    rows, rarest = [], {}
    for kind, group in templates.items():
        counted = [Counter(re.findall(WORD, text.lower())) for _, text in group]
        held_by = Counter(word for words in counted for word in words)
        rarest[kind] = math.log(len(group) + 1)
        idf = {word: math.log((len(group) + 1) / n) for word, n in held_by.items()}
        for part, ((name, _), words) in enumerate(zip(group, counted)):
            length = math.sqrt(sum((n * idf[word]) ** 2 for word, n in words.items()))
            rows += [(kind, part, name, word, idf[word], n * idf[word] / length) for word, n in words.items()]
    columns = ("kind", "part", "license", "word", "idf", "weight")
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows)))))), rarest


def _passages(rows: DataFrame) -> DataFrame:
    """(row, kind, passage) for all that is compared: whole licence files, top comments and paragraphs, and sentences."""
    text = F.col("text")
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array(text)).otherwise(F.array())
    headers = F.concat(F.array(F.regexp_extract(text, TOP_COMMENT, 0)), F.split(text, PARAGRAPH_END))
    sentences = F.split(text, r"\n|(?<=\.)[ \t]+(?=[A-Z])")
    kinds = [F.struct(F.lit(kind).alias("kind"), parts.alias("parts")) for kind, parts in (
        ("text", whole), ("header", headers), ("notice", sentences))]
    return rows.where(text.rlike(SPEAKS)).select("row", F.inline(F.array(*kinds))).select(
        "row", "kind", F.explode("parts").alias("passage")).where(F.col("passage").rlike(SPEAKS))


def _matches(rows: DataFrame, threshold: float) -> DataFrame:
    """Best licence per row whose text, headers or sentences come close enough to a template."""
    passages = _passages(rows).withColumn("key", F.md5("passage"))
    weights, rarest = template_weights(rows.sparkSession)
    words = F.regexp_extract_all(F.lower("passage"), F.lit(WORD), 0)
    # A notice that many files share is compared once.
    counted = passages.dropDuplicates(["kind", "key"]).select("kind", "key", F.explode(words).alias("word")).groupBy(
        "kind", "key", "word").agg(F.count("*").alias("times"))
    idf = weights.select("kind", "word", "idf").distinct()
    # A word of no template weighs as much as one that a single template has.
    rare = F.element_at(F.create_map(*[F.lit(x) for pair in rarest.items() for x in pair]), F.col("kind"))
    known = counted.join(F.broadcast(idf), ["kind", "word"], "left").withColumn("raw", F.col("times") * F.coalesce("idf", rare))
    lengths = known.groupBy("kind", "key").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    dots = known.join(F.broadcast(weights.drop("idf")), ["kind", "word"]).groupBy("kind", "key", "part", "license").agg(
        F.sum(F.col("raw") * F.col("weight")).alias("dot"))
    close = dots.join(lengths, ["kind", "key"]).select("kind", "key", "license", (F.col("dot") / F.col("length")).alias("similarity"))
    enough = F.when(F.col("kind") == "notice", F.lit(threshold)).otherwise(F.lit(WHOLE))
    rank = F.when(F.col("kind") == "text", 2).when(F.col("kind") == "header", 1).otherwise(0)
    best = close.where(F.col("similarity") >= enough).groupBy("kind", "key").agg(
        F.max(F.struct(rank.alias("rank"), "similarity", "license")).alias("best"))
    return passages.select("row", "kind", "key").join(best, ["kind", "key"]).groupBy("row").agg(F.max("best").alias("best")).select(
        "row", "best.license", "best.similarity")
