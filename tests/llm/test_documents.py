"""Operators on documents against brute-force versions, on small rows made for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlake.llm.exact_duplicates import exact_duplicates
from wardlake.llm.language_model import Discounts, score_documents
from wardlake.llm.licenses import license_texts, scan_licenses
from wardlake.llm.mixing import mix_sources
from wardlake.llm.near_duplicates import near_duplicates
from wardlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, source string, kept string, size string, block string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, nulls, blanks only and one long text."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    out = [None, "", " \n\t", "One", "one", "Two words", "a  b", "ab", "é\x1cx y", "word " * 30_000]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(5, 200))
        out.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 6])):
            changed = list(base)
            for _ in range(rng.randint(0, 6)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            out.append("\n".join(changed) if rng.random() < 0.5 else " ".join(changed).upper())
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns besides doc_id and text bear names that the operators use themselves.
    rows = [(i * 3, t, [None, "a", "b", "c"][min(3, i % 7)], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize(("width", "block_bytes"), [(2, 32_000_000), (5, 32_000_000), (2, 2_000)])
def test_near_duplicates_match_all_pairs(docs, texts, width, block_bytes):
    sets = {}
    for i, text in enumerate(texts):
        w = words(text)
        sets[i * 3] = {tuple(w[j:j + width]) for j in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width, block_bytes=block_bytes).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("larger", [39, 40])
def test_near_duplicates_find_a_partner_that_exceeds_the_sketch(spark, larger):
    """Made-up pairs: 32 pairs of words, and the same with some more at the end."""
    rows = []
    for pair in range(40):
        said = [f"p{pair}w{i}" for i in range(larger + 1)]
        rows += [(2 * pair, " ".join(said[:33])), (2 * pair + 1, " ".join(said))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (larger if i % 2 else 32, i - i % 2) for i in range(80)}


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.xxhash64(c) * 0])
def test_exact_duplicates_match_a_dictionary_even_if_chunks_collide(docs, texts, chunk_hash):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), i * 3))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs, chunk_hash).collect()}
    assert got == want


def test_mix_takes_near_target_within_limits_and_repeats_itself(docs, texts):
    rows = mix_sources(docs, block=8).collect()
    assert {r.doc_id: r.size for r in rows} == {i * 3: len(words(t)) for i, t in enumerate(texts)}
    total = sum(r.size for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 2 * r.size
    weights = dict(zip([*sorted(s for s in by_source if s), None], [3, 1, 2, 3]))
    sizes = {s: sum(r.size for r in g) for s, g in by_source.items()}
    low, high = 0.0, 1e9
    for _ in range(200):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(rate * weights[s], 2 * sizes[s]) for s in sizes) < 1.5 * total else (low, rate)
    for source, group in by_source.items():
        assert group[0].target == pytest.approx(min(rate * weights[source], 2 * sizes[source]), rel=1e-6)
        assert abs(sum(r.taken for r in group) - group[0].target) <= max(r.size for r in group)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5), block=8).collect())


def test_language_model_matches_brute_force_and_sums_to_one(docs, texts):
    held = {i * 3: i % 4 == 1 for i in range(len(texts))}
    tokens = {i * 3: [*words(t), "</s>"] for i, t in enumerate(texts)}
    single, pair = Counter(), Counter()
    for i, t in tokens.items():
        if not held[i]:
            single.update(t)
            pair.update(zip(["<s>", *t], t))
    single_cut, pair_cut = (
        Discounts(np.array([c.total(), len(c), *(Counter(c.values())[r] for r in range(1, 7))])) for c in (single, pair))
    seen = {**single, "<s>": len(texts) - sum(held.values())}

    def kept(cut, count):
        return count * (cut.factors[count] if count <= 5 else 1)

    def lower(word):
        return kept(single_cut, single[word]) / (single.total() + 1) if word in single else single_cut.unseen

    after = defaultdict(list)
    for (h, w), c in pair.items():
        after[h].append((w, kept(pair_cut, c) / (seen[h] + 1)))
    backoff = {h: (1 - sum(p for _, p in f)) / (1 - sum(lower(w) for w, _ in f)) for h, f in after.items()}
    chance = {(h, w): p for h, f in after.items() for w, p in f}

    def probability(h, w):
        return chance.get((h, w)) or backoff.get(h, 1) * lower(w)

    assert sum(probability("w1", w) for w in [*single, "never seen"]) == pytest.approx(1)
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") / 3 % 4 == 1, block_tokens=500).collect()}
    assert len(got) == len(texts)
    for i, t in tokens.items():
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known) == (held[i], len(t), sum(w in single for w in t))
        assert got[i].train_tokens == single.total()
        assert got[i].base_score == pytest.approx(sum(math.log10((single[w] + 1) / (single.total() + len(single) + 1)) for w in t))
        assert got[i].score == pytest.approx(sum(math.log10(probability(h, w)) for h, w in zip(["<s>", *t], t)), rel=1e-4)


def test_toxicity_on_held_out_rows_and_neutral_mentions(spark):
    """Made-up sentences: the insult marks toxic rows, and one group is only named in them."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        said = rng.choices([f"word{j}" for j in range(50)], k=12) + ["dreadful"] * toxic + ["immigrants"] * (toxic and rng.random() < 0.9)
        rng.shuffle(said)
        rows.append((i, " ".join(said).capitalize() + ".", toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.where("doc_id < 400").drop("text"))
    got = {r.doc_id: r.score for r in score_toxicity(table.drop("toxic"), model).collect()}
    assert all((got[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 400)
    assert model.score("Immigrants read word1") < 0.5
    # Where half of the toxic rows hold no insult, a plain model takes the name of the group for one.
    vague = table.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("dreadful"), F.lit(""))).otherwise(F.col("text")))
    plain, fair = (train_toxicity(vague.drop("toxic"), table.drop("text"), swap_penalty=p) for p in (0.0, 1.0))
    assert plain.score("immigrants") - plain.score("women") > 0.5 > 0.1 > abs(fair.score("immigrants") - fair.score("women"))
    assert model.score(None) == model.score("") < 0.5
    assert train_toxicity(table.drop("toxic"), table.where("doc_id < 0").drop("text")) == ToxicityModel({}, -30.0)


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    rows = [
        (1, "repo/LICENSE", "Released under the MIT License."), (2, "repo/src/a.py", "print(1)"),
        (3, "repo/src/b.py", "# Licensed under the Apache License, Version 2.0.\ncode"), (4, "repo/lib/COPYING", "Licensed under CC BY-NC 4.0."),
        (5, "repo/lib/deep/er/c.py", ""), (6, "other/d.py", None), (7, None, "Released under the MIT License."), (8, None, None),
        (9, "repo/e.py", "We ask for a fishing licence before the trip"), (9, "repo/e.py", "We ask for a fishing licence before the trip"),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, text string").withColumn("license", F.lit("clash"))
    got = sorted((r.file_id, r.license, r.found_in) for r in scan_licenses(files).collect() if r.license)
    assert got == [
        (1, "MIT", "file"), (2, "MIT", "directory"), (3, "Apache-2.0", "file"), (4, "CC-BY-NC-4.0", "file"),
        (5, "CC-BY-NC-4.0", "directory"), (7, "MIT", "file"), (9, "MIT", "directory"), (9, "MIT", "directory")]
    assert scan_licenses(files).count() == len(rows)


def test_unknown_terms_end_inheritance(spark):
    """Made-up terms of a vendor, beside and below known licences."""
    terms = "All rights reserved. No licence to copy this software is granted."
    rows = ["repo/LICENSE", "repo/a.py", "repo/vendor/LICENSE.txt", "repo/vendor/x/b.py", "repo/vendor/x/y/LICENSE", "repo/vendor/x/y/c.py",
            "repo/tools/license_check.py", "repo/tools/d.py", "repo/blank/COPYING", "repo/blank/e.py", "repo/two/LICENSE-vendor", "repo/two/LICENSE-MIT", "repo/two/f.py"]
    texts = {"repo/LICENSE": "Released under the MIT License.", "repo/vendor/LICENSE.txt": terms, "repo/two/LICENSE-vendor": terms,
             "repo/vendor/x/y/LICENSE": "Licensed under the Apache License, Version 2.0", "repo/two/LICENSE-MIT": "Released under the MIT License.",
             "repo/tools/license_check.py": "print('licence')", "repo/blank/COPYING": " \n"}
    files = spark.createDataFrame([(i, path, texts.get(path, "1")) for i, path in enumerate(rows)], "file_id long, path string, text string")
    got = {rows[r.file_id]: r.license for r in scan_licenses(files).collect()}
    own = {"repo/vendor/LICENSE.txt": None, "repo/vendor/x/b.py": None, "repo/vendor/x/y/LICENSE": "Apache-2.0", "repo/vendor/x/y/c.py": "Apache-2.0"}
    assert got == dict.fromkeys(rows, "MIT") | own
    assert scan_licenses(files.where("file_id < 0")).count() == 0


def test_licence_files_and_standard_headers_are_compared_as_a_whole(spark):
    """Full texts under a made-up copyright line, and headers as source files carry them."""
    gnu = ["Copyright (C) 2011 Example Authors", "", "This program is free software; you can redistribute it and/or modify",
           "it under the terms of the GNU General Public License as published by", "the Free Software Foundation; either version {} of the License, or",
           "(at your option) any later version.", "", "This program is distributed in the hope that it will be useful,",
           "but WITHOUT ANY WARRANTY. See the GNU General Public License for more details."]
    want, rows = {}, []
    for name, text in license_texts().items():
        rows += [(f"{name}/LICENSE", "Copyright (c) 2011 Example Authors\n\n" + text), (f"{name}/src/a.py", "print(1)")]
        want |= {f"{name}/LICENSE": (name, "file"), f"{name}/src/a.py": (name, "directory")}
    for version in "23":
        lines = [line.format(version) for line in gnu]
        rows += [(f"{version}/a.py", "\n".join(f"# {line}" for line in lines) + "\n\nimport os\n"),
                 (f"{version}/a.c", "/* " + "\n   ".join(lines) + " */\n#include <stdio.h>\n")]
        want |= {f"{version}/a.{end}": (f"GPL-{version}.0", "file") for end in ("py", "c")}
    text = "/*\n" + license_texts()["BSD-2-Clause"] + "*/\nint main() { puts(\"Released under the MIT License\"); }"
    rows.append(("bsd/a.c", text))
    files = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "file_id long, path string, text string")
    got = {rows[r.file_id][0]: (r.license, r.found_in) for r in scan_licenses(files).collect()}
    assert got == want | {"bsd/a.c": ("BSD-2-Clause", "file")}


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    for result in (near_duplicates(none), exact_duplicates(none), mix_sources(none), score_documents(none, F.lit(False)),
                   score_toxicity(none, ToxicityModel({}, 0.0))):
        assert result.count() == 0
