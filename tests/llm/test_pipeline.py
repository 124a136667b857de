"""The stages of the corpus pipeline on rows whose ids repeat or are missing; all texts are made up."""

from __future__ import annotations

import random

import pytest

from wardlake.llm import jobs


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(4)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_rows_are_dropped_not_ids(spark, texts):
    a, b, c, d = texts
    near = a.replace(a.split()[40], "other", 1)
    rows = [(1, a), (1, b), (2, a + " "), (None, c), (None, c), (3, d), (3, d), (None, None), (4, ""), (5, near)]
    docs = frame(spark, [(i, t, "en", "web", 0) for i, t in rows])
    exact = jobs.drop_exact_duplicates(spark, docs, "")
    assert exact.columns == docs.columns
    assert sorted((r.text or "").strip() for r in exact.collect()) == sorted(["", a, b, c, d, near])
    left = [(r.text or "").strip() for r in jobs.drop_near_duplicates(spark, exact, "").collect()]
    assert len(left) == 5 and {b, c, d, ""} < set(left) and len({a, near} & set(left)) == 1


def test_mixing_repeats_rows_of_any_id(spark, texts):
    docs = frame(spark, [(i, t + f" {i} {s}", "en", s, 0) for t in texts for i in (1, None) for s in ("a", "b", None)])
    mixed = jobs.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == pytest.approx(1.5 * 24 * 82, rel=0.1)
    assert jobs.mix(spark, docs.limit(0), "").count() == 0
