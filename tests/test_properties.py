"""Properties that hold whatever the data: partition independence, score bounds, no identifiers,
and batch accounting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wardlake.functions.privacy import IDENTIFIER_COLUMNS
from wardlake.operators import catalog as G
from wardlake.operators import visits
from wardlake.plans import quality, research
from wardlake.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_visit_summary_survives_repartitioning(spark, data_root):
    d = os.path.join(data_root, "odd")
    tables = [read_table(spark, d, n) for n in ("patients", "encounters", "diagnoses", "procedures")]
    shuffled = [t.repartition(7, F.rand(seed=11)) for t in tables]
    cols = ["encounter_id", "patient_id", "primary_diagnosis_code", "diagnosis_count", "procedure_count",
            "length_of_stay_days", "age_at_visit", "is_readmission"]
    a = visits.patient_visit_summary(*tables).select(cols)
    b = visits.patient_visit_summary(*shuffled).select(cols)
    assert _same(a, b)


def test_scores_stay_between_zero_and_one(spark, data_root):
    d = os.path.join(data_root, "odd")
    for df in (quality.completeness(spark, d), quality.uniqueness(spark, d), quality.value_range(spark, d),
               quality.referential_integrity(spark, d), quality.freshness(spark, d),
               quality.quality_checks(spark, d)):
        assert df.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0


def test_cohort_has_no_identifier_columns(spark, data_root):
    cohort = research.deidentified_cohorts(spark, os.path.join(data_root, "odd"), publish=False)
    assert not set(cohort.columns) & set(IDENTIFIER_COLUMNS)
    assert cohort.filter(F.length("patient_id") != 64).count() == 0


def test_batches_account_for_every_row(spark):
    # Made-up catalog rows and a batch of incoming reviews.
    products = spark.createDataFrame([("p1",), ("p2",)], "id string")
    reviews = spark.createDataFrame([("r0", "u1", "p1", 5, "ok", None)],
                                    "id string, user_id string, product_id string, rating int, comment string, "
                                    "created_at timestamp")
    incoming = spark.createDataFrame(
        [(1, None, "n1", "u1", "p1", 4, "again"), (2, None, "n2", "u2", "p1", 3, "first"),
         (3, None, "n3", "u2", "p1", 2, "second"), (4, None, "n4", "u3", "p9", 1, "unknown")],
        "seq long, at timestamp, id string, user_id string, product_id string, rating int, comment string")
    state, rejected = G.admit_reviews(reviews, incoming, products)
    admitted = state.count() - reviews.count()
    assert admitted + rejected.count() == incoming.count()
    assert sorted(r.reason for r in rejected.collect()) == ["already_reviewed", "already_reviewed", "unknown_product"]
