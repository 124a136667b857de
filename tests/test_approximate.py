"""Approximate jobs stay within their stated error against exact computations."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from wardlake.operators.labs import with_lab_flags
from wardlake.plans import clinical, quality
from wardlake.sources.tables import read_table


def test_distinct_patients_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    enc = read_table(spark, d, "encounters")
    exact = {r.doctor_id: (r.n, r.p) for r in enc.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("p")).collect()}
    got = {r.doctor_id: (r.encounters, r.approx_patients)
           for r in clinical.approx_distinct_patients_by_doctor(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (n, p) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - p) <= max(1, 0.05 * p)


def test_lab_quantiles_within_one_percent_of_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    values = {}
    for r in with_lab_flags(read_table(spark, d, "lab_results")).filter("result_numeric IS NOT NULL") \
            .select("test_name", "result_numeric").collect():
        values.setdefault(r.test_name, []).append(r.result_numeric)
    for r in clinical.approx_lab_value_quantiles(spark, d).collect():
        vals = sorted(values[r.test_name])
        n = len(vals)
        assert r.results == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert got in vals[lo - 1:hi]


def test_approx_profile_matches_exact_where_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r.column_name: r for r in quality.profile_columns(spark, d, table="diagnoses").collect()}
    for r in quality.approx_profile_columns(spark, d).collect():
        e = exact[r.column_name]
        assert (r.data_type, r.null_percentage, r.min_value, r.max_value) == \
            (e.data_type, e.null_percentage, e.min_value, e.max_value)
        assert abs(r.approx_distinct - e.distinct_count) <= max(1, 0.05 * e.distinct_count)
