"""The product build plans use no Cartesian product, nested-loop join or Python UDF."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from wardlake.plans.quality import PRODUCTS, build_products

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


@pytest.mark.parametrize("name", PRODUCTS)
def test_product_plan(spark, data_root, name):
    df = build_products(spark, os.path.join(data_root, "sf0.01"))[name]
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    plan = text.getvalue()
    assert not [op for op in FORBIDDEN if op in plan]
    assert "Scan parquet" in plan and "ReadSchema" in plan


def test_prescriptions_are_shuffled_once(spark):
    """Totals of patients come without another shuffle of whole prescriptions, also where a patient is cut into slices."""
    from wardlake.operators.medications import _history_columns

    # Made up for the test.
    rows = spark.range(300).selectExpr(
        "id AS prescription_id", "id % 9 AS patient_id", "IF(id % 4 = 0, null, concat('m', id * 7 % 11)) AS medication_name", "concat(id, ' mg') AS dosage",
        "IF(id % 13 = 0, null, timestamp_seconds(id * 7919 % 1000)) AS prescription_date", "current_timestamp() AS start_date", "current_timestamp() AS end_date")
    text, threshold = io.StringIO(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(text):
            _history_columns(rows, "2025-01-15").explain(mode="formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(") Exchange\n" in part and "dosage" in part for part in text.getvalue().split("\n\n")) == 1
    totals = rows.groupBy("patient_id").agg(F.count("*"), F.count_distinct("medication_name"))
    for limit in (1_000_000, 2):
        got = _history_columns(rows, "2025-01-15", limit)
        assert got.select("patient_id", "total_patient_prescriptions", "unique_medications_per_patient").distinct().exceptAll(totals).isEmpty()
        assert got.select("patient_id", "patient_prescription_seq").distinct().count() == 300
