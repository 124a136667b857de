"""Lab results: parsed values, flags, categories and lab-derived products.

Everything per row is a narrow projection that stays in whole-stage code
generation; only the patient join and the per-encounter or per-test
aggregates shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import age_in_years, as_of_literal, days_between, utc_date
from wardlake.functions.text import (
    LAB_CATEGORY_PATTERNS,
    first_number,
    lab_abnormal_flag,
    lab_category,
    lab_is_critical,
)


def with_lab_flags(labs: DataFrame) -> DataFrame:
    """Add ``result_numeric``, ``abnormal_flag`` (recomputed) and ``is_critical``."""
    value = first_number(F.col("result_value"))
    low, high = F.col("normal_range_low"), F.col("normal_range_high")
    with_value = labs.withColumn("result_numeric", value)
    v = F.col("result_numeric")
    return with_value.withColumns({
        "abnormal_flag": lab_abnormal_flag(v, low, high),
        "is_critical": lab_is_critical(v, low, high),
    })


def lab_flags(labs: DataFrame) -> DataFrame:
    """Per lab row: the parsed number, its flag against the range and the critical flag."""
    return with_lab_flags(labs).select(
        "lab_result_id", "result_value", "result_numeric", "abnormal_flag", "is_critical"
    )


def lab_categories(labs: DataFrame, patterns=LAB_CATEGORY_PATTERNS) -> DataFrame:
    """Per lab row: the test category of the last name pattern that matches."""
    return labs.select("lab_result_id", "test_name",
                       lab_category(F.col("test_name"), patterns).alias("test_category"))


def lab_analytics(labs: DataFrame, patients: DataFrame, patterns=LAB_CATEGORY_PATTERNS) -> DataFrame:
    """Per lab result of a known patient: demographics, age, category, value and flags."""
    joined = with_lab_flags(labs).join(
        patients.select("patient_id", "first_name", "last_name", "gender", "date_of_birth"),
        "patient_id", "inner",
    )
    return joined.select(
        "lab_result_id", "patient_id", "encounter_id", "first_name", "last_name", "gender",
        age_in_years(F.col("date_of_birth"), F.col("test_date")).alias("age_at_test"),
        "test_name",
        lab_category(F.col("test_name"), patterns).alias("test_category"),
        "test_date", "result_value", "result_numeric", "result_unit",
        "normal_range_low", "normal_range_high", "abnormal_flag", "is_critical",
    )


def critical_lab_alerts(labs: DataFrame) -> DataFrame:
    """Per encounter with critical results: how many, the first time and which tests."""
    critical = with_lab_flags(labs).filter(F.col("is_critical") & F.col("encounter_id").isNotNull())
    return critical.groupBy("encounter_id").agg(
        F.min("patient_id").alias("patient_id"),
        F.count(F.lit(1)).alias("critical_count"),
        F.min("test_date").alias("first_critical_at"),
        F.sort_array(F.collect_set("test_name")).alias("critical_tests"),
    )


def patient_lab_trend(labs: DataFrame) -> DataFrame:
    """Per patient and test with two or more numeric results: first, latest and their change."""
    rows = with_lab_flags(labs).filter(
        F.col("patient_id").isNotNull() & F.col("test_name").isNotNull()
        & F.col("test_date").isNotNull() & F.col("result_numeric").isNotNull()
    )
    distinct_rows = rows.dropDuplicates(labs.columns)
    order = F.struct(F.col("test_date"), F.col("lab_result_id").isNotNull(), F.col("lab_result_id"))
    agg = distinct_rows.groupBy("patient_id", "test_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.min("test_date").alias("first_date"),
        F.min_by("result_numeric", order).alias("first_value"),
        F.max("test_date").alias("last_date"),
        F.max_by("result_numeric", order).alias("last_value"),
    )
    return agg.filter(F.col("results") >= 2).select(
        "patient_id", "test_name", "results", "first_date", "first_value", "last_date",
        "last_value", (F.col("last_value") - F.col("first_value")).alias("change"),
    )


def approx_lab_value_quantiles(labs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per test name: numeric result count and approximate median and 90th percentile."""
    rows = with_lab_flags(labs).filter(F.col("result_numeric").isNotNull())
    agg = rows.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.percentile_approx("result_numeric", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("test_name", "results", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


#: Starts of the ICD-10 codes of diabetes mellitus.
DIABETES_CODES = r"^\s*(?i:E08|E09|E10|E11|E13)"


def diabetes_care_gaps(patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, as_of,
                       test_days: int = 365, control_limit: float = 9.0) -> DataFrame:
    """Living diabetic patients with their latest HbA1c test, whether one is due, and whether the value is too high.

    Diagnoses count if undated or dated up to ``as_of``, tests only if dated. Of tests at the same
    time the one with the highest ``lab_result_id`` counts. Repeated rows change nothing.
    """
    now = as_of_literal(as_of)
    diabetic = diagnoses.where(F.col("diagnosis_code").rlike(DIABETES_CODES) & (
        F.col("diagnosis_date").isNull() | (F.col("diagnosis_date") <= now))).select("patient_id").distinct()
    tests = labs.where(F.lower("test_name").contains("a1c") & (F.col("test_date") <= now))
    latest = with_lab_flags(tests).groupBy("patient_id").agg(F.max_by(
        F.struct("test_date", "result_numeric"), F.struct("test_date", "lab_result_id")).alias("last"))
    listed = patients.where(~F.col("status").eqNullSafe(F.lit("Deceased"))).select("patient_id").join(diabetic, "patient_id", "left_semi")
    days = days_between(F.col("last.test_date"), now)
    return listed.join(latest, "patient_id", "left").select(
        "patient_id", utc_date(F.col("last.test_date")).alias("last_test_date"), F.col("last.result_numeric").alias("last_value"),
        days.alias("days_since_test"), F.coalesce(days > test_days, F.lit(True)).alias("is_overdue"),
        F.coalesce(F.col("last.result_numeric") > control_limit, F.lit(False)).alias("is_uncontrolled"))
