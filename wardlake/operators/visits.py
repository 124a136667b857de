"""Encounter-level clinical products: primary diagnosis, code sets, stays and readmissions.

Plan shape. Diagnoses and procedures are reduced to one row per encounter in a
single aggregation over their union (one shuffle on ``encounter_id``, partial
aggregation on the map side), so the primary diagnosis and both code sets come
out of one pass. Readmission flags need each patient's visits in order: the
previous and next visit and the running episode number come from windows per
(patient, time slice), where only a patient with very many visits is cut into
several slices (``wardlake.operators.sequencing``), so one hot patient never
sorts in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import age_in_years, days_between
from wardlake.operators import sequencing as S

READMISSION_DAYS = 30

PATIENT_DEMOGRAPHICS = ["patient_id", "first_name", "last_name", "gender", "date_of_birth"]


def _diagnosis_order_key() -> F.Column:
    """Struct whose minimum is the primary diagnosis row.

    Earliest date first, then smallest rank, code and description; NULLs of
    each field sort after values.
    """
    d, r = F.col("diagnosis_date"), F.col("diagnosis_rank")
    c, t = F.col("diagnosis_code"), F.col("diagnosis_description")
    return F.struct(
        d.isNull().alias("d_null"), d.alias("d"),
        r.isNull().alias("r_null"), r.alias("r"),
        c.isNull().alias("c_null"), c.alias("code"),
        t.isNull().alias("t_null"), t.alias("description"),
    )


def primary_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Code and description of each encounter's earliest-dated diagnosis row."""
    return (
        diagnoses.filter(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(F.min(_diagnosis_order_key()).alias("k"))
        .select(
            "encounter_id",
            F.col("k.code").alias("primary_diagnosis_code"),
            F.col("k.description").alias("primary_diagnosis_description"),
        )
    )


def encounter_children(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per encounter: primary diagnosis, row counts and sorted distinct codes, in one aggregation."""
    diag = diagnoses.select(
        "encounter_id",
        F.lit(True).alias("is_diag"),
        F.col("diagnosis_code").alias("code"),
        _diagnosis_order_key().alias("k"),
    )
    proc = procedures.select(
        "encounter_id",
        F.lit(False).alias("is_diag"),
        F.col("procedure_code").alias("code"),
        F.lit(None).cast(diag.schema["k"].dataType).alias("k"),
    )
    is_diag = F.col("is_diag")
    agg = (
        diag.unionByName(proc)
        .filter(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(
            F.count_if(is_diag).alias("diagnosis_count"),
            F.sort_array(F.collect_set(F.when(is_diag, F.col("code")))).alias("dcodes"),
            F.count_if(~is_diag).alias("procedure_count"),
            F.sort_array(F.collect_set(F.when(~is_diag, F.col("code")))).alias("pcodes"),
            F.min("k").alias("k"),
        )
    )
    return agg.select(
        "encounter_id",
        F.col("k.code").alias("primary_diagnosis_code"),
        F.col("k.description").alias("primary_diagnosis_description"),
        F.col("diagnosis_count").cast("long").alias("diagnosis_count"),
        F.when(F.col("diagnosis_count") > 0, F.col("dcodes")).alias("all_diagnosis_codes"),
        F.col("procedure_count").cast("long").alias("procedure_count"),
        F.when(F.col("procedure_count") > 0, F.col("pcodes")).alias("all_procedure_codes"),
    )


def encounter_code_sets(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per encounter: diagnosis and procedure row counts and sorted distinct code sets."""
    return encounter_children(diagnoses, procedures).select(
        "encounter_id", "diagnosis_count", "all_diagnosis_codes",
        "procedure_count", "all_procedure_codes",
    )


def patient_visits(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounters inner-joined to their patient (repeated encounter rows repeat)."""
    wanted = [c for c in PATIENT_DEMOGRAPHICS if c in patients.columns]
    return encounters.join(patients.select(*wanted), "patient_id", "inner")


def readmission_flag(prev_discharge: F.Column, encounter_date: F.Column,
                     days: int = READMISSION_DAYS) -> F.Column:
    """True when the gap from the previous discharge to this visit is at most ``days``."""
    return F.coalesce(days_between(prev_discharge, encounter_date) <= F.lit(days), F.lit(False))


def visit_order_columns() -> list:
    """Each patient's visits by date (NULLs first), then encounter id."""
    return [F.col("encounter_date").asc_nulls_first(), F.col("encounter_id").asc_nulls_first()]


def _flag_readmissions(visits: DataFrame, days: int, max_rows: int) -> DataFrame:
    """Sliced visits with ``_pos`` and ``is_readmission`` (hot patients split, see ``sequencing``)."""
    sliced = S.with_positions(S.add_slices(visits, "patient_id", "encounter_date", max_rows),
                              "patient_id", visit_order_columns())
    prev = S.previous_value(sliced, "patient_id", visit_order_columns(), "discharge_date", "_prev_discharge")
    return prev.withColumn(
        "is_readmission", readmission_flag(F.col("_prev_discharge"), F.col("encounter_date"), days)
    ).drop("_prev_discharge")


def with_readmissions(visits: DataFrame, days: int = READMISSION_DAYS,
                      max_rows: int = S.DEFAULT_MAX_ROWS) -> DataFrame:
    """Add ``is_readmission`` and ``next_is_readmission`` over each patient's visit order."""
    flagged = _flag_readmissions(visits, days, max_rows)
    nxt = S.next_value(flagged, "patient_id", visit_order_columns(), "is_readmission", "next_is_readmission")
    return nxt.withColumn(
        "next_is_readmission", F.coalesce(F.col("next_is_readmission"), F.lit(False))
    ).drop(*S.HELPER_COLUMNS)


def readmissions(encounters: DataFrame, patients: DataFrame, days: int = READMISSION_DAYS,
                 max_rows: int = S.DEFAULT_MAX_ROWS) -> DataFrame:
    """Flag visits that begin within ``days`` of the same patient's previous discharge."""
    visits = patient_visits(encounters.select("encounter_id", "patient_id", "encounter_date",
                                              "discharge_date"), patients.select("patient_id"))
    return _flag_readmissions(visits, days, max_rows).select(
        "encounter_id", "patient_id", "encounter_date", "is_readmission")


def stay_and_age(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Per visit of a known patient: stay length in days and age at the visit."""
    visits = encounters.select("encounter_id", "patient_id", "encounter_date", "discharge_date").join(
        patients.select("patient_id", "date_of_birth"), "patient_id", "inner"
    )
    return visits.select(
        "encounter_id", "patient_id",
        days_between(F.col("encounter_date"), F.col("discharge_date")).alias("length_of_stay_days"),
        age_in_years(F.col("date_of_birth"), F.col("encounter_date")).alias("age_at_visit"),
    )


def _visit_summary_rows(patients: DataFrame, encounters: DataFrame, diagnoses: DataFrame,
                        procedures: DataFrame, days: int = READMISSION_DAYS,
                        with_next: bool = False) -> DataFrame:
    # The encounter row carries its own diagnosis code; the product reports the
    # one chosen from the diagnoses table instead.
    visits = patient_visits(encounters.drop("primary_diagnosis_code"), patients)
    if with_next:
        visits = with_readmissions(visits, days)
    else:
        visits = _flag_readmissions(visits, days, S.DEFAULT_MAX_ROWS).drop(*S.HELPER_COLUMNS)
    children = encounter_children(diagnoses, procedures)
    joined = visits.join(children, "encounter_id", "left")
    return joined.filter(
        F.col("encounter_id").isNotNull()
        & F.col("patient_id").isNotNull()
        & F.col("encounter_date").isNotNull()
    )


def patient_visit_summary(patients: DataFrame, encounters: DataFrame, diagnoses: DataFrame,
                          procedures: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """One row per visit of a known patient with diagnoses, procedures, stay, age and readmission."""
    rows = _visit_summary_rows(patients, encounters, diagnoses, procedures, days)
    return rows.select(
        "encounter_id", "patient_id", "first_name", "last_name", "gender", "date_of_birth",
        "encounter_date", "discharge_date", "encounter_type", "department_id", "doctor_id",
        "primary_diagnosis_code", "primary_diagnosis_description",
        F.coalesce(F.col("diagnosis_count"), F.lit(0)).cast("long").alias("diagnosis_count"),
        "all_diagnosis_codes",
        F.coalesce(F.col("procedure_count"), F.lit(0)).cast("long").alias("procedure_count"),
        "all_procedure_codes",
        days_between(F.col("encounter_date"), F.col("discharge_date")).alias("length_of_stay_days"),
        age_in_years(F.col("date_of_birth"), F.col("encounter_date")).alias("age_at_visit"),
        "is_readmission",
    )


def readmission_rate_by_diagnosis(patients: DataFrame, encounters: DataFrame, diagnoses: DataFrame,
                                  procedures: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Share of index visits followed by a readmission, per primary diagnosis code."""
    rows = _visit_summary_rows(patients, encounters, diagnoses, procedures, days, with_next=True)
    stay = days_between(F.col("encounter_date"), F.col("discharge_date"))
    agg = rows.groupBy("primary_diagnosis_code").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("next_is_readmission")).cast("long").alias("readmitted"),
        F.avg(stay).alias("avg_length_of_stay_days"),
    )
    return agg.select(
        "primary_diagnosis_code", "encounters", "readmitted",
        F.round(F.col("readmitted") / F.col("encounters"), 4).alias("readmission_rate"),
        "avg_length_of_stay_days",
    )


def episodes_of_care(encounters: DataFrame, patients: DataFrame, days: int = READMISSION_DAYS,
                     max_rows: int = S.DEFAULT_MAX_ROWS) -> DataFrame:
    """Chains of visits linked by readmissions: one row per patient and episode."""
    visits = patient_visits(
        encounters.select("encounter_id", "patient_id", "encounter_date", "discharge_date"),
        patients.select("patient_id"),
    )
    flagged = _flag_readmissions(visits, days, max_rows)
    starts = F.when(F.col("is_readmission"), 0).otherwise(1)
    numbered = S.running_sum(flagged, "patient_id", visit_order_columns(), starts, "episode_no").withColumn(
        "episode_no", F.col("episode_no").cast("int"))
    first_key = F.struct(
        F.col("encounter_date").isNotNull().alias("has_date"), F.col("encounter_date").alias("d"),
        F.col("encounter_id").isNotNull().alias("has_id"), F.col("encounter_id").alias("id"),
    )
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min(first_key).getField("id").alias("first_encounter_id"),
        F.min("encounter_date").alias("first_encounter_date"),
        F.max("discharge_date").alias("last_discharge_date"),
        F.count(F.lit(1)).alias("encounter_count"),
    )


def encounter_volume_monthly(encounters: DataFrame) -> DataFrame:
    """Monthly distinct visits, distinct patients and mean stay per visit type and department."""
    from wardlake.functions.dates import utc_date

    rows = encounters.filter(F.col("encounter_date").isNotNull())
    distinct_rows = rows.dropDuplicates()
    month = F.trunc(utc_date(F.col("encounter_date")), "month")
    stay = days_between(F.col("encounter_date"), F.col("discharge_date"))
    keyed = distinct_rows.select(
        month.alias("month"), "encounter_type", "department_id", "encounter_id", "patient_id",
        stay.alias("stay"),
    )
    return keyed.groupBy("month", "encounter_type", "department_id").agg(
        F.count_distinct("encounter_id").alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.avg("stay").alias("avg_length_of_stay_days"),
    )


def approx_distinct_patients_by_doctor(encounters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per attending doctor: exact visit rows and a HyperLogLog++ count of distinct patients."""
    return encounters.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"),
    )
