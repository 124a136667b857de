"""Prescription products: patient medication history, popularity and polypharmacy.

The per-patient sequence is a running count in (patient, time slice)
windows, so one patient with very many prescriptions never sorts in a single
task; per-patient totals are a grouped aggregate. Popularity is a
grouped count (partial aggregation on the map side) whose result has one row
per distinct medication name; that result is ranked by a distributed sort
(``sequencing.global_positions``), not in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import age_in_years, as_of_literal, days_between, utc_date
from wardlake.operators import sequencing as S


def _history_columns(prescriptions: DataFrame, as_of, max_rows: int = S.DEFAULT_MAX_ROWS) -> DataFrame:
    """Sequence, patient totals, duration and activity.

    The sequence is a running count over each patient's prescriptions in
    (time slice) windows, so a patient with very many prescriptions is sorted
    in several tasks. Totals come from the same windows, without another shuffle
    of the rows; only patients of several slices have theirs joined back.
    """
    order = [F.col("prescription_date").asc_nulls_first(), F.col("prescription_id").asc_nulls_first()]
    sliced = S.with_positions(S.add_slices(prescriptions, "patient_id", "prescription_date", max_rows),
                              "patient_id", order)
    seq = S.running_sum(sliced, "patient_id", order, F.lit(1), "patient_prescription_seq")
    whole = sliced.filter(F.col(S.HOT)).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("medication_name").alias("_names"))
    same = Window.partitionBy("patient_id", S.SLICE)
    # Names without NULL have consecutive ranks.
    ranked = seq.withColumn("_rank", F.when(
        F.col("medication_name").isNotNull(), F.dense_rank().over(same.orderBy("medication_name"))).cast("long"))
    counted = ranked.withColumns({
        "_n": F.count(F.lit(1)).over(same),
        "_kinds": F.coalesce(F.max("_rank").over(same) - F.min("_rank").over(same) + 1, F.lit(0)),
    }).drop(*S.HELPER_COLUMNS)
    end = F.col("end_date")
    return counted.join(F.broadcast(whole), "patient_id", "left").withColumns({
        "total_patient_prescriptions": F.coalesce("_rows", "_n"),
        "unique_medications_per_patient": F.coalesce("_names", "_kinds"),
        "patient_prescription_seq": F.col("patient_prescription_seq").cast("int"),
        "medication_duration_days": days_between(F.col("start_date"), end),
        "is_active": end.isNull() | (end >= as_of_literal(as_of)),
    })


def prescription_history(prescriptions: DataFrame, patients: DataFrame, as_of) -> DataFrame:
    """Per prescription of a known patient: history position, patient totals, duration, activity."""
    known = prescriptions.join(patients.select("patient_id"), "patient_id", "inner")
    return _history_columns(known, as_of).select(
        "prescription_id", "patient_id", "patient_prescription_seq", "total_patient_prescriptions",
        "unique_medications_per_patient", "medication_duration_days", "is_active",
    )


def medication_popularity(prescriptions: DataFrame) -> DataFrame:
    """Prescription count per medication name (NULL included) and its rank by that count."""
    counts = prescriptions.groupBy("medication_name").agg(
        F.count(F.lit(1)).alias("global_prescription_count")
    )
    order = [F.col("global_prescription_count").desc(), F.col("medication_name").asc_nulls_first()]
    return S.global_positions(counts, order, "medication_popularity_rank")


def medication_summary(prescriptions: DataFrame, patients: DataFrame, doctors: DataFrame, as_of) -> DataFrame:
    """Per prescription of a known patient: patient, prescriber, history and popularity."""
    known = prescriptions.join(
        patients.select("patient_id", "first_name", "last_name", "gender", "date_of_birth"),
        "patient_id", "inner",
    )
    history = _history_columns(known, as_of)
    popularity = medication_popularity(prescriptions.select("medication_name")).filter(
        F.col("medication_name").isNotNull()
    )
    prescribers = doctors.select(
        "doctor_id",
        F.col("first_name").alias("doctor_first_name"),
        F.col("last_name").alias("doctor_last_name"),
        F.col("specialty").alias("doctor_specialty"),
    )
    joined = history.join(prescribers, "doctor_id", "left").join(popularity, "medication_name", "left")
    return joined.select(
        "prescription_id", "patient_id", "encounter_id", "first_name", "last_name", "gender",
        age_in_years(F.col("date_of_birth"), F.col("prescription_date")).alias("age_at_prescription"),
        "medication_name", "dosage", "frequency", "prescription_date", "start_date", "end_date",
        "medication_duration_days", "is_active", "doctor_id", "doctor_first_name",
        "doctor_last_name", "doctor_specialty", "patient_prescription_seq",
        "total_patient_prescriptions", "unique_medications_per_patient",
        "global_prescription_count", "medication_popularity_rank",
    )


def active_polypharmacy_patients(prescriptions: DataFrame, as_of, threshold: int = 5) -> DataFrame:
    """Patients with at least ``threshold`` distinct medications active at ``as_of``."""
    end = F.col("end_date")
    active = prescriptions.filter(
        (end.isNull() | (end >= as_of_literal(as_of)))
        & F.col("patient_id").isNotNull() & F.col("medication_name").isNotNull()
    )
    per_patient = active.groupBy("patient_id").agg(
        F.sort_array(F.collect_set("medication_name")).alias("medication_names")
    )
    return per_patient.select(
        "patient_id", F.size("medication_names").cast("long").alias("active_medications"),
        "medication_names",
    ).filter(F.col("active_medications") >= threshold)


def medication_adherence(prescriptions: DataFrame, first_day: str, last_day: str, adherent: float = 0.8) -> DataFrame:
    """Share of days on which a patient was supplied with a medication, from the first supplied day of a period to its end.

    A prescription supplies every day from ``start_date`` to ``end_date``, or without end. Names are
    compared without case and outer blanks. Rows without patient, name or start and rows that end
    before they start supply nothing. Overlapping prescriptions are joined as intervals:
    of those that start on one day only the longest counts, so no patient has more rows than
    the period has days, and no row is expanded into days.
    """
    start, end = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    name = F.lower(F.regexp_replace("medication_name", r"^\s+|\s+$", ""))
    begun, ended = utc_date(F.col("start_date")), F.coalesce(utc_date(F.col("end_date")), end)
    supplied = prescriptions.where(F.col("patient_id").isNotNull() & (name != "") & (F.col("end_date").isNull() | (begun <= ended))).select(
        "patient_id", name.alias("medication"), F.greatest(begun, start).alias("begin"), F.least(ended, end).alias("end")).where(
        begun.isNotNull() & (F.col("begin") <= F.col("end")))
    longest = supplied.groupBy("patient_id", "medication", "begin").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("patient_id", "medication").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    # Days that an earlier interval covers don't count again.
    fresh = F.greatest(F.col("begin"), F.date_add(F.max("end").over(earlier), 1))
    new_days = F.greatest(F.lit(0), F.datediff("end", fresh) + 1)
    return longest.withColumn("new_days", new_days).groupBy("patient_id", "medication").agg(
        F.min("begin").alias("first_day"), F.sum("new_days").cast("int").alias("days_covered")).withColumn(
        "days_in_period", F.datediff(end, "first_day") + 1).withColumn("adherence", F.col("days_covered") / F.col("days_in_period")).select(
        "patient_id", "medication", "first_day", "days_in_period", "days_covered", "adherence",
        (F.col("adherence") >= adherent).alias("is_adherent"))
