"""Appointments, doctors, beds and admissions: operational products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import as_of_literal, days_between, utc_date
from wardlake.operators.sequencing import global_positions
from wardlake.functions.text import (
    CANCELLED_STATUSES,
    COMPLETED_STATUSES,
    DIRECTORY_COMPLETED_STATUSES,
    NO_SHOW_STATUSES,
    clock_seconds,
    status_in,
)


def conform_appointments(appointments: DataFrame) -> DataFrame:
    """Combine the appointment date and its clock-time text into one UTC timestamp.

    A time that is not 'HH:mm' or 'HH:mm:ss' on a 24-hour clock counts as
    midnight; a NULL date stays NULL. Every other column is kept as it is.
    """
    day = F.col("appointment_date").cast("date")
    start = F.timestamp_seconds(
        F.unix_date(day).cast("long") * F.lit(86_400) + clock_seconds(F.col("appointment_time"))
    )
    return appointments.withColumn("appointment_date", F.when(day.isNotNull(), start))


def appointment_features(appointments: DataFrame) -> DataFrame:
    """Per appointment: hour, weekday (Sunday 1), month and year of its start, and outcome flags."""
    conformed = conform_appointments(appointments)
    start = F.col("appointment_date")
    day = utc_date(start)
    seconds = clock_seconds(F.col("appointment_time"))
    status = F.col("status")
    return conformed.select(
        "appointment_id", "doctor_id",
        F.when(start.isNotNull(), (seconds / 3600).cast("int")).alias("appointment_hour"),
        F.dayofweek(day).alias("appointment_day_of_week"),
        F.month(day).alias("appointment_month"),
        F.year(day).alias("appointment_year"),
        status_in(status, NO_SHOW_STATUSES).alias("is_no_show"),
        status_in(status, CANCELLED_STATUSES).alias("is_cancelled"),
        status_in(status, COMPLETED_STATUSES).alias("is_completed"),
    )


def _rate(count: F.Column, total: F.Column) -> F.Column:
    return F.round(count / total, 4)


def appointment_analytics(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Per doctor seen in appointments: volume, outcome counts, rates and volume rank."""
    features = appointment_features(appointments)
    per_doctor = features.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if("is_completed").cast("long").alias("completed_count"),
        F.count_if("is_no_show").cast("long").alias("no_show_count"),
        F.count_if("is_cancelled").cast("long").alias("cancelled_count"),
    )
    total = F.col("total_appointments")
    doctor_cols = doctors.select(
        "doctor_id",
        F.col("first_name").alias("doctor_first_name"),
        F.col("last_name").alias("doctor_last_name"),
        F.col("specialty").alias("doctor_specialty"),
        "department_id",
    )
    ranked = global_positions(per_doctor, [total.desc(), F.col("doctor_id").asc_nulls_first()],
                              "doctor_volume_rank")
    joined = ranked.join(doctor_cols, "doctor_id", "left")
    return joined.select(
        "doctor_id", "doctor_first_name", "doctor_last_name", "doctor_specialty", "department_id",
        "total_appointments", "completed_count", "no_show_count", "cancelled_count",
        _rate(F.col("no_show_count"), total).alias("no_show_rate"),
        _rate(F.col("cancelled_count"), total).alias("cancellation_rate"),
        _rate(F.col("completed_count"), total).alias("completion_rate"),
        "doctor_volume_rank",
    )


def appointment_hourly_distribution(appointments: DataFrame) -> DataFrame:
    """Appointments and unrounded no-show rate per hour of day (NULL hour included)."""
    return appointment_features(appointments).groupBy("appointment_hour").agg(
        F.count(F.lit(1)).alias("appointments_in_hour"),
        F.avg(F.col("is_no_show").cast("double")).alias("hourly_no_show_rate"),
    )


def no_show_by_weekday_hour(appointments: DataFrame) -> DataFrame:
    """Outcome rates for every weekday and hour slot that has dated appointments."""
    features = appointment_features(appointments).filter(F.col("appointment_day_of_week").isNotNull())
    agg = features.groupBy("appointment_day_of_week", "appointment_hour").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if("is_no_show").alias("ns"),
        F.count_if("is_cancelled").alias("cc"),
        F.count_if("is_completed").alias("cp"),
    )
    total = F.col("appointments")
    return agg.select(
        "appointment_day_of_week", "appointment_hour", "appointments",
        _rate(F.col("ns"), total).alias("no_show_rate"),
        _rate(F.col("cc"), total).alias("cancellation_rate"),
        _rate(F.col("cp"), total).alias("completion_rate"),
    )


def _empty(spark, ddl: str) -> DataFrame:
    """An empty frame with the columns of ``ddl``, planned without any Python rows."""
    from pyspark.sql.types import StructType

    from wardlake.session import literal_rows

    return literal_rows(spark, [], StructType.fromDDL(ddl))


def provider_directory(doctors: DataFrame, as_of, encounters: DataFrame | None = None,
                       appointments: DataFrame | None = None,
                       departments: DataFrame | None = None) -> DataFrame:
    """Every doctor with tenure, display name, visit and appointment activity and an active flag.

    Missing inputs give NULL measures (counts 0), as a directory built before
    those systems exist.
    """
    spark = doctors.sparkSession
    if encounters is not None:
        enc = encounters.groupBy("doctor_id").agg(
            F.count_distinct("patient_id").alias("unique_patient_count"),
            F.count(F.lit(1)).alias("total_encounters"),
            F.min("encounter_date").alias("first_encounter_date"),
            F.max("encounter_date").alias("last_encounter_date"),
            F.count_distinct("encounter_type").alias("encounter_type_count"),
        )
    else:
        enc = _empty(spark, "doctor_id long, unique_patient_count long, total_encounters long, "
                            "first_encounter_date timestamp, last_encounter_date timestamp, encounter_type_count long")
    if appointments is not None:
        status = F.col("status")
        appt = appointments.groupBy("doctor_id").agg(
            F.count(F.lit(1)).alias("total_appointments"),
            F.avg(status_in(status, NO_SHOW_STATUSES).cast("double")).alias("ns"),
            F.avg(status_in(status, DIRECTORY_COMPLETED_STATUSES).cast("double")).alias("cp"),
        )
    else:
        appt = _empty(spark, "doctor_id long, total_appointments long, ns double, cp double")
    if departments is not None:
        dept = departments.select("department_id", "department_name")
    else:
        dept = _empty(spark, "department_id long, department_name string")

    joined = (
        doctors.join(enc, "doctor_id", "left")
        .join(appt, "doctor_id", "left")
        .join(dept, "department_id", "left")
    )
    ref = as_of_literal(as_of)
    last = F.col("last_encounter_date")
    name = F.when(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull(),
        F.concat(F.lit("Dr. "), F.col("first_name"), F.lit(" "), F.col("last_name")),
    )
    return joined.select(
        "doctor_id",
        name.alias("provider_display_name"),
        "first_name", "last_name", "specialty", "department_id",
        F.col("department_name").cast("string").alias("department_name"),
        "hire_date",
        F.round(days_between(F.col("hire_date"), ref) / F.lit(365.25), 1).alias("years_of_service"),
        (last.isNull() | (days_between(last, ref) <= 365)).alias("is_active"),
        F.coalesce(F.col("unique_patient_count"), F.lit(0)).cast("long").alias("unique_patient_count"),
        F.coalesce(F.col("total_encounters"), F.lit(0)).cast("long").alias("total_encounters"),
        F.coalesce(F.col("total_appointments"), F.lit(0)).cast("long").alias("total_appointments"),
        F.round(F.col("ns"), 4).alias("no_show_rate"),
        F.round(F.col("cp"), 4).alias("completion_rate"),
        "first_encounter_date", "last_encounter_date",
        F.when(F.col("total_encounters") > 0, F.col("encounter_type_count")).cast("long")
        .alias("encounter_type_count"),
    )


def bed_inventory(beds: DataFrame) -> DataFrame:
    """Per department: all beds and those whose status is exactly 'available' or 'occupied'."""
    return beds.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("total_beds"),
        F.count_if(F.col("status") == "available").cast("long").alias("available_beds"),
        F.count_if(F.col("status") == "occupied").cast("long").alias("occupied_beds"),
    )


def admission_stats(admissions: DataFrame) -> DataFrame:
    """Per department: admissions, stay mean/min/max/sample deviation, open stays, patients."""
    stay = days_between(F.col("admission_date"), F.col("discharge_date"))
    return admissions.withColumn("stay", stay).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.avg("stay").alias("avg_length_of_stay_days"),
        F.min("stay").alias("min_length_of_stay_days"),
        F.max("stay").alias("max_length_of_stay_days"),
        F.stddev_samp("stay").alias("stddev_length_of_stay_days"),
        F.count_if(F.col("discharge_date").isNull()).cast("long").alias("current_inpatients"),
        F.count_distinct("patient_id").alias("unique_patients"),
    )


def bed_utilization(admissions: DataFrame, beds: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department with beds, occupancy, turnover, stay statistics and daily census.

    Occupancy and turnover need beds; counts become 0 only after the ratios
    are taken, so a department without beds keeps NULL ratios.
    """
    rows = (
        departments.select("department_id", "department_name")
        .join(bed_inventory(beds), "department_id", "left")
        .join(admission_stats(admissions), "department_id", "left")
    )
    beds_n = F.col("total_beds")
    out = rows.withColumns({
        "occupancy_rate": F.when(beds_n > 0, F.round(F.col("occupied_beds") / beds_n, 4)),
        "bed_turnover_rate": F.when(beds_n > 0, F.round(F.col("total_admissions") / beds_n, 2)),
        "avg_daily_census": F.round(
            F.col("total_admissions") * F.col("avg_length_of_stay_days") / F.lit(365.0), 1
        ),
    })
    zero = ["total_beds", "available_beds", "occupied_beds", "total_admissions", "unique_patients",
            "current_inpatients"]
    out = out.fillna(0, subset=zero)
    return out.select(
        "department_id", "department_name", "total_beds", "available_beds", "occupied_beds",
        "occupancy_rate", "total_admissions", "unique_patients", "current_inpatients",
        "avg_length_of_stay_days", "min_length_of_stay_days", "max_length_of_stay_days",
        "stddev_length_of_stay_days", "bed_turnover_rate", "avg_daily_census",
    )


def bed_list(departments: DataFrame) -> DataFrame:
    """One row per bed of the departments' bed lists."""
    return departments.select("department_id", F.inline("beds"))


def daily_inpatient_census(admissions: DataFrame, as_of) -> DataFrame:
    """Per department and day: stays that begin, stays that end, and patients present at the end of the day.

    Days run from the first admission of any department to ``as_of``. Left out are
    admissions without department or date, after ``as_of``, or discharged before the day they
    began. Each stay adds one on its first day and takes one away on its last, so the census
    is a running sum over days, and stays are never expanded into days.
    """
    last = utc_date(as_of_literal(as_of))
    begun, ended = utc_date(F.col("admission_date")), utc_date(F.col("discharge_date"))
    valid = admissions.where("department_id IS NOT NULL AND admission_date IS NOT NULL").where(
        (begun <= last) & (ended.isNull() | (ended >= begun)))
    changes = valid.select("department_id", F.inline(F.array(
        F.struct(begun.alias("census_date"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
        F.struct(ended.alias("census_date"), F.lit(0).alias("begins"), F.lit(1).alias("ends"))))).where(
        F.col("census_date") <= last).groupBy("department_id", "census_date").agg(
        F.sum("begins").alias("admissions"), F.sum("ends").alias("discharges"))
    first = changes.select(F.min("census_date")).scalar()
    calendar = changes.select("department_id").distinct().withColumn("census_date", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy("department_id").orderBy("census_date")
    return calendar.join(changes, ["department_id", "census_date"], "left").na.fill(0, ["admissions", "discharges"]).withColumn(
        "census", F.sum(F.col("admissions") - F.col("discharges")).over(so_far))
