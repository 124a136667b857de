"""What occurs together: diagnoses in patients, and doctors in the course of care."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import utc_date


def comorbidity_pairs(diagnoses: DataFrame) -> DataFrame:
    """Pairs of diagnosis codes that at least one patient has both of, and how far that exceeds chance.

    Codes are compared in upper case without dots and white space; empty codes and rows
    without a patient are left out. ``lift`` is the number of patients with both codes,
    divided by the number expected if the codes were independent.

    Patients with the same set of codes are counted first, so that pairs are formed once per
    distinct set. A set holds no code twice, so its size is bounded by the code list however
    many rows a patient has.
    """
    code = F.regexp_replace(F.upper("diagnosis_code"), r"[.\s]", "").alias("code")
    held = diagnoses.where("patient_id IS NOT NULL").select("patient_id", code).where("code <> ''")
    sets = held.groupBy("patient_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    sets = sets.groupBy("codes").agg(F.count(F.lit(1)).alias("patients"))
    single = sets.select(F.explode("codes").alias("code"), "patients").groupBy("code").agg(F.sum("patients").alias("patients"))
    pairs = (
        sets.select("codes", "patients", F.posexplode("codes").alias("place", "code_a"))
        .select("code_a", "patients", F.explode(F.expr("slice(codes, place + 2, size(codes))")).alias("code_b"))
        .groupBy("code_a", "code_b").agg(F.sum("patients").alias("patients_both"))
    )
    everyone = sets.agg(F.sum("patients").alias("all_patients"))
    first = single.select(F.col("code").alias("code_a"), F.col("patients").alias("patients_a"))
    second = single.select(F.col("code").alias("code_b"), F.col("patients").alias("patients_b"))
    counted = pairs.join(first, "code_a").join(second, "code_b").withColumn("all_patients", everyone.scalar())
    lift = F.col("patients_both").cast("double") * F.col("all_patients") / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return counted.select("code_a", "code_b", "patients_a", "patients_b", "patients_both", lift.alias("lift"))


def doctor_referral_network(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Which doctors' patients see which other doctors within ``days`` calendar days (UTC).

    Every visit pairs with each later visit of the patient to another doctor in that time.
    Repeated encounter ids are copies; visits without a patient, doctor or date are left out.

    Visits are counted per patient, doctor and day first, and pairs of days multiply these
    counts, so the pairs of a very frequent patient are not listed one by one. Only visits
    of the same day are compared by their time. Days are joined within periods of ``days`` + 1
    days; the earlier visit is also entered in the period after its own.
    """
    visits = encounters.dropDuplicates(["encounter_id"]).where(
        "patient_id IS NOT NULL AND doctor_id IS NOT NULL AND encounter_date IS NOT NULL")
    instants = visits.groupBy("patient_id", "doctor_id", "encounter_date").agg(F.count(F.lit(1)).alias("visits")).withColumn(
        "day", F.unix_date(utc_date(F.col("encounter_date"))))
    by_day = instants.groupBy("patient_id", "doctor_id", "day").agg(F.sum("visits").alias("visits"))
    period = F.floor(F.col("day") / F.lit(days + 1))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumnsRenamed({c: f"{name}_{c}" for c in ("doctor_id", "day", "visits", "encounter_date")})

    earlier = side(by_day.withColumn("period", F.explode(F.array(period, period + 1))), "from")
    later = side(by_day.withColumn("period", period), "to")
    gap = F.col("to_day") - F.col("from_day")
    other = F.col("from_doctor_id") != F.col("to_doctor_id")
    product = (F.col("from_visits") * F.col("to_visits")).alias("handovers")
    doctors = ["patient_id", "from_doctor_id", "to_doctor_id"]
    across = earlier.join(later, ["patient_id", "period"]).where(other & gap.between(1, days)).select(*doctors, gap.alias("gap"), product)
    # A day is one number on both sides, so it can be part of the key.
    same = side(instants, "from").withColumnRenamed("from_day", "day").join(
        side(instants, "to").withColumnRenamed("to_day", "day"), ["patient_id", "day"]
    ).where(other & (F.col("from_encounter_date") < F.col("to_encounter_date"))).select(*doctors, F.lit(0).alias("gap"), product)
    per_patient = across.unionByName(same).groupBy(*doctors).agg(
        F.sum("handovers").alias("handovers"), F.sum(F.col("handovers") * F.col("gap")).alias("all_days"))
    return per_patient.groupBy("from_doctor_id", "to_doctor_id").agg(
        F.sum("handovers").alias("handovers"), F.count(F.lit(1)).alias("patients"),
        (F.sum("all_days") / F.sum("handovers")).alias("mean_days"))
