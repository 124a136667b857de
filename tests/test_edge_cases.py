"""Hand-worked cases for thresholds, NULLs, ties and empty input, on small rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardlake.operators import finance, labs, mortality, privacy, quality, scheduling, visits
from wardlake.operators.quality import Check
from wardlake.schemas import HOSPITAL_SCHEMAS

UTC = dt.timezone.utc


def ts(y, m, d, h=0, mi=0, s=0):
    return dt.datetime(y, m, d, h, mi, s, tzinfo=UTC)


def frame(spark, table, rows):
    """Rows given as dicts; missing columns are NULL."""
    schema = HOSPITAL_SCHEMAS[table]

    def cell(field, value):
        if value is not None and isinstance(field.dataType, DecimalType):
            return decimal.Decimal(str(value))
        return value

    return spark.createDataFrame([tuple(cell(f, r.get(f.name)) for f in schema.fields) for r in rows], schema)


def test_readmission_gaps(spark):
    patients = frame(spark, "patients", [{"patient_id": 1, "date_of_birth": ts(2001, 1, 1)}])
    enc = frame(spark, "encounters", [
        {"encounter_id": 10, "patient_id": 1, "encounter_date": ts(2020, 1, 1), "discharge_date": ts(2020, 1, 5)},
        {"encounter_id": 11, "patient_id": 1, "encounter_date": ts(2020, 2, 4), "discharge_date": ts(2020, 2, 10)},  # 30 days
        {"encounter_id": 12, "patient_id": 1, "encounter_date": ts(2020, 3, 12), "discharge_date": ts(2020, 3, 20)},  # 31 days
        {"encounter_id": 13, "patient_id": 1, "encounter_date": ts(2020, 3, 18), "discharge_date": None},  # -2 days
        {"encounter_id": 14, "patient_id": 1, "encounter_date": ts(2020, 3, 19)},  # previous stay open
        {"encounter_id": 15, "patient_id": 2, "encounter_date": ts(2020, 3, 19)},  # unknown patient
    ])
    got = {r.encounter_id: r.is_readmission for r in visits.readmissions(enc, patients).collect()}
    assert got == {10: False, 11: True, 12: False, 13: True, 14: False}


def test_age_is_not_calendar_age(spark):
    patients = frame(spark, "patients", [{"patient_id": 1, "date_of_birth": ts(2001, 1, 1)}])
    enc = frame(spark, "encounters", [{"encounter_id": 1, "patient_id": 1, "encounter_date": ts(2002, 1, 1, 23),
                                       "discharge_date": ts(2001, 12, 30)}])
    row = visits.stay_and_age(enc, patients).first()
    assert row.age_at_visit == 0 and row.length_of_stay_days == -2


def test_visit_summary_children(spark):
    patients = frame(spark, "patients", [{"patient_id": 1, "date_of_birth": ts(1980, 5, 1)}])
    enc = frame(spark, "encounters", [
        {"encounter_id": 1, "patient_id": 1, "encounter_date": ts(2020, 1, 1)},
        {"encounter_id": 2, "patient_id": 1, "encounter_date": ts(2020, 6, 1)},
        {"encounter_id": 3, "patient_id": 9, "encounter_date": ts(2020, 6, 1)},
    ])
    diag = frame(spark, "diagnoses", [
        {"diagnosis_id": 1, "encounter_id": 1, "diagnosis_code": "i10", "diagnosis_date": ts(2020, 1, 1), "diagnosis_rank": 2},
        {"diagnosis_id": 2, "encounter_id": 1, "diagnosis_code": "I10", "diagnosis_description": "Hypertension",
         "diagnosis_date": ts(2020, 1, 1), "diagnosis_rank": 1},
        {"diagnosis_id": 3, "encounter_id": 1, "diagnosis_code": None, "diagnosis_date": None},
    ])
    proc = frame(spark, "procedures", [{"procedure_id": 1, "encounter_id": 2, "procedure_code": None}])
    rows = {r.encounter_id: r for r in visits.patient_visit_summary(patients, enc, diag, proc).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].primary_diagnosis_code == "I10" and rows[1].diagnosis_count == 3
    assert rows[1].all_diagnosis_codes == ["I10", "i10"] and rows[1].all_procedure_codes is None
    assert rows[2].diagnosis_count == 0 and rows[2].all_diagnosis_codes is None
    assert rows[2].procedure_count == 1 and rows[2].all_procedure_codes == []


@pytest.mark.parametrize("value, flag, critical", [
    ("70", "NORMAL", False), ("35", "LOW", False), ("34", "LOW", True), ("200", "HIGH", False),
    ("201", "HIGH", True), ("-2.5", "LOW", True), ("<0.5", "LOW", True), ("1,200", "LOW", True),
    ("positive", "UNKNOWN", False), ("1.2.3", "UNKNOWN", False), (".", "UNKNOWN", False), (None, "UNKNOWN", False),
])
def test_lab_flags(spark, value, flag, critical):
    df = frame(spark, "lab_results", [{"lab_result_id": 1, "result_value": value,
                                        "normal_range_low": 70.0, "normal_range_high": 100.0}])
    row = labs.lab_flags(df).first()
    assert (row.abnormal_flag, row.is_critical) == (flag, critical)


def test_lab_numbers(spark):
    df = frame(spark, "lab_results", [{"lab_result_id": i, "result_value": v}
                                      for i, v in enumerate(["-2.5", "<0.5", "1,200", "7.2 H", "positive"])])
    got = [r.result_numeric for r in labs.lab_flags(df).orderBy("lab_result_id").collect()]
    assert got == [2.5, 0.5, 1.0, 7.2, None]


@pytest.mark.parametrize("name, category", [
    ("Glucose, Fasting", "Liver"), ("HbA1c", "Metabolic"), ("Complete Blood Count", "Other"),
    ("Troponin I", "Cardiac"), (None, "Other"), ("PT/INR", "Coagulation"),
])
def test_lab_categories(spark, name, category):
    df = frame(spark, "lab_results", [{"lab_result_id": 1, "test_name": name}])
    assert labs.lab_categories(df).first().test_category == category


def test_collection_rate_and_balance_differ(spark):
    billing = frame(spark, "billing", [
        {"billing_id": 1, "total_amount": 100, "billing_date": ts(2024, 1, 1)},
        {"billing_id": 2, "total_amount": 0, "billing_date": ts(2024, 1, 1)},
    ])
    payments = frame(spark, "payments", [{"payment_id": 1, "billing_id": 1, "amount": 120, "payment_date": ts(2024, 1, 5)}])
    claims = frame(spark, "insurance_claims", [])
    f2 = {r.billing_id: r for r in finance.claims_analytics(billing, claims, payments).collect()}
    f6 = {r.billing_id: r for r in finance.revenue_cycle(billing, payments, "2025-01-15").collect()}
    assert f2[1].collection_rate == 1.2 and float(f2[1].outstanding_balance) == -20.0
    assert float(f6[1].outstanding_balance) == 0.0 and f6[1].ar_aging_bucket == "Paid in Full"
    assert f2[2].collection_rate is None and f6[2].collection_rate == 0.0


@pytest.mark.parametrize("days, bucket", [(120, "91-120 days"), (121, "120+ days"), (-3, "0-30 days")])
def test_aging_buckets(spark, days, bucket):
    as_of = ts(2025, 1, 15)
    billing = frame(spark, "billing", [{"billing_id": 1, "total_amount": 100,
                                        "billing_date": as_of - dt.timedelta(days=days)}])
    payments = frame(spark, "payments", [])
    assert finance.receivable_aging(billing, payments, as_of).first().ar_aging_bucket == bucket


def test_part_payment_stops_the_clock(spark):
    billing = frame(spark, "billing", [{"billing_id": 1, "total_amount": 100, "billing_date": ts(2024, 1, 1)}])
    payments = frame(spark, "payments", [{"payment_id": 1, "billing_id": 1, "amount": 50, "payment_date": ts(2024, 1, 11)}])
    row = finance.receivable_aging(billing, payments, "2025-01-15").first()
    assert (row.days_in_ar, row.ar_aging_bucket) == (10, "0-30 days")


def test_method_breakdown_sums_to_total(spark):
    payments = frame(spark, "payments", [
        {"payment_id": 1, "billing_id": 1, "amount": 10, "payment_method": "Cash"},
        {"payment_id": 1, "billing_id": 1, "amount": 10, "payment_method": "Cash"},
        {"payment_id": 2, "billing_id": 1, "amount": 5, "payment_method": None},
        {"payment_id": 3, "billing_id": 1, "amount": 1, "payment_method": "Unknown"},
    ])
    m = finance.payment_method_breakdown(payments).first().payment_method_breakdown
    total = finance.payment_summary(payments).first().total_paid
    assert {k: float(v) for k, v in m.items()} == {"Cash": 20.0, "Unknown": 6.0}
    assert sum(m.values()) == total


def test_appointment_outcomes(spark):
    statuses = ["Completed", "completed", " Completed", "Done", "Finished", "No-Show", "no_show", "NoShow",
                "Missed", "Cancelled", "Canceled", "CANCELLED", "Scheduled", None]
    appts = frame(spark, "appointments", [
        {"appointment_id": i, "doctor_id": 7, "status": s, "appointment_date": dt.date(2024, 3, 3),
         "appointment_time": "9:30" if i == 0 else "14:05:09"} for i, s in enumerate(statuses)])
    rows = {r.appointment_id: r for r in scheduling.appointment_features(appts).collect()}
    assert rows[0].appointment_hour == 0 and rows[1].appointment_hour == 14
    assert rows[0].appointment_day_of_week == 1
    assert sum(r.is_completed for r in rows.values()) == 4
    assert sum(r.is_no_show for r in rows.values()) == 4
    assert sum(r.is_cancelled for r in rows.values()) == 3
    doctors = frame(spark, "doctors", [{"doctor_id": 7, "first_name": "A", "last_name": "B"}])
    o2 = scheduling.appointment_analytics(appts, doctors).first()
    o7 = scheduling.provider_directory(doctors, "2025-01-15", appointments=appts).first()
    assert o2.completed_count == 4 and o7.completion_rate == round(3 / 14, 4)


def test_mortality_typing_and_rates(spark):
    cols = ["state", "state_code", "county", "county_code", "year", "cause_category", "cause_of_death_code",
            "gender", "race", "deaths", "population"]
    raw = spark.createDataFrame([
        ("S", "01", "C", "001", "2019", "Heart", "I00", "Male", "W", "100", "1000"),
        ("S", "01", "C", "001", "2021", "Heart", "I00", "Male", "W", "150", "1000"),
        ("S", "01", "C", "001", " 2021 ", "Heart", "I00", "Male", "W", "Suppressed", "Not Applicable"),
    ], cols)
    typed = mortality.type_mortality(raw)
    yoy = {r.year: r.yoy_change_pct for r in mortality.mortality_yoy(typed).collect()}
    assert yoy == {2019: None, 2021: 50.0}
    assert mortality.gender_disparity(typed).count() == 0
    row = mortality.cdc_mortality_analysis(typed).filter("year = 2021").first()
    assert row.male_rate is None and row.gender_disparity_ratio is None


def test_privacy_transforms(spark):
    df = spark.createDataFrame([("abcdef", "02139", 37), ("ab", "40219-3301", 89), (None, "1", 90), ("x", None, -3)],
                               "v string, zip string, age int")
    out = df.select(privacy.mask_keep_last(F.col("v")).alias("m"), privacy.coarse_zip(F.col("zip")).alias("z"),
                    privacy.age_band(F.col("age")).alias("b")).collect()
    assert [tuple(r) for r in out] == [("****ef", "02100", "35-39"), ("ab", "40200", "85-89"),
                                       (None, "100", "90+"), ("x", None, "0-4")]


def test_phi_name_hits():
    from wardlake.operators.privacy import column_name_hits

    assert len(column_name_hits(["email_address", "deaths"])) == 3


def test_quality_scores(spark):
    df = spark.createDataFrame([("a", 1, 0.0), ("", 1, 10.0), (" ", None, 11.0), (None, None, None)],
                               "t string, k int, v double")
    ref = spark.createDataFrame([(1,), (1,)], "k int")
    checks = [Check("completeness", ["t"]), Check("uniqueness", ["k"]), Check("value_range", column="v", lo=0, hi=10),
              Check("referential_integrity", column="k", ref=("r", "k")), Check("value_range", column="v", lo=0, hi=100)]
    got = {r.check_index: r.score for r in quality.run_checks(df, checks, {"r": ref}, "2025-01-15").collect()}
    assert got[1] == 0.5 and got[2] == 0.5 and got[3] == 0.666667 and got[4] == 1.0
    rows = quality.run_checks(df, checks, {"r": ref}, "2025-01-15").select(F.lit("p").alias("product"), "*")
    card = quality.scorecard(rows).first()
    assert card.value_range == 1.0 and card.row_count == 4


@pytest.mark.parametrize("hours, score", [(24, 1.0), (48, 0.5), (72, 0.0)])
def test_freshness(spark, hours, score):
    as_of = ts(2025, 1, 15)
    df = spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)], "t timestamp")
    got = df.agg(F.max("t").alias("m")).select(quality.freshness_score(F.col("m"), as_of, 24)).first()[0]
    assert got == score


def test_referential_integrity_orphans(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    ref = spark.createDataFrame([(1,), (1,)], "k int")
    row = quality.referential_integrity(df, "k", ref, "k").first()
    assert (row.score, row.orphan_keys) == (0.666667, 1)


def test_hot_patient_slices_match_one_window(spark, data_root):
    """Splitting every patient into slices of two rows gives the same flags, episodes and next flags."""
    import os

    from wardlake.sources.tables import read_table

    data_dir = os.path.join(data_root, "odd")
    enc, pts = read_table(spark, data_dir, "encounters"), read_table(spark, data_dir, "patients")
    whole = visits.readmissions(enc, pts)
    sliced = visits.readmissions(enc, pts, max_rows=2)
    assert whole.exceptAll(sliced).count() == 0 and sliced.exceptAll(whole).count() == 0
    e1, e2 = visits.episodes_of_care(enc, pts), visits.episodes_of_care(enc, pts, max_rows=2)
    assert e1.exceptAll(e2).count() == 0 and e2.exceptAll(e1).count() == 0
    v = visits.patient_visits(enc, pts)
    n1 = visits.with_readmissions(v).select("encounter_id", "is_readmission", "next_is_readmission")
    n2 = visits.with_readmissions(v, max_rows=2).select("encounter_id", "is_readmission", "next_is_readmission")
    assert n1.exceptAll(n2).count() == 0 and n2.exceptAll(n1).count() == 0


def test_global_positions_over_many_partitions(spark):
    """Distributed numbering equals a single-partition row_number, ties broken by the order."""
    from pyspark.sql import Window

    from wardlake.operators.sequencing import global_positions

    df = spark.range(0, 5000).select((F.col("id") % 37).alias("c"), F.col("id").alias("k")).repartition(8)
    order = [F.col("c").desc(), F.col("k").asc()]
    got = global_positions(df, order, "pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert got.rdd.getNumPartitions() >= 1
    assert got.exceptAll(want.select(got.columns)).count() == 0
    assert got.agg(F.countDistinct("pos"), F.max("pos")).first() == (5000, 5000)


def test_conform_renames_and_derives(spark):
    """Source-named columns (made up for the test) become the canonical ones."""
    from wardlake.operators.conform import conform

    enc = spark.createDataFrame([(1, 7, ts(2020, 1, 1))], "encounter_id long, attending_doctor_id long, admit_date timestamp")
    assert conform(enc, "encounters").columns == ["encounter_id", "doctor_id", "encounter_date"]
    claims = spark.createDataFrame([(1, "Denied", ts(2020, 1, 2))], "claim_id long, status string, claim_date timestamp")
    row = conform(claims, "insurance_claims").first()
    assert row.claim_status == "Denied" and row.submitted_date == row.claim_date
    beds = spark.createDataFrame([("A", "Yes"), ("B", "No")], "bed_label string, is_occupied string")
    assert [r.status for r in conform(beds, "rooms_beds").orderBy("bed_label").collect()] == ["occupied", "available"]
    bills = conform(spark.createDataFrame([(1,)], "billing_id long"), "billing")
    assert bills.schema["service_date"].dataType.simpleString() == "timestamp"
    canonical = spark.createDataFrame([(1, ts(2020, 1, 1))], "encounter_id long, encounter_date timestamp")
    assert conform(canonical, "encounters").columns == canonical.columns
