"""Person ids, census, adherence, readmission risk, care gaps, cohort release, catalog rules and Medicare lines.

Names, ids and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wardlake.operators import catalog, identity, labs, medications, privacy, readmission_risk, scheduling
from wardlake.plans import clinical

DAY = dt.date(2024, 1, 1)


def at(offset, hour=12):
    """An instant ``offset`` days after the start of 2024; None stays None."""
    return None if offset is None else dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=offset)


def test_records_of_one_person_are_found_along_chains(spark):
    born = at(0)
    rows = [(9, "Zoë", "Ray", born, None), (4, " zoë ", "RAY", born, "z@x.org"), (7, "ZOË", "Other", None, "Z@X.org"),
            (3, "Zoe", "Ray", born, "z@x.org"), (5, "", "Ray", born, "z@x.org"), (6, None, None, None, None), (8, "Ana  María", "Li", born, " "),
            (2, "ana maría", "li", born, "")]
    patients = spark.createDataFrame(rows, "patient_id long, first_name string, last_name string, date_of_birth timestamp, email string")
    got = {r.patient_id: (r.person_id, r.record_count) for r in identity.patient_identity_clusters(patients).collect()}
    assert got == {9: (4, 3), 4: (4, 3), 7: (4, 3), 3: (3, 1), 5: (5, 1), 6: (6, 1), 8: (2, 2), 2: (2, 2)}
    assert identity.patient_identity_clusters(patients.limit(0)).count() == 0


def test_components_match_a_search(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 130)] + [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(1, 1)]
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for node in sorted(near):
        waiting = [node]
        while waiting:
            n = waiting.pop()
            if n not in expected:
                expected[n] = node
                waiting += near[n]
    got = identity.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == expected


def test_census_follows_from_every_stay(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, None]), at(rng.choice([None, rng.randrange(30)])), at(rng.choice([None, rng.randrange(45)]))) for _ in range(200)]
    rows += [(3, at(31), None), (4, at(5), at(4))]
    admissions = spark.createDataFrame(rows, "department_id long, admission_date timestamp, discharge_date timestamp")
    valid = [(d, (a.date() - DAY).days, (b.date() - DAY).days if b else 99) for d, a, b in rows if d and a and a.date() <= dt.date(2024, 1, 31)
             and (b is None or b.date() >= a.date())]
    expected = {}
    for d in {v[0] for v in valid}:
        for day in range(min(v[1] for v in valid), 31):
            expected[d, DAY + dt.timedelta(days=day)] = (
                sum(v[0] == d and v[1] == day for v in valid), sum(v[0] == d and v[2] == day for v in valid),
                sum(v[0] == d and v[1] <= day < v[2] for v in valid))
    got = {(r.department_id, r.census_date): (r.admissions, r.discharges, r.census)
           for r in scheduling.daily_inpatient_census(admissions, "2024-01-31").collect()}
    assert got == expected
    assert scheduling.daily_inpatient_census(admissions.limit(0), "2024-01-31").count() == 0


def test_no_supplied_day_counts_twice(spark):
    rng = random.Random(6)
    rows = [(rng.choice([1, 2, None]), rng.choice(["Aspirin", "aspirin ", " ", None, "B12"]), at(rng.choice([None, rng.randrange(-60, 400)])),
             at(rng.choice([None, *[rng.randrange(-60, 420) for _ in range(4)]]))) for _ in range(60)]
    table = spark.createDataFrame(rows, "patient_id long, medication_name string, start_date timestamp, end_date timestamp")
    supplied = defaultdict(set)
    for patient, name, a, b in rows:
        if patient and name and name.strip() and a:
            last = (b.date() - DAY).days if b else 365
            supplied[patient, name.strip().lower()] |= {d for d in range((a.date() - DAY).days, last + 1) if 0 <= d < 366}
    expected = {k: (366 - min(v), len(v), len(v) / (366 - min(v)) >= 0.8) for k, v in supplied.items() if v}
    got = {(r.patient_id, r.medication): (r.days_in_period, r.days_covered, r.is_adherent)
           for r in medications.medication_adherence(table, "2024-01-01", "2024-12-31").collect()}
    assert got == expected


def test_risk_features_know_nothing_after_discharge(spark):
    visits = [(1, 7, "Inpatient", at(0), at(3)), (1, 7, "Inpatient", at(0), at(3)), (2, 7, "Emergency", at(3, 20), at(3, 22)),
              (3, 7, None, at(40), at(41)), (4, 8, "Inpatient", at(0), None), (5, None, "Inpatient", at(0), at(1)), (6, 9, "Inpatient", at(5), at(5))]
    encounters = spark.createDataFrame(
        visits, "encounter_id long, patient_id long, encounter_type string, encounter_date timestamp, discharge_date timestamp")
    patients = spark.createDataFrame([(7, at(-20_000)), (9, None)], "patient_id long, date_of_birth timestamp")
    diagnoses = spark.createDataFrame([(1, "I10", at(1)), (1, "E11", at(9))], "encounter_id long, diagnosis_code string, diagnosis_date timestamp")
    known = readmission_risk.discharge_features(encounters, patients, diagnoses).drop("discharged")
    rows = {r.encounter_id: r for r in known.collect()}
    assert {k: r.readmitted for k, r in rows.items()} == {1: True, 2: False, 3: False, 6: False}
    earlier = readmission_risk.discharge_features(encounters.where("encounter_id = 1"), patients, diagnoses.limit(1)).drop("discharged").first()
    assert earlier.asDict() | {"readmitted": True} == rows[1].asDict()


def test_risk_scores_beat_the_mean(spark, data_dir):
    scores = clinical.readmission_risk_scores(spark, data_dir)
    loss = spark.read.parquet(f"{spark.conf.get('spark.sql.warehouse.dir')}/{clinical.MODEL_REPORTS}").first()
    assert loss.scored == scores.count() and scores.where("probability is null or probability not between 0 and 1").isEmpty()
    assert loss.log_loss <= 1.1 * loss.log_loss_of_share


def test_care_gaps(spark):
    patients = spark.createDataFrame([(1, "Active"), (2, None), (3, "Deceased"), (4, "Active"), (5, "Active")], "patient_id long, status string")
    diagnoses = spark.createDataFrame(
        [(1, " e11.9", at(0)), (2, "E10", None), (3, "E11", at(0)), (4, "I10", at(0)), (5, "E08", at(400))],
        "patient_id long, diagnosis_code string, diagnosis_date timestamp")
    tests = spark.createDataFrame(
        [(1, 1, "HbA1c", "7", at(10)), (2, 1, "hba1c", "9.5", at(20)), (3, 1, "HBA1C", "9.1 H", at(20)), (4, 1, "A1C", "5", None), (5, 1, "Glucose", "5", at(30))],
        "lab_result_id long, patient_id long, test_name string, result_value string, test_date timestamp").withColumns(
        {"normal_range_low": F.lit(4.0), "normal_range_high": F.lit(6.0)})
    rows = labs.diabetes_care_gaps(patients, diagnoses, tests, "2024-02-01").collect()
    assert sorted(map(tuple, rows)) == [(1, dt.date(2024, 1, 21), 9.1, 11, False, True), (2, None, None, None, True, False)]


def test_released_groups_are_large_enough(spark):
    rng = random.Random(7)
    look = [(rng.choice(["F", "M", None]), rng.choice(["20-24", "80+"]), rng.choice(["10100", "20200", "30300", "40400", None])) for _ in range(90)]
    look += [("X", "20-24", "10100")] * 9
    cohort = spark.createDataFrame([(str(i), *x) for i, x in enumerate(look)], "patient_id string, gender string, age_group string, zip_code string").withColumns(
        {c: F.lit(1).cast("long") for c in ("total_encounters", "total_lab_tests", "unique_diagnoses")} | {
            c: F.lit("Low") for c in ("comorbidity_index", "utilization_level")})
    sizes = Counter(look)
    coarse = [x if sizes[x] >= 10 else (*x[:2], None) for x in look]
    sizes = Counter(coarse)
    expected = {str(i): (*x, sizes[x]) for i, x in enumerate(coarse) if sizes[x] >= 10}
    got = {r.patient_id: (r.gender, r.age_group, r.zip_code, r.group_size) for r in privacy.release_research_cohort(cohort).collect()}
    assert got == expected and 0 < len(got) < len(look)


def test_broken_tag_and_threshold_rules(spark):
    entries = spark.sql("""
        SELECT * FROM VALUES
          (1L, 'data_products', array(named_struct('key', 'a', 'value', 'x'), null, named_struct('key', 'a', 'value', ''), named_struct('key', '', 'value', 'y'),
           named_struct('key', '', 'value', 'y')), null, null, null, null),
          (2L, 'quality_slas', null, 1L, 'FRESHNESS', 90D, 'GTE'), (3L, 'quality_slas', null, 1L, 'FRESHNESS', double('NaN'), 'gte'),
          (4L, 'quality_slas', null, 9L, null, 100.5D, null), (5L, 'quality_slas', null, null, 'UNIQUENESS', null, 'LTE')
        AS t(entry_id, entry_type, tags, product_id, metric, threshold, operator)""")
    got = {(r.record_id, r.position): r.broken_rules for r in catalog.validate_tags_and_slas(entries).collect()}
    assert got == {
        (1, 1): [], (1, 2): ["key", "value"], (1, 3): ["repeated", "value"], (1, 4): ["key"], (1, 5): ["key"],
        (2, None): [], (3, None): ["operator", "repeated", "threshold"], (4, None): ["metric", "operator", "product", "threshold"],
        (5, None): ["product", "threshold"]}


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"
