"""Clinical jobs over the raw hospital tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from wardlake.operators import identity, networks
from wardlake.operators import labs as L
from wardlake.operators import medications as M
from wardlake.operators import readmission_risk as R
from wardlake.operators import visits as V
from wardlake.plans import DEFAULT_AS_OF
from wardlake.plans.publishing import publish_product
from wardlake.session import lake_root, literal_rows
from wardlake.sources.lake import append_rows, register_table, write_snapshot
from wardlake.sources.tables import read_table

MODEL_REPORTS = "_model_reports"
MODEL_REPORT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("path", StringType()), StructField("scored", LongType()),
    StructField("log_loss", DoubleType()), StructField("log_loss_of_share", DoubleType())])


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def patient_visit_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          publish: bool = True) -> DataFrame:
    """Build and publish the visit summary product."""
    patients, encounters, diagnoses, procedures = _t(
        spark, data_dir, "patients", "encounters", "diagnoses", "procedures")
    df = V.patient_visit_summary(patients, encounters, diagnoses, procedures)
    return publish_product(df, "patient_visit_summary", as_of) if publish else df


def primary_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.primary_diagnosis(read_table(spark, data_dir, "diagnoses"))


def encounter_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    diagnoses, procedures = _t(spark, data_dir, "diagnoses", "procedures")
    return V.encounter_code_sets(diagnoses, procedures)


def stay_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    encounters, patients = _t(spark, data_dir, "encounters", "patients")
    return V.stay_and_age(encounters, patients)


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    encounters, patients = _t(spark, data_dir, "encounters", "patients")
    return V.readmissions(encounters, patients)


def episodes_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    encounters, patients = _t(spark, data_dir, "encounters", "patients")
    return V.episodes_of_care(encounters, patients)


def readmission_rate_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    patients, encounters, diagnoses, procedures = _t(
        spark, data_dir, "patients", "encounters", "diagnoses", "procedures")
    return V.readmission_rate_by_diagnosis(patients, encounters, diagnoses, procedures)


def encounter_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.encounter_volume_monthly(read_table(spark, data_dir, "encounters"))


def approx_distinct_patients_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.approx_distinct_patients_by_doctor(read_table(spark, data_dir, "encounters"))


def lab_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lab_flags(read_table(spark, data_dir, "lab_results"))


def lab_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lab_categories(read_table(spark, data_dir, "lab_results"))


def lab_analytics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  publish: bool = True) -> DataFrame:
    """Build and publish the lab analytics product."""
    labs, patients = _t(spark, data_dir, "lab_results", "patients")
    df = L.lab_analytics(labs, patients)
    return publish_product(df, "lab_analytics", as_of) if publish else df


def critical_lab_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.critical_lab_alerts(read_table(spark, data_dir, "lab_results"))


def patient_lab_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.patient_lab_trend(read_table(spark, data_dir, "lab_results"))


def approx_lab_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.approx_lab_value_quantiles(read_table(spark, data_dir, "lab_results"))


def prescription_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    prescriptions, patients = _t(spark, data_dir, "prescriptions", "patients")
    return M.prescription_history(prescriptions, patients, as_of)


def medication_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.medication_popularity(read_table(spark, data_dir, "prescriptions"))


def medication_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       publish: bool = True) -> DataFrame:
    """Build and publish the medication summary product."""
    prescriptions, patients, doctors = _t(spark, data_dir, "prescriptions", "patients", "doctors")
    df = M.medication_summary(prescriptions, patients, doctors, as_of)
    return publish_product(df, "medication_summary", as_of) if publish else df


def active_polypharmacy_patients(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.active_polypharmacy_patients(read_table(spark, data_dir, "prescriptions"), as_of)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person id of every patient record."""
    return identity.patient_identity_clusters(read_table(spark, data_dir, "patients"))


def medication_adherence(spark: SparkSession, data_dir: str, first_day: str = "2024-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """Supplied share of days per patient and medication in a period."""
    return M.medication_adherence(read_table(spark, data_dir, "prescriptions"), first_day, last_day)


def diabetes_care_gaps(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Diabetic patients who need an HbA1c test or better control."""
    return L.diabetes_care_gaps(*_t(spark, data_dir, "patients", "diagnoses", "lab_results"), as_of)


def readmission_risk_scores(spark: SparkSession, data_dir: str, learn=("2018-01-01", "2022-12-01"),
                            score=("2023-01-01", "2024-12-01")) -> DataFrame:
    """Train on visits discharged in one period and score those of a later one.

    The model is saved under ``models/readmission_risk`` of the lake, one folder per run. The
    scores are published, and their log loss, beside that of always giving the learnt
    share, is appended to the model reports.
    """
    root = lake_root(spark)
    known = R.discharge_features(*_t(spark, data_dir, "encounters", "patients", "diagnoses"))
    # Features are written once; training passes over them many times.
    path, _ = write_snapshot(known, "readmission_features", score[1], root)
    features = spark.read.parquet(path)
    learnt = features.where(F.col("discharged").between(*[F.lit(d).cast("date") for d in learn]))
    share = learnt.agg(F.coalesce(F.avg(F.col("readmitted").cast("int")), F.lit(0.0))).first()[0]
    model, saved = R.train_readmission_model(learnt), None
    if model is not None:
        saved = f"{root}/models/readmission_risk/{path.rstrip('/').split('/')[-1]}"
        model.write().save(saved)
        model = R.PipelineModel.load(saved)
    scored = R.score_readmission_risk(features.where(F.col("discharged").between(*[F.lit(d).cast("date") for d in score])), model, share)
    loss = {"log_loss": R.log_loss(F.col("probability"), F.col("readmitted")),
            "log_loss_of_share": R.log_loss(F.lit(share), F.col("readmitted"))}
    out, rows, found = write_snapshot(scored, "readmission_risk_scores", score[1], root, metrics=loss)
    register_table(spark, "readmission_risk_scores", out, comment="Chance of a readmission within 30 days of discharge")
    report = literal_rows(spark, [("readmission_risk", saved, rows, found["log_loss"], found["log_loss_of_share"])], MODEL_REPORT_SCHEMA)
    append_rows(report, f"{root}/{MODEL_REPORTS}", MODEL_REPORT_SCHEMA)
    return spark.read.parquet(out)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses that occur together in patients, and how far that exceeds chance."""
    return networks.comorbidity_pairs(read_table(spark, data_dir, "diagnoses"))


def doctor_referral_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors whose patients see another doctor within 30 days."""
    return networks.doctor_referral_network(read_table(spark, data_dir, "encounters"))
