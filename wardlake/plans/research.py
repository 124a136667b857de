"""Research, mortality and de-identification jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import labs as L
from wardlake.operators import mortality as Mo
from wardlake.operators import privacy as P
from wardlake.operators import redaction
from wardlake.plans import DEFAULT_AS_OF
from wardlake.plans.publishing import publish_product
from wardlake.schemas import HOSPITAL_TABLES
from wardlake.sources.tables import read_table

log = logging.getLogger(__name__)


def typed_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.type_mortality(read_table(spark, data_dir, "mortality"))


def mortality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.mortality_rates(typed_mortality(spark, data_dir))


def mortality_rates_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.mortality_rates_by_demographics(typed_mortality(spark, data_dir))


def cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.cause_ranking(typed_mortality(spark, data_dir))


def mortality_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.mortality_yoy(typed_mortality(spark, data_dir))


def gender_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.gender_disparity(typed_mortality(spark, data_dir))


def cdc_mortality_analysis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           publish: bool = True) -> DataFrame:
    """Build and publish the mortality product."""
    df = Mo.cdc_mortality_analysis(typed_mortality(spark, data_dir))
    return publish_product(df, "cdc_mortality_analysis", as_of) if publish else df


def leading_causes_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.leading_causes_latest_year(Mo.cdc_mortality_analysis(typed_mortality(spark, data_dir)))


def leading_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.leading_causes(typed_mortality(spark, data_dir))


def county_mortality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.county_mortality_trend(typed_mortality(spark, data_dir))


def population_health(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      publish: bool = True) -> DataFrame:
    """Build and publish population statistics by age band and gender."""
    df = P.population_health(read_table(spark, data_dir, "patients"),
                             read_table(spark, data_dir, "diagnoses"), as_of)
    return publish_product(df, "population_health", as_of) if publish else df


def diagnosis_prevalence(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         publish: bool = True) -> DataFrame:
    """Build and publish diagnosis prevalence by age band and gender."""
    df = P.diagnosis_prevalence(read_table(spark, data_dir, "patients"),
                                read_table(spark, data_dir, "diagnoses"), as_of)
    return publish_product(df, "diagnosis_prevalence", as_of) if publish else df


def _cohorts(spark, data_dir, as_of):
    return P.deidentified_cohorts(
        read_table(spark, data_dir, "patients"), read_table(spark, data_dir, "encounters"),
        read_table(spark, data_dir, "lab_results"), read_table(spark, data_dir, "diagnoses"), as_of,
    )


def deidentified_cohorts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         publish: bool = True) -> DataFrame:
    """Build and publish the de-identified cohort; the date offset is not published."""
    df = _cohorts(spark, data_dir, as_of)
    return publish_product(df, "deidentified_cohorts", as_of) if publish else df


def cohort_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.cohort_summary(_cohorts(spark, data_dir, as_of))


def release_research_cohort(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the cohort rows that blend in with at least nine others, and log how many were withheld."""
    cohort = publish_product(_cohorts(spark, data_dir, as_of), "deidentified_cohorts", as_of)
    released = publish_product(P.release_research_cohort(cohort), "research_cohort_release", as_of)
    log.warning("research cohort: %d rows withheld", cohort.count() - released.count())
    return released


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = read_table(spark, data_dir, "encounters").select("encounter_id", "patient_id")
    return P.pseudonymize(enc, "patient_id", alias="patient_key")


def mask_values(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = read_table(spark, data_dir, "patients").select("patient_id", "phone", "insurance_id")
    return P.mask_values(P.mask_values(pts, "phone"), "insurance_id")


def age_bands(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    pts = read_table(spark, data_dir, "patients").select("patient_id", "date_of_birth")
    return P.patient_ages(pts, as_of).select("patient_id", "age", "age_group")


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_identifiers(read_table(spark, data_dir, "patients"), P.PATIENT_RESEARCH_DROP)


def shift_dates(spark: SparkSession, data_dir: str, days: int = P.DATE_SHIFT_DAYS) -> DataFrame:
    enc = read_table(spark, data_dir, "encounters").select("encounter_id", "encounter_date", "discharge_date")
    return P.shift_dates(enc, ["encounter_date", "discharge_date"], days)


def coarsen_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.coarsen_zip(read_table(spark, data_dir, "patients").select("patient_id", "zip_code"))


PHI_SCAN_TABLES = ["patients", "procedures", "appointments"]


def phi_value_scan(spark: SparkSession, data_dir: str, tables=PHI_SCAN_TABLES) -> DataFrame:
    out = None
    for name in tables:
        part = P.phi_value_scan(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def phi_risk_report(spark: SparkSession, data_dir: str, tables=PHI_SCAN_TABLES) -> DataFrame:
    out = None
    for name in tables:
        part = P.phi_risk_report(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def phi_scan_all_tables(spark: SparkSession, data_dir: str, tables=HOSPITAL_TABLES) -> DataFrame:
    return P.phi_scan_tables({n: read_table(spark, data_dir, n) for n in tables})


def deidentified_lab_extract(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             publish: bool = True) -> DataFrame:
    """Write the research lab extract (no raw ids, no date offset) and return it."""
    rows = L.lab_analytics(read_table(spark, data_dir, "lab_results"), read_table(spark, data_dir, "patients"))
    df = P.deidentified_lab_extract(rows)
    return publish_product(df, "deidentified_lab_extract", as_of) if publish else df



def redact_clinical_notes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and publish the notes of procedures and appointments without personal data."""
    notes = redaction.redact_notes({name: (read_table(spark, data_dir, name), key) for name, key in [
        ("procedures", "procedure_id"), ("appointments", "appointment_id")]})
    return publish_product(notes, "redacted_notes", as_of)
