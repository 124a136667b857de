"""Shared publishing step of the product jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlake.session import lake_root
from wardlake.sources.lake import publish_table

# Catalog descriptions of the curated products.
PRODUCT_COMMENTS = {
    "patient_visit_summary": "One row per visit with diagnoses, procedures, stay, age and readmission flag",
    "lab_analytics": "Lab results of known patients with parsed values, categories and flags",
    "medication_summary": "Prescriptions of known patients with prescriber, history and popularity",
    "claims_analytics": "Bills and their claims with payments, balances, denial and lag measures",
    "revenue_cycle": "Bills with payments, method breakdown, receivables age and bucket",
    "appointment_analytics": "Appointment volume and outcome rates per doctor",
    "appointment_hourly_distribution": "Appointments and no-show rate per hour of day",
    "provider_directory": "Every doctor with tenure, activity and appointment rates",
    "population_health": "De-identified patient and diagnosis statistics by age band and gender",
    "diagnosis_prevalence": "Patients and records per diagnosis code, age band and gender",
    "deidentified_cohorts": "One de-identified research row per patient",
    "research_cohort_release": "De-identified patients, each alike at least nine others",
    "redacted_notes": "Notes of procedures and appointments without personal data",
    "cdc_mortality_analysis": "Mortality rates by state, year and cause with rank, trend and gender ratio",
    "cms_claims_analysis": "Medicare beneficiaries with utilization, cost and risk tier",
    "cms_prescription_analysis": "Medicare beneficiaries with drug event measures",
    "bed_utilization": "Departments with bed counts, occupancy and stay statistics",
}

PRODUCT_DOMAINS = {
    "patient_visit_summary": "clinical", "lab_analytics": "clinical", "medication_summary": "clinical",
    "claims_analytics": "financial", "revenue_cycle": "financial",
    "cms_claims_analysis": "financial", "cms_prescription_analysis": "financial",
    "appointment_analytics": "operational", "appointment_hourly_distribution": "operational",
    "bed_utilization": "operational", "provider_directory": "provider",
    "population_health": "research", "diagnosis_prevalence": "research",
    "deidentified_cohorts": "research", "research_cohort_release": "research", "cdc_mortality_analysis": "research",
}


def publish_product(df: DataFrame, name: str, as_of, root: str | None = None) -> DataFrame:
    """Publish ``df`` as product ``name`` for ``as_of`` and return the published rows
    without the ``_processed_at`` stamp."""
    root = root or lake_root(df.sparkSession)
    # Single-product jobs do not resume, so they skip the publish log; the
    # full rebuild records its own snapshots.
    published = publish_table(
        df, name, as_of, root,
        comment=PRODUCT_COMMENTS.get(name),
        tags={"domain": PRODUCT_DOMAINS.get(name, "other"), "layer": "gold"},
        log=False,
    )
    return published.drop("_processed_at")
