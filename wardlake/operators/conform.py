"""Conforming raw extracts to the column names and types the products read.

Some source systems write their own column names (``admit_date`` for the
visit start, ``icd10_code`` for the diagnosis code, ...), leave out columns the
products need, or hold one value in a different shape. ``conform`` applies,
per table, the renames, the derived columns and the typed NULLs below in one
``select``, so the products always see the canonical schema. Columns already
named canonically are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.scheduling import conform_appointments

# Source column -> canonical column, per table.
RENAMES = {
    "encounters": {"admit_date": "encounter_date", "attending_doctor_id": "doctor_id"},
    "diagnoses": {"icd10_code": "diagnosis_code", "description": "diagnosis_description"},
    "procedures": {"cpt_code": "procedure_code"},
    "lab_results": {"result_date": "test_date", "unit": "result_unit", "reference_low": "normal_range_low",
                    "reference_high": "normal_range_high"},
    "admissions": {"admit_date": "admission_date"},
    "billing": {"total_charge": "total_amount"},
    "insurance_claims": {"status": "claim_status", "processed_date": "adjudication_date",
                         "approved_amount": "coverage_amount"},
}

# Canonical column -> source column it is copied from when absent, per table.
COPIES = {
    "prescriptions": {"prescription_date": "start_date"},
    "insurance_claims": {"submitted_date": "claim_date"},
}

# Canonical columns added as typed NULLs when absent, per table.
TYPED_NULLS = {
    "billing": {"service_date": "timestamp"},
    "patients": {"blood_type": "string"},
}


def canonical_names(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the columns of the source system renamed."""
    renames = {old: new for old, new in RENAMES.get(table, {}).items()
               if old in df.columns and new not in df.columns}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the canonical column names, derived columns and types of ``table``."""
    out = canonical_names(df, table)
    for new, old in COPIES.get(table, {}).items():
        if new not in out.columns and old in out.columns:
            out = out.withColumn(new, F.col(old))
    for new, kind in TYPED_NULLS.get(table, {}).items():
        if new not in out.columns:
            out = out.withColumn(new, F.lit(None).cast(kind))
    if table == "rooms_beds" and "status" not in out.columns and "is_occupied" in out.columns:
        occupied = F.lower(F.trim(F.col("is_occupied").cast("string")))
        out = out.withColumn(
            "status",
            F.when(occupied.isin("yes", "true", "1"), F.lit("occupied"))
            .when(occupied.isin("no", "false", "0"), F.lit("available")),
        )
    if table == "appointments" and "appointment_time" in out.columns:
        out = conform_appointments(out)
    return out
