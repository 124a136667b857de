"""Parsing of free-text clinical and administrative values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lab test categories: (lower-case substring of the test name, category), in
# the order they are tried. The last pattern that occurs in the name wins.
LAB_CATEGORY_PATTERNS = [
    ("glucose", "Metabolic"),
    ("hemoglobin", "Hematology"),
    ("hba1c", "Metabolic"),
    ("cholesterol", "Lipid Panel"),
    ("triglyceride", "Lipid Panel"),
    ("ldl", "Lipid Panel"),
    ("hdl", "Lipid Panel"),
    ("creatinine", "Renal"),
    ("bun", "Renal"),
    ("gfr", "Renal"),
    ("alt", "Liver"),
    ("ast", "Liver"),
    ("bilirubin", "Liver"),
    ("albumin", "Liver"),
    ("wbc", "Hematology"),
    ("rbc", "Hematology"),
    ("platelet", "Hematology"),
    ("hematocrit", "Hematology"),
    ("sodium", "Electrolyte"),
    ("potassium", "Electrolyte"),
    ("chloride", "Electrolyte"),
    ("calcium", "Electrolyte"),
    ("magnesium", "Electrolyte"),
    ("tsh", "Thyroid"),
    ("t3", "Thyroid"),
    ("t4", "Thyroid"),
    ("troponin", "Cardiac"),
    ("bnp", "Cardiac"),
    ("ck", "Cardiac"),
    ("psa", "Oncology"),
    ("cea", "Oncology"),
    ("inr", "Coagulation"),
    ("ptt", "Coagulation"),
    ("pt", "Coagulation"),
    ("urinalysis", "Urinalysis"),
    ("culture", "Microbiology"),
    ("covid", "Infectious Disease"),
    ("hiv", "Infectious Disease"),
    ("hepatitis", "Infectious Disease"),
]

# Appointment outcomes by lower-cased, untrimmed status text.
NO_SHOW_STATUSES = ["no_show", "no-show", "noshow", "missed"]
CANCELLED_STATUSES = ["cancelled", "canceled"]
COMPLETED_STATUSES = ["completed", "done", "finished"]
# The provider directory counts a completion only for these two spellings.
DIRECTORY_COMPLETED_STATUSES = ["completed", "done"]

# Claim statuses that count as a denial (lower-cased, untrimmed).
DENIED_CLAIM_STATUSES = ["denied", "rejected"]


def lab_category(test_name: Column, patterns=LAB_CATEGORY_PATTERNS) -> Column:
    """Category of the last pattern that occurs in ``lower(test_name)``; 'Other' if none."""
    name = F.lower(test_name)
    expr = None
    for pattern, category in reversed(patterns):
        cond = name.contains(pattern)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.coalesce(expr.otherwise(F.lit("Other")), F.lit("Other"))


def first_number(text: Column) -> Column:
    """The first maximal run of digits and dots read as a double; NULL when it is no number.

    The sign and thousands separators are not part of the run, so '-2.5' gives 2.5
    and '1,200' gives 1.
    """
    run = F.regexp_extract(text, r"[0-9.]+", 0)
    valid = run.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(valid, run.try_cast("double"))


def lab_abnormal_flag(value: Column, low: Column, high: Column) -> Column:
    """LOW / HIGH / NORMAL / UNKNOWN against the reference range, first rule wins."""
    return (
        F.when(value.isNull(), F.lit("UNKNOWN"))
        .when(low.isNotNull() & (value < low), F.lit("LOW"))
        .when(high.isNotNull() & (value > high), F.lit("HIGH"))
        .when(low.isNotNull() | high.isNotNull(), F.lit("NORMAL"))
        .otherwise(F.lit("UNKNOWN"))
    )


def lab_is_critical(value: Column, low: Column, high: Column) -> Column:
    """True when both bounds exist and the value is below half the low or above twice the high."""
    cond = (
        low.isNotNull()
        & high.isNotNull()
        & value.isNotNull()
        & ((value < low * F.lit(0.5)) | (value > high * F.lit(2.0)))
    )
    return F.coalesce(cond, F.lit(False))


def status_in(status: Column, values) -> Column:
    """``lower(status)`` is one of ``values``; false, never NULL."""
    return F.coalesce(F.lower(status).isin(list(values)), F.lit(False))


def clock_seconds(time_text: Column) -> Column:
    """Seconds after midnight of 'HH:mm' or 'HH:mm:ss' text (trimmed, 24-hour clock); 0 otherwise."""
    text = F.trim(time_text)
    shaped = text.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$")
    hours = F.substring(text, 1, 2).cast("int")
    minutes = F.substring(text, 4, 2).cast("int")
    seconds = F.when(F.length(text) == 8, F.substring(text, 7, 2).cast("int")).otherwise(F.lit(0))
    total = hours * 3600 + minutes * 60 + seconds
    return F.when(F.coalesce(shaped, F.lit(False)), total).otherwise(F.lit(0))
