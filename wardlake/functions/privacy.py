"""De-identification expressions and personal-data patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direct identifier columns removed before research use (exact, case-sensitive names).
IDENTIFIER_COLUMNS = [
    "first_name", "last_name", "ssn", "social_security_number", "address",
    "street_address", "phone", "phone_number", "email", "email_address",
    "date_of_birth", "mrn", "medical_record_number", "insurance_id",
    "insurance_number", "_source_file",
]
# Extra columns the population products also drop.
LOCATION_COLUMNS = ["zip_code", "postal_code"]

# Value patterns for personal data (Java regular expressions, case-sensitive,
# ASCII \d and \s): label and pattern.
PHI_VALUE_PATTERNS = [
    ("ssn", r"\b\d{3}-\d{2}-\d{4}\b"),
    ("ssn_no_dash", r"\b\d{9}\b"),
    ("mrn", r"\b(MRN|mrn|MR)[:\s#]?\d{6,12}\b"),
    ("phone_us", r"\b\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}\b"),
    ("email", r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"),
    ("zip_full", r"\b\d{5}-\d{4}\b"),
    ("ip_address", r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b"),
    ("date_mdyhms", r"\b\d{2}/\d{2}/\d{4}\s\d{2}:\d{2}:\d{2}\b"),
    ("credit_card", r"\b\d{4}[-\s]?\d{4}[-\s]?\d{4}[-\s]?\d{4}\b"),
]

# A character each value pattern cannot match without; checking for it first
# lets most values skip the regular expression.
PHI_REQUIRED_CHARACTER = {
    "ssn": "-",
    "email": "@",
    "zip_full": "-",
    "ip_address": ".",
    "date_mdyhms": "/",
}

# Column-name patterns for identifier-like columns (case-insensitive, unanchored):
# label and pattern.
PHI_NAME_PATTERNS = [
    ("name", r"first.?name|last.?name|full.?name|patient.?name|middle.?name"),
    ("ssn", r"ssn|social.?security"),
    ("mrn", r"mrn|medical.?record"),
    ("address", r"address|street|city|zip|postal|state|county"),
    ("contact", r"phone|fax|email|e.?mail|mobile|telephone"),
    ("dob", r"date.?of.?birth|dob|birth.?date|birthday"),
    ("insurance", r"insurance.?id|policy.?number|member.?id|group.?number"),
    ("license", r"license|certificate|npi|dea"),
    ("financial", r"credit.?card|bank.?account|routing.?number"),
]


def pseudonym(value: Column, secret: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the value's text; NULL stays NULL.

    Without ``secret`` the digest is unsalted, so equal ids give equal keys in
    every table. A secret is prepended to the text when given.
    """
    text = value.cast("string")
    if secret:
        text = F.concat(F.lit(secret), text)
    return F.sha2(text, 256)


def mask_keep_last(value: Column, visible: int = 2, char: str = "*") -> Column:
    """Replace all but the last ``visible`` characters with ``char``, keeping the length."""
    n = F.length(value)
    masked = F.concat(F.repeat(F.lit(char), n - F.lit(visible)), F.right(value, F.lit(visible)))
    return F.when(n > F.lit(visible), masked).otherwise(value)


def age_band(age: Column, width: int = 5, top: int = 90) -> Column:
    """'lo-hi' band of ``width`` years (lo truncated toward zero), ``'<top>+'`` at the top."""
    lo = ((age / F.lit(width)).cast("int") * F.lit(width)).cast("int")
    band = F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width - 1)).cast("string"))
    return F.when(age.isNull(), F.lit(None).cast("string")).when(
        age >= F.lit(top), F.lit(f"{top}+")
    ).otherwise(band)


def coarse_zip(zip_code: Column) -> Column:
    """First three characters of a ZIP code followed by '00'; NULL stays NULL."""
    return F.concat(F.substring(zip_code, 1, 3), F.lit("00"))
