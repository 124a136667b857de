"""De-identification transforms, research extracts and personal-data discovery.

The scanners read every row: all (column, pattern) tests of a table are fused
into a single aggregation of ``count_if(rlike)`` terms, so each table is
scanned once and only one row per table reaches the driver's plan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardlake.functions.dates import age_in_years, as_of_literal, shift_days
from wardlake.functions.privacy import (
    IDENTIFIER_COLUMNS,
    LOCATION_COLUMNS,
    PHI_NAME_PATTERNS,
    PHI_REQUIRED_CHARACTER,
    PHI_VALUE_PATTERNS,
    age_band,
    coarse_zip,
    mask_keep_last,
    pseudonym,
)

DATE_SHIFT_DAYS = -30


# -- Column transforms applied to tables -------------------------------------------------------

def pseudonymize(df: DataFrame, column: str, secret: str | None = None, alias: str | None = None) -> DataFrame:
    """Replace ``column`` with its SHA-256 pseudonym (renamed to ``alias`` when given)."""
    out = df.withColumn(column, pseudonym(F.col(column), secret))
    return out.withColumnRenamed(column, alias) if alias else out


def mask_values(df: DataFrame, column: str, char: str = "*", visible: int = 2) -> DataFrame:
    """Mask all but the last ``visible`` characters of ``column``."""
    return df.withColumn(column, mask_keep_last(F.col(column), visible, char))


def age_bands(df: DataFrame, column: str, width: int = 5, alias: str = "age_group") -> DataFrame:
    """Add ``alias``: the ``width``-year band of the age in ``column``."""
    return df.withColumn(alias, age_band(F.col(column), width))


def drop_identifiers(df: DataFrame, columns=None) -> DataFrame:
    """Drop the listed identifier columns that exist (exact names); the rest keep their order."""
    drop = set(IDENTIFIER_COLUMNS if columns is None else columns)
    return df.select(*[c for c in df.columns if c not in drop])


def shift_dates(df: DataFrame, columns, days: int = DATE_SHIFT_DAYS) -> DataFrame:
    """Replace each existing column by its UTC date shifted by ``days`` (time of day dropped)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: shift_days(F.col(c), days) for c in present})


def coarsen_zip(df: DataFrame, column: str = "zip_code") -> DataFrame:
    """Replace ZIP codes with their first three characters followed by '00'."""
    return df.withColumn(column, coarse_zip(F.col(column)))


def patient_ages(patients: DataFrame, as_of, width: int = 5) -> DataFrame:
    """Patients with ``age`` at ``as_of`` and its ``age_group`` band."""
    with_age = patients.withColumn("age", age_in_years(F.col("date_of_birth"), as_of_literal(as_of)))
    return age_bands(with_age, "age", width)


# -- Research products -----------------------------------------------------------------------------

def population_health(patients: DataFrame, diagnoses: DataFrame, as_of) -> DataFrame:
    """Patients and distinct diagnosis codes per patient by age band and gender."""
    per_patient = diagnoses.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count_distinct("diagnosis_code").alias("unique_diagnosis_count")
    )
    people = patient_ages(patients.select("patient_id", "gender", "date_of_birth"), as_of)
    rows = people.join(per_patient, "patient_id", "left").withColumn(
        "unique_diagnosis_count", F.coalesce(F.col("unique_diagnosis_count"), F.lit(0)).cast("long")
    )
    return rows.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.avg("unique_diagnosis_count").alias("avg_diagnoses_per_patient"),
        F.max("unique_diagnosis_count").alias("max_diagnoses_per_patient"),
    )


def diagnosis_prevalence(patients: DataFrame, diagnoses: DataFrame, as_of) -> DataFrame:
    """Patients affected and records per diagnosis code, description, age band and gender."""
    people = patient_ages(patients.select("patient_id", "gender", "date_of_birth"), as_of).select(
        "patient_id", "age_group", "gender"
    )
    rows = diagnoses.select("patient_id", "diagnosis_code", "diagnosis_description").join(
        people, "patient_id", "inner"
    )
    return rows.groupBy("age_group", "gender", "diagnosis_code", "diagnosis_description").agg(
        F.count_distinct("patient_id").alias("affected_patients"),
        F.count(F.lit(1)).alias("total_occurrences"),
    )


def _label(count: F.Column, low: int, moderate: int) -> F.Column:
    return (
        F.when(count == 0, F.lit("None"))
        .when(count <= low, F.lit("Low"))
        .when(count <= moderate, F.lit("Moderate"))
        .otherwise(F.lit("High"))
    )


def deidentified_cohorts(patients: DataFrame, encounters: DataFrame, labs: DataFrame,
                         diagnoses: DataFrame, as_of, secret: str | None = None,
                         shift: int = DATE_SHIFT_DAYS) -> DataFrame:
    """One de-identified research row per patient with visit, lab and diagnosis summaries.

    Each child table is aggregated to one row per patient first; the three
    results and the patients are then joined on the same key.
    """
    from wardlake.functions.dates import days_between

    enc = encounters.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_distinct("encounter_type").alias("unique_encounter_types"),
        F.min("encounter_date").alias("first_encounter_date"),
        F.max("encounter_date").alias("last_encounter_date"),
        F.avg(days_between(F.col("encounter_date"), F.col("discharge_date"))).alias("avg_length_of_stay"),
    )
    lab = labs.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_lab_tests"),
        F.count_distinct("test_name").alias("unique_lab_tests"),
        F.min("test_date").alias("first_lab_date"),
        F.max("test_date").alias("last_lab_date"),
    )
    diag = diagnoses.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.sort_array(F.collect_set("diagnosis_code")).alias("diagnosis_codes"),
        F.count(F.lit(1)).alias("total_diagnosis_records"),
    ).withColumn("unique_diagnoses", F.size("diagnosis_codes").cast("long"))
    people = patient_ages(patients.select("patient_id", "gender", "date_of_birth", "zip_code",
                                          "blood_type"), as_of)
    rows = people.join(enc, "patient_id", "left").join(lab, "patient_id", "left").join(
        diag, "patient_id", "left"
    )

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    out = rows.select(
        pseudonym(F.col("patient_id"), secret).alias("patient_id"),
        "gender", "age_group",
        coarse_zip(F.col("zip_code")).alias("zip_code"),
        "blood_type",
        zero("total_encounters"), zero("unique_encounter_types"),
        shift_days(F.col("first_encounter_date"), shift).alias("first_encounter_date"),
        shift_days(F.col("last_encounter_date"), shift).alias("last_encounter_date"),
        "avg_length_of_stay",
        zero("total_lab_tests"), zero("unique_lab_tests"),
        shift_days(F.col("first_lab_date"), shift).alias("first_lab_date"),
        shift_days(F.col("last_lab_date"), shift).alias("last_lab_date"),
        zero("unique_diagnoses"), zero("total_diagnosis_records"),
        "diagnosis_codes",
    )
    return out.withColumns({
        "comorbidity_index": _label(F.col("unique_diagnoses"), 2, 5),
        "utilization_level": _label(F.col("total_encounters"), 3, 10),
    })


def cohort_summary(cohorts: DataFrame) -> DataFrame:
    """One row: patients, distinct age bands, mean visits and mean distinct diagnoses."""
    return cohorts.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_distinct("age_group").alias("age_groups"),
        F.avg("total_encounters").alias("avg_encounters"),
        F.avg("unique_diagnoses").alias("avg_diagnoses"),
    )


def deidentified_lab_extract(lab_rows: DataFrame, secret: str | None = None,
                             shift: int = DATE_SHIFT_DAYS) -> DataFrame:
    """Research extract of lab-analytics rows: pseudonymous keys, age bands, shifted dates."""
    return lab_rows.select(
        pseudonym(F.col("patient_id"), secret).alias("patient_key"),
        pseudonym(F.col("encounter_id"), secret).alias("encounter_key"),
        "gender",
        age_band(F.col("age_at_test")).alias("age_group"),
        "test_name", "test_category",
        shift_days(F.col("test_date"), shift).alias("test_date"),
        "result_numeric", "result_unit", "abnormal_flag", "is_critical",
    )


# -- Personal-data discovery -----------------------------------------------------------------------

def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def column_name_hits(columns, patterns=PHI_NAME_PATTERNS) -> list[tuple[str, str]]:
    """(label, column) pairs whose column name matches a label's pattern, case-insensitively."""
    hits = []
    for label, pattern in patterns:
        rx = re.compile(pattern, re.IGNORECASE)
        hits.extend((label, c) for c in columns if rx.search(c))
    return hits


def _value_scan_row(df: DataFrame, patterns=PHI_VALUE_PATTERNS) -> tuple[DataFrame, list[tuple[str, str]]]:
    """One aggregation with a ``count_if(rlike)`` per (string column, pattern) and a row flag."""
    pairs = [(c, label, rx) for c in string_columns(df) for label, rx in patterns]
    # Each regular expression runs once per value: the match flags are
    # projected first and the aggregation only counts them. The expressions
    # are written as SQL text so a wide table plans in one call.
    def flag(column, label, rx):
        test = f"{_ident(column)} rlike {_sql_literal(rx)}"
        needed = PHI_REQUIRED_CHARACTER.get(label)
        if needed:
            test = f"instr({_ident(column)}, {_sql_literal(needed)}) > 0 AND {test}"
        return f"coalesce({test}, false)"

    flag_exprs = [f"{flag(c, label, rx)} AS h{i}" for i, (c, label, rx) in enumerate(pairs)]
    flags = df.selectExpr(*flag_exprs) if flag_exprs else df.selectExpr("false AS h_none")
    count_exprs = [f"count_if(h{i}) AS h{i}" for i in range(len(pairs))]
    any_match = " OR ".join(f"h{i}" for i in range(len(pairs))) or "false"
    count_exprs.append(f"count_if({any_match}) AS rows_with_phi")
    return flags.selectExpr(*count_exprs), [(c, label) for c, label, _ in pairs]


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def phi_value_scan(df: DataFrame, table_name: str, patterns=PHI_VALUE_PATTERNS) -> DataFrame:
    """Rows matching each personal-data pattern, per string column; zero counts omitted."""
    row, pairs = _value_scan_row(df, patterns)
    if not pairs:
        return row.select(
            F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("pattern"), F.lit(0).cast("long").alias("match_count"),
        ).filter(F.lit(False))
    entries = ", ".join(
        f"struct({_sql_literal(c)} AS column_name, {_sql_literal(label)} AS pattern,"
        f" CAST(h{i} AS BIGINT) AS match_count)"
        for i, (c, label) in enumerate(pairs)
    )
    return (
        row.selectExpr(f"inline(array({entries}))")
        .filter(F.col("match_count") > 0)
        .select(F.lit(table_name).alias("table_name"), "column_name", "pattern", "match_count")
    )


def _risk_level(value_findings: F.Column, name_hits: F.Column) -> F.Column:
    return (
        F.when(value_findings > 0, F.lit("HIGH"))
        .when(name_hits >= 3, F.lit("MEDIUM"))
        .when(name_hits >= 1, F.lit("LOW"))
        .otherwise(F.lit("NONE"))
    )


def _risk_row(df: DataFrame, table_name: str, patterns=PHI_VALUE_PATTERNS) -> DataFrame:
    row, pairs = _value_scan_row(df, patterns)
    findings = " + ".join(f"CASE WHEN h{i} > 0 THEN 1 ELSE 0 END" for i in range(len(pairs))) or "0"
    names = len(column_name_hits(df.columns))
    return row.selectExpr(
        f"{_sql_literal(table_name)} AS table_name",
        f"CAST({findings} AS INT) AS value_findings",
        f"CAST({names} AS INT) AS name_hits",
        f"CAST({len(df.columns)} AS INT) AS all_columns",
        f"CAST({len(string_columns(df))} AS INT) AS string_columns",
        "CAST(rows_with_phi AS BIGINT) AS rows_with_phi",
    )


def phi_risk_report(df: DataFrame, table_name: str, patterns=PHI_VALUE_PATTERNS) -> DataFrame:
    """A table's personal-data risk from value pattern hits and identifier-like column names."""
    r = _risk_row(df, table_name, patterns)
    return r.select(
        "table_name",
        _risk_level(F.col("value_findings"), F.col("name_hits")).alias("risk_level"),
        ((F.col("value_findings") > 0) | (F.col("name_hits") > 0)).alias("has_potential_phi"),
        "name_hits", "value_findings",
        F.col("all_columns").alias("columns_scanned"),
    )


def phi_scan_tables(tables: dict[str, DataFrame], patterns=PHI_VALUE_PATTERNS) -> DataFrame:
    """Risk level and finding counts for every table, all rows scanned."""
    out = None
    for name, df in tables.items():
        r = _risk_row(df, name, patterns).select(
            "table_name",
            _risk_level(F.col("value_findings"), F.col("name_hits")).alias("risk_level"),
            F.col("value_findings").alias("value_finding_count"),
            F.col("name_hits").alias("name_finding_count"),
            F.col("string_columns").alias("columns_scanned"),
            "rows_with_phi",
        )
        out = r if out is None else out.unionByName(r)
    return out


PATIENT_RESEARCH_DROP = IDENTIFIER_COLUMNS + LOCATION_COLUMNS


def release_research_cohort(cohort: DataFrame, smallest: int = 10) -> DataFrame:
    """Rows of the de-identified cohort in which every group of look-alikes has ``smallest`` patients or more.

    Look-alikes share gender, age group and ZIP code, NULL included. In a smaller group the ZIP
    code is removed first; rows whose new group is still too small are withheld.
    """
    look = ["gender", "age_group", "zip_code"]

    def with_size(rows: DataFrame, name: str) -> DataFrame:
        # Groups are counted before they are joined, so a large group is never gathered.
        sizes = rows.groupBy(*look).agg(F.count("*").alias(name)).withColumnsRenamed({c: f"_{c}" for c in look})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in look]
        return rows.join(sizes, same).drop(*[f"_{c}" for c in look])

    coarse = with_size(cohort, "found").withColumn("zip_code", F.when(F.col("found") >= smallest, F.col("zip_code"))).drop("found")
    return with_size(coarse, "group_size").where(F.col("group_size") >= smallest).select(
        "patient_id", *look, "group_size", "total_encounters", "total_lab_tests", "unique_diagnoses", "comorbidity_index", "utilization_level")
