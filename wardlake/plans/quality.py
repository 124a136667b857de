"""Quality jobs: raw-table checks, product checks and scorecards, column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import as_of_literal
from wardlake.operators import quality as Q
from wardlake.operators.quality import Check
from wardlake.plans import DEFAULT_AS_OF
from wardlake.schemas import HOSPITAL_TABLES
from wardlake.sources.tables import read_table

# Declared checks of each curated product, in order: completeness (C),
# uniqueness (U), value range (R), referential integrity (I) and freshness of
# _processed_at (F, limit in hours). Range and freshness carry no threshold.
PRODUCT_CHECKS: dict[str, list[Check]] = {
    "patient_visit_summary": [
        Check("completeness", ["patient_id", "encounter_id", "encounter_date", "primary_diagnosis_code"], threshold=0.98),
        Check("uniqueness", ["encounter_id"], threshold=1.0),
        Check("value_range", column="age_at_visit", lo=0, hi=120),
        Check("referential_integrity", column="patient_id", ref=("patients", "patient_id"), threshold=0.99),
        Check("freshness", max_age_hours=26),
    ],
    "lab_analytics": [
        Check("completeness", ["patient_id", "test_name", "result_value", "result_unit"], threshold=0.95),
        Check("uniqueness", ["lab_result_id"], threshold=1.0),
        Check("referential_integrity", column="patient_id", ref=("patients", "patient_id"), threshold=0.99),
        Check("freshness", max_age_hours=26),
    ],
    "medication_summary": [
        Check("completeness", ["patient_id", "medication_name", "dosage", "doctor_id"], threshold=0.95),
        Check("uniqueness", ["prescription_id"], threshold=1.0),
        Check("referential_integrity", column="doctor_id", ref=("doctors", "doctor_id"), threshold=0.98),
        Check("freshness", max_age_hours=26),
    ],
    "claims_analytics": [
        Check("completeness", ["billing_id", "patient_id", "total_amount", "claim_status"], threshold=0.95),
        Check("uniqueness", ["billing_id"], threshold=0.99),
        Check("value_range", column="total_amount", lo=0, hi=500000),
        Check("referential_integrity", column="patient_id", ref=("patients", "patient_id"), threshold=0.99),
        Check("freshness", max_age_hours=26),
    ],
    "revenue_cycle": [
        Check("completeness", ["billing_id", "total_amount", "billing_date"], threshold=0.98),
        Check("uniqueness", ["billing_id"], threshold=0.99),
        Check("value_range", column="collection_rate", lo=0, hi=2),
        Check("freshness", max_age_hours=26),
    ],
    "appointment_analytics": [
        Check("completeness", ["doctor_id", "total_appointments", "no_show_rate"], threshold=0.98),
        Check("uniqueness", ["doctor_id"], threshold=1.0),
        Check("value_range", column="no_show_rate", lo=0, hi=1),
        Check("freshness", max_age_hours=26),
    ],
    "provider_directory": [
        Check("completeness", ["doctor_id", "provider_display_name", "specialty", "department_name"], threshold=0.99),
        Check("uniqueness", ["doctor_id"], threshold=1.0),
        Check("value_range", column="no_show_rate", lo=0, hi=1),
        Check("freshness", max_age_hours=170),
    ],
    "population_health": [
        Check("completeness", ["age_group", "gender", "patient_count"], threshold=0.99),
        Check("value_range", column="patient_count", lo=1, hi=100000),
        Check("freshness", max_age_hours=170),
    ],
    "deidentified_cohorts": [
        Check("completeness", ["patient_id", "gender", "age_group", "comorbidity_index"], threshold=0.95),
        Check("value_range", column="total_encounters", lo=0, hi=10000),
        Check("freshness", max_age_hours=170),
    ],
    "cdc_mortality_analysis": [
        Check("completeness", ["state", "year", "cause_category", "total_deaths", "mortality_rate_per_100k"], threshold=0.98),
        Check("value_range", column="mortality_rate_per_100k", lo=0, hi=50000),
        Check("value_range", column="cause_rank", lo=1, hi=15),
        Check("freshness", max_age_hours=750),
    ],
}

PRODUCTS = list(PRODUCT_CHECKS)

# Timestamp column scored for freshness in each raw table.
RAW_FRESHNESS_COLUMNS = [
    ("encounters", "encounter_date"), ("diagnoses", "diagnosis_date"), ("lab_results", "test_date"),
    ("prescriptions", "prescription_date"), ("billing", "billing_date"),
    ("insurance_claims", "claim_date"), ("payments", "payment_date"),
]
RAW_FRESHNESS_HOURS = 750

# Numeric ranges checked on raw columns: (table, column, lo, hi).
RAW_VALUE_RANGES = [
    ("lab_results", "result_value", 0, 10000), ("lab_results", "normal_range_high", 0, 1000),
    ("billing", "total_amount", 0, 500000), ("payments", "amount", 0, 100000),
    ("appointments", "duration_minutes", 5, 120),
]

# Foreign keys checked on raw tables: (table, column, referenced table, referenced column).
RAW_FOREIGN_KEYS = [
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "doctor_id", "doctors", "doctor_id"),
    ("diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("lab_results", "patient_id", "patients", "patient_id"),
    ("prescriptions", "doctor_id", "doctors", "doctor_id"),
    ("appointments", "patient_id", "patients", "patient_id"),
    ("billing", "encounter_id", "encounters", "encounter_id"),
    ("insurance_claims", "billing_id", "billing", "billing_id"),
    ("payments", "billing_id", "billing", "billing_id"),
]


def _union(parts):
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def completeness(spark: SparkSession, data_dir: str, tables=HOSPITAL_TABLES) -> DataFrame:
    """Per raw table: mean share of present values over all its columns."""
    parts = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        parts.append(df.selectExpr(f"'{name}' AS table_name",
                                   f"{Q.completeness_expr(df, df.columns)} AS score"))
    return _union(parts)


def uniqueness(spark: SparkSession, data_dir: str, tables=HOSPITAL_TABLES) -> DataFrame:
    """Per raw table: distinct record ids (first column, NULL counted once) over rows."""
    parts = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        key = df.columns[0]
        parts.append(df.selectExpr(f"'{name}' AS table_name", f"'{key}' AS key_column",
                                   f"{Q.uniqueness_expr(df, [key])} AS score"))
    return _union(parts)


def freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
              columns=RAW_FRESHNESS_COLUMNS, max_age_hours: float = RAW_FRESHNESS_HOURS) -> DataFrame:
    """Per raw table and event column: the newest value and its freshness score at ``as_of``."""
    parts = []
    for table, column in columns:
        df = read_table(spark, data_dir, table)
        latest = df.agg(F.max(F.col(column).cast("timestamp")).alias("latest"))
        parts.append(latest.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "latest",
            Q.freshness_score(F.col("latest"), as_of, max_age_hours).alias("score"),
        ))
    return _union(parts)


def value_range(spark: SparkSession, data_dir: str, ranges=RAW_VALUE_RANGES) -> DataFrame:
    """Share of each checked column's non-null values inside its inclusive bounds."""
    parts = []
    for table, column, lo, hi in ranges:
        df = read_table(spark, data_dir, table)
        parts.append(df.selectExpr(
            f"'{table}' AS table_name", f"'{column}' AS column_name",
            f"CAST({float(lo)!r} AS DOUBLE) AS lo", f"CAST({float(hi)!r} AS DOUBLE) AS hi",
            f"{Q.value_range_expr(df, column, lo, hi)} AS score",
        ))
    return _union(parts)


def referential_integrity(spark: SparkSession, data_dir: str, keys=RAW_FOREIGN_KEYS) -> DataFrame:
    """Per foreign key: share of rows whose key is found in the referenced table, and orphan keys."""
    parts = []
    for table, column, ref_table, ref_column in keys:
        r = Q.referential_integrity(read_table(spark, data_dir, table), column,
                                    read_table(spark, data_dir, ref_table), ref_column)
        parts.append(r.select(F.lit(f"{table}.{column}->{ref_table}.{ref_column}").alias("check"),
                              "score", "orphan_keys"))
    return _union(parts)


def build_products(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every curated product for ``as_of`` (not published), stamped with ``_processed_at``."""
    from wardlake.plans import business as B
    from wardlake.plans import clinical as C
    from wardlake.plans import research as R

    builders = {
        "patient_visit_summary": lambda: C.patient_visit_summary(spark, data_dir, as_of, publish=False),
        "lab_analytics": lambda: C.lab_analytics(spark, data_dir, as_of, publish=False),
        "medication_summary": lambda: C.medication_summary(spark, data_dir, as_of, publish=False),
        "claims_analytics": lambda: B.claims_analytics(spark, data_dir, as_of, publish=False),
        "revenue_cycle": lambda: B.revenue_cycle(spark, data_dir, as_of, publish=False),
        "appointment_analytics": lambda: B.appointment_analytics(spark, data_dir, as_of, publish=False),
        "provider_directory": lambda: B.provider_directory(spark, data_dir, as_of, publish=False),
        "population_health": lambda: R.population_health(spark, data_dir, as_of, publish=False),
        "deidentified_cohorts": lambda: R.deidentified_cohorts(spark, data_dir, as_of, publish=False),
        "cdc_mortality_analysis": lambda: R.cdc_mortality_analysis(spark, data_dir, as_of, publish=False),
    }
    from concurrent.futures import ThreadPoolExecutor

    stamp = as_of_literal(as_of)
    # Plans are independent; building them concurrently overlaps their analysis.
    with ThreadPoolExecutor(max_workers=4) as pool:
        built = dict(zip(builders, pool.map(lambda make: make(), builders.values())))
    return {name: df.withColumn("_processed_at", stamp) for name, df in built.items()}


def product_checks(products: dict[str, DataFrame], refs: dict[str, DataFrame], as_of,
                   checks=PRODUCT_CHECKS) -> DataFrame:
    """One row per product and declared check."""
    parts = []
    for name, df in products.items():
        rows = Q.run_checks(df, checks.get(name, []), refs, as_of)
        parts.append(rows.select(F.lit(name).alias("product"), "*"))
    return _union(parts)


def _refs(spark, data_dir):
    return {"patients": read_table(spark, data_dir, "patients"),
            "doctors": read_table(spark, data_dir, "doctors")}


def quality_checks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run each curated product's declared checks."""
    products = build_products(spark, data_dir, as_of)
    return product_checks(products, _refs(spark, data_dir), as_of).select(
        "product", "check_index", "metric", "score", "threshold", "passed"
    )


def scorecard_rows(checks: DataFrame, as_of) -> DataFrame:
    """Scorecard of every product from its check rows."""
    return Q.scorecard(checks).select(
        F.col("product").alias("product_name"), *Q.METRICS, "overall_score",
        "row_count", "sla_breach_count", as_of_literal(as_of).alias("checked_at"),
    )


def quality_scorecard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One scorecard row per curated product.

    The scorecard is written as a report snapshot, and one score row per
    product is appended to the quality history (explicit schema) for every
    run, also if ``as_of`` was scored before. The rows are one file, so a
    stopped run leaves all of them or none. Returns the report.
    """
    from wardlake.plans.loading import SCORE_HISTORY, SCORE_SCHEMA
    from wardlake.session import lake_root
    from wardlake.sources.lake import append_rows, publish_table

    products = build_products(spark, data_dir, as_of)
    card = scorecard_rows(product_checks(products, _refs(spark, data_dir), as_of), as_of)
    root = lake_root(spark)
    report = publish_table(card, "quality_scorecard", as_of, root, comment="Quality scorecard per product",
                           tags={"layer": "report"}, stamp_column=None)
    history_path = f"{root}/{SCORE_HISTORY}"
    rows = report.select(
        "product_name",
        F.regexp_replace("product_name", "_", "-").alias("product_slug"),
        F.col("product_name").alias("table_name"),
        *Q.METRICS, "overall_score", "row_count", "sla_breach_count", "checked_at",
        F.current_timestamp().alias("_written_at"),
        F.lit(data_dir).alias("source"),
    )
    append_rows(rows, history_path, SCORE_SCHEMA)
    return report


def sla_breaches(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every failed check of every curated product."""
    return quality_checks(spark, data_dir, as_of).filter(~F.col("passed")).select(
        "product", "check_index", "metric", "score", "threshold"
    )


def profile_columns(spark: SparkSession, data_dir: str, table: str = "patients") -> DataFrame:
    return Q.profile_columns(read_table(spark, data_dir, table))


def approx_profile_columns(spark: SparkSession, data_dir: str, table: str = "diagnoses") -> DataFrame:
    return Q.approx_profile_columns(read_table(spark, data_dir, table))
