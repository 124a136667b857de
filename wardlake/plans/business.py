"""Financial and operational jobs over the raw hospital tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import finance as Fi
from wardlake.operators import scheduling as S
from wardlake.plans import DEFAULT_AS_OF
from wardlake.plans.publishing import publish_product
from wardlake.sources.tables import read_table


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fi.payment_summary(read_table(spark, data_dir, "payments"))


def payment_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fi.payment_method_breakdown(read_table(spark, data_dir, "payments"))


def _claims(spark, data_dir):
    return Fi.claims_analytics(read_table(spark, data_dir, "billing"),
                               read_table(spark, data_dir, "insurance_claims"),
                               read_table(spark, data_dir, "payments"))


def claims_analytics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     publish: bool = True) -> DataFrame:
    """Build and publish the claims analytics product."""
    df = _claims(spark, data_dir)
    return publish_product(df, "claims_analytics", as_of) if publish else df


def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fi.claims_summary(_claims(spark, data_dir))


def receivable_aging(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Fi.receivable_aging(read_table(spark, data_dir, "billing"),
                               read_table(spark, data_dir, "payments"), as_of)


def _cycle(spark, data_dir, as_of):
    return Fi.revenue_cycle(read_table(spark, data_dir, "billing"),
                            read_table(spark, data_dir, "payments"), as_of)


def revenue_cycle(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  publish: bool = True) -> DataFrame:
    """Build and publish the revenue cycle product."""
    df = _cycle(spark, data_dir, as_of)
    return publish_product(df, "revenue_cycle", as_of) if publish else df


def aging_distribution(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Fi.aging_distribution(_cycle(spark, data_dir, as_of))


def monthly_revenue_by_department(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Fi.monthly_revenue_by_department(_cycle(spark, data_dir, as_of))


def denial_rate_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fi.denial_rate_by_payer(read_table(spark, data_dir, "insurance_claims"))


def conform_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.conform_appointments(read_table(spark, data_dir, "appointments"))


def appointment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.appointment_features(read_table(spark, data_dir, "appointments"))


def appointment_analytics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          publish: bool = True) -> DataFrame:
    """Build and publish the per-doctor appointment product."""
    df = S.appointment_analytics(read_table(spark, data_dir, "appointments"),
                                 read_table(spark, data_dir, "doctors"))
    return publish_product(df, "appointment_analytics", as_of) if publish else df


def appointment_hourly_distribution(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                    publish: bool = True) -> DataFrame:
    """Build and publish appointments and no-show rate per hour."""
    df = S.appointment_hourly_distribution(read_table(spark, data_dir, "appointments"))
    return publish_product(df, "appointment_hourly_distribution", as_of) if publish else df


def no_show_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.no_show_by_weekday_hour(read_table(spark, data_dir, "appointments"))


def provider_directory(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       publish: bool = True) -> DataFrame:
    """Build and publish the provider directory (no department table is supplied)."""
    df = S.provider_directory(read_table(spark, data_dir, "doctors"), as_of,
                              encounters=read_table(spark, data_dir, "encounters"),
                              appointments=read_table(spark, data_dir, "appointments"))
    return publish_product(df, "provider_directory", as_of) if publish else df


def bed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beds per department, by the departments' bed lists."""
    return S.bed_inventory(S.bed_list(read_table(spark, data_dir, "departments")))


def admission_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.admission_stats(read_table(spark, data_dir, "admissions"))


def bed_utilization(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and publish bed use per department."""
    departments = read_table(spark, data_dir, "departments")
    df = S.bed_utilization(read_table(spark, data_dir, "admissions"), S.bed_list(departments), departments)
    return publish_product(df, "bed_utilization", as_of)


def daily_inpatient_census(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Inpatients per department and day up to ``as_of``."""
    return S.daily_inpatient_census(read_table(spark, data_dir, "admissions"), as_of)
