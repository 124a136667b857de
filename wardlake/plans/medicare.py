"""Jobs over the Medicare claim lines of 2008 to 2010."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import claim_episodes
from wardlake.operators import medicare as M
from wardlake.plans import DEFAULT_AS_OF
from wardlake.plans.publishing import publish_product
from wardlake.sources.tables import read_table


def _claims(spark: SparkSession, data_dir: str, *kinds: str) -> list[DataFrame]:
    lines = read_table(spark, data_dir, "cms_lines")
    return [M.claims_from_lines(lines, kind) for kind in kinds]


def inpatient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.inpatient_utilization(*_claims(spark, data_dir, "inpatient"))


def outpatient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.outpatient_utilization(*_claims(spark, data_dir, "outpatient"))


def beneficiary_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.beneficiary_risk(*_claims(spark, data_dir, "beneficiary")).select(
        "DESYNPUF_ID", "chronic_condition_count", "risk_tier", "gender", "race", "is_deceased")


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cms_claims_analysis(*_claims(spark, data_dir, "beneficiary", "inpatient", "outpatient"))


def cms_claims_analysis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and publish claims and risk of every beneficiary."""
    return publish_product(_analysis(spark, data_dir), "cms_claims_analysis", as_of)


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.risk_tier_distribution(_analysis(spark, data_dir))


def top_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_drug(*_claims(spark, data_dir, "prescription"))


def cms_prescription_analysis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and publish the drug use of every beneficiary with drug events."""
    df = M.cms_prescription_analysis(*_claims(spark, data_dir, "beneficiary", "prescription"))
    return publish_product(df, "cms_prescription_analysis", as_of)


def medicare_episode_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every hospital episode: the stay and all care up to 90 days after it."""
    return claim_episodes.medicare_episode_costs(read_table(spark, data_dir, "cms_lines"))
