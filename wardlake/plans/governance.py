"""Jobs over the export of the data catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import access_audit
from wardlake.operators import catalog as C
from wardlake.sources.tables import read_table


def validate_tags_and_slas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that tags and service-level thresholds break."""
    return C.validate_tags_and_slas(read_table(spark, data_dir, "catalog_entries"))


def unapproved_data_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who used which data product without approved access at that time."""
    return access_audit.unapproved_data_use(read_table(spark, data_dir, "catalog_entries"))
