"""Readers for the raw tables a job receives.

Each raw table is one Parquet file (or folder of files) named after the table
inside a data folder. Tables are read with their declared schema, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.schemas import HOSPITAL_SCHEMAS, MORTALITY_RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir, name: str) -> DataFrame:
    """Read one raw table with its declared schema when it has one.

    ``data_dir`` is a folder holding ``<name>.parquet``, or a mapping from
    table name to the location of an already loaded (bronze) table.
    """
    if isinstance(data_dir, Mapping):
        return spark.read.parquet(data_dir[name])
    reader = spark.read
    if name in HOSPITAL_SCHEMAS:
        reader = reader.schema(HOSPITAL_SCHEMAS[name])
    elif name == "mortality":
        reader = reader.schema(MORTALITY_RAW_SCHEMA)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Read several raw tables at once."""
    return {name: read_table(spark, data_dir, name) for name in names}


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``_source_file``, the base name of the file each row came from."""
    return df.withColumn("_source_file", F.col("_metadata.file_name"))
