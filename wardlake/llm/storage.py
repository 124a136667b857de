"""Intermediate tables in the cluster's shared folder.

A job that reads a result more than once writes it as a Parquet table below
``spark.checkpoint.dir`` and reads that back. Files survive lost executors,
their sizes let the planner choose between shuffled and broadcast joins, and
the lineage of everything built on them starts at the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.session import ensure_checkpoint_dir, new_run_folder


def materialise(df: DataFrame, purpose: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_run_folder(spark, purpose)
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int, limit: int = 1_000_000) -> DataFrame:
    """Hint a broadcast of a narrow frame counted at ``rows``; beyond ``limit`` the join shuffles."""
    return F.broadcast(df) if rows <= limit else df
