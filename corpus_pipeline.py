"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm import jobs
from wardlake.llm.storage import materialise

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("exact duplicates", jobs.drop_exact_duplicates),
    ("near duplicates", jobs.drop_near_duplicates),
    ("mixing", jobs.mix),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
