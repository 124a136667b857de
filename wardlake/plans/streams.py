"""Streaming jobs run to completion over the files present in a data folder.

Each data folder has its own checkpoint and sink under the cluster's shared
checkpoint folder. A call processes the files that have arrived since the last
one (trigger ``availableNow``), or goes on where a stopped one left off, then
returns the sink's contents. Long-running deployments call
``wardlake.streaming.jobs`` directly with locations of their own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.schemas import HOSPITAL_TABLES
from wardlake.session import checkpoint_root, ensure_checkpoint_dir
from wardlake.sources.tables import table_path as _table_path
from wardlake.streaming import jobs as J


def table_path(data_dir: str, name: str) -> str:
    """Glob matching the table's file or folder: a file source needs a glob (or a
    folder) to watch, and the glob also picks up files added beside it later."""
    return _table_path(data_dir, name) + "*"


def stream_folder(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """Where a stream over ``data_dir`` keeps its checkpoint and sink, the same at every start."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/{purpose}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:20]}"


def stream_ingest_hospital_files(spark: SparkSession, data_dir: str, tables=HOSPITAL_TABLES) -> DataFrame:
    """Ingest every raw hospital table as a stream; report bronze rows per table.

    The table streams run side by side; the job waits until each has taken in
    every file present.
    """
    run = stream_folder(spark, "stream_ingest", data_dir)
    started = []
    for name in tables:
        sink = f"{run}/bronze/{name}"
        query = J.ingest_files(spark, table_path(data_dir, name), name, sink, f"{run}/checkpoints/{name}",
                               wait=False)
        started.append((name, sink, query))
    parts = []
    for name, sink, query in started:
        query.awaitTermination()
        parts.append(spark.read.parquet(sink).agg(F.count(F.lit(1)).alias("rows_written"))
                     .select(F.lit(name).alias("table_name"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_critical_lab_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per critical lab result id from the streamed lab results."""
    run = stream_folder(spark, "lab_alerts", data_dir)
    sink = f"{run}/alerts"
    J.critical_lab_alerts(spark, table_path(data_dir, "lab_results"), sink, f"{run}/checkpoint")
    return spark.read.parquet(sink).select(*J.ALERT_COLUMNS)


def stream_daily_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct visits and patients per visit type from the streamed encounters."""
    run = stream_folder(spark, "daily_counts", data_dir)
    sink = f"{run}/counts"
    J.daily_encounter_counts(spark, table_path(data_dir, "encounters"), sink, f"{run}/checkpoint")
    return J.latest_daily_counts(spark, sink).select(
        "encounter_day", "encounter_type", "encounters", "patients"
    )
