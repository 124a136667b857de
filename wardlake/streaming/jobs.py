"""Structured Streaming jobs over arriving raw files.

Each job reads a folder (or glob) of arriving Parquet files with the table's
declared schema and writes through a checkpointed sink, so a stopped job
started again with the same checkpoint neither loses nor repeats rows:

* file ingestion appends to a Parquet file sink, whose commit log makes each
  micro-batch land exactly once;
* critical-lab alerts drop repeated result ids with unbounded streaming state
  (late repeats are still recognised) and append to a file sink;
* daily encounter counts keep exact distinct sets in streaming state and
  write the full small result table per micro-batch into a folder keyed by
  batch id, so a replayed batch only adds an identical copy.

State-heavy jobs use the RocksDB state store when the session has not chosen
one, so state lives on local disk instead of executor heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.dates import utc_date
from wardlake.operators.labs import with_lab_flags
from wardlake.schemas import HOSPITAL_SCHEMAS
from wardlake.sources.files import normalize_columns

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HDFS_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session picked a provider itself."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current in (None, "", HDFS_PROVIDER):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def read_arrivals(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows of ``table`` from files arriving at ``source`` (folder or glob)."""
    reader = spark.readStream.schema(HOSPITAL_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


def ingest_files(spark: SparkSession, source: str, table: str, sink: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 wait: bool = True) -> StreamingQuery:
    """Append each arriving file's rows to the bronze folder ``sink``, exactly once.

    Rows carry ``_source_file`` and ``_ingested_at`` (the batch's processing time).
    With ``wait`` false the started query is returned at once.
    """
    stream = normalize_columns(read_arrivals(spark, source, table, max_files_per_trigger))
    stamped = stream.withColumns({
        "_source_file": F.col("_metadata.file_name"),
        "_ingested_at": F.current_timestamp(),
    })
    writer = (
        stamped.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(f"ingest_{table}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now and wait)


ALERT_COLUMNS = ["lab_result_id", "encounter_id", "patient_id", "test_name", "result_numeric", "test_date"]


def critical_lab_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one alert per critical lab result id, never twice, however late a repeat arrives."""
    prefer_rocksdb_state(spark)
    labs = read_arrivals(spark, source, "lab_results", max_files_per_trigger)
    alerts = (
        with_lab_flags(labs)
        .filter(F.col("is_critical") & F.col("lab_result_id").isNotNull())
        .select(*ALERT_COLUMNS)
        .dropDuplicates(["lab_result_id"])
    )
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("critical_lab_alerts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)


#: Files in which each batch writes the table of daily counts.
COUNT_FILES = 4


def daily_encounter_counts_stream(encounters: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct visits and patients per UTC day and visit type.

    Each row contributes an (encounter) and a (patient) key; repeated keys are
    dropped with streaming state, so repeats and late rows count exactly once.
    """
    dated = encounters.filter(F.col("encounter_date").isNotNull()).select(
        utc_date(F.col("encounter_date")).alias("encounter_day"), "encounter_type",
        "encounter_id", "patient_id",
    )
    keys = dated.select(
        "encounter_day", "encounter_type",
        F.explode(F.array(
            F.struct(F.lit("e").alias("kind"), F.col("encounter_id").alias("id")),
            F.struct(F.lit("p").alias("kind"), F.col("patient_id").alias("id")),
        )).alias("k"),
    ).select("encounter_day", "encounter_type", "k.kind", "k.id").filter(F.col("id").isNotNull())
    distinct_keys = keys.dropDuplicates(["encounter_day", "encounter_type", "kind", "id"])
    return distinct_keys.groupBy("encounter_day", "encounter_type").agg(
        F.count_if(F.col("kind") == "e").cast("long").alias("encounters"),
        F.count_if(F.col("kind") == "p").cast("long").alias("patients"),
    )


def daily_encounter_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the daily count table under ``sink``: each batch writes ``batch=<id>``."""
    prefer_rocksdb_state(spark)
    counts = daily_encounter_counts_stream(read_arrivals(spark, source, "encounters", max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new attempt folder; every attempt of one
        # batch holds the same complete result, so readers take any one.
        attempt = uuid.uuid4().hex
        # The shuffle lets every state partition count in a task of its own.
        table = batch.repartition(COUNT_FILES, "encounter_day", "encounter_type")
        table.write.parquet(f"{sink}/batch={batch_id:012d}/attempt={attempt}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .queryName("daily_encounter_counts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)


def latest_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The daily count table as of the last finished batch."""
    all_batches = spark.read.parquet(sink)
    last = all_batches.agg(F.max("batch").alias("batch"))
    rows = all_batches.join(last, "batch")
    first_attempt = rows.agg(F.min("attempt").alias("attempt"))
    return rows.join(first_attempt, "attempt").drop("batch", "attempt")
