"""Loading, record-id quarantine, the resumable rebuild and the streaming jobs on real files."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from wardlake.plans import loading, streams
from wardlake.schemas import HOSPITAL_TABLES
from wardlake.sources.files import ingest_csv
from wardlake.sources.tables import read_table
from wardlake.streaming import jobs as J


def _fresh(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def test_load_hospital_tables_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    report = {r.table_name: r for r in loading.load_hospital_tables(spark, data_dir).collect()}
    assert set(report) == set(HOSPITAL_TABLES)
    for name, row in report.items():
        assert row.rows_read == row.rows_written == read_table(spark, data_dir, name).count()
    bronze = spark.table("raw_encounters")
    assert {"_ingested_at", "_source_file"} <= set(bronze.columns)
    assert bronze.select("_source_file").distinct().first()[0] == "encounters.parquet"


def test_missing_table_is_skipped(spark, data_root, scratch):
    folder = _fresh(scratch)
    shutil.copy(os.path.join(data_root, "sf0.001", "doctors.parquet"), folder)
    report = loading.load_tables(spark, folder, ["doctors", "patients"], root=f"{folder}/lake").collect()
    assert [r.table_name for r in report] == ["doctors"]


def test_quarantine_reasons_add_up(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = loading.duplicate_record_quarantine(spark, data_dir).collect()
    per_table = {}
    for r in out:
        per_table.setdefault(r.table_name, {})[r.reason] = r.row_count
    for name, reasons in per_table.items():
        assert sum(reasons.values()) == read_table(spark, data_dir, name).count()
        assert set(reasons) <= {"kept", "exact_repeat", "conflict", "null_id"}
    clean = spark.table("clean_encounters")
    assert clean.count() == clean.select("encounter_id").distinct().count() == per_table["encounters"]["kept"]


def test_classify_small_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "x"), (None, "x"), (3, None), (3, None)],
        "id int, v string")
    got = {r["_reason"]: r["count"] for r in loading.classify_records(df).groupBy("_reason").count().collect()}
    assert got == {"kept": 2, "exact_repeat": 3, "conflict": 2, "null_id": 2}


def test_rebuild_resumes_without_duplicates(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    root = _fresh(scratch)
    first = loading.rebuild_all_products(spark, data_dir, root=root, products=["population_health", "lab_analytics"])
    assert first.count() == 2
    again = loading.rebuild_all_products(spark, data_dir, root=root)
    rows = {r.product: r for r in again.collect()}
    assert len(rows) == 10
    history = spark.read.parquet(f"{root}/quality_history")
    assert history.count() == 10
    assert history.groupBy("product_name").count().filter("count > 1").count() == 0
    log = spark.read.parquet(f"{root}/_publish_log")
    assert log.filter(F.col("table_name") == "lab_analytics").count() == 1
    assert rows["lab_analytics"].row_count == spark.table("lab_analytics").count()


def test_stream_ingest_restart_is_exactly_once(spark, data_root, scratch):
    src = _fresh(scratch)
    landing = os.path.join(src, "payments")
    os.makedirs(landing)
    full = read_table(spark, os.path.join(data_root, "sf0.01"), "payments")
    parts = full.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(os.path.join(landing, "batch1"))
    run = _fresh(scratch)
    J.ingest_files(spark, f"{landing}/*", "payments", f"{run}/sink", f"{run}/ckpt")
    parts[1].write.parquet(os.path.join(landing, "batch2"))
    J.ingest_files(spark, f"{landing}/*", "payments", f"{run}/sink", f"{run}/ckpt")
    J.ingest_files(spark, f"{landing}/*", "payments", f"{run}/sink", f"{run}/ckpt")
    sink = spark.read.parquet(f"{run}/sink")
    assert sink.count() == full.count()
    assert sink.drop("_ingested_at", "_source_file").exceptAll(full).count() == 0


def test_streams_match_batch_results(spark, data_root):
    from wardlake.functions.dates import utc_date
    from wardlake.operators.labs import with_lab_flags

    data_dir = os.path.join(data_root, "odd")
    alerts = streams.stream_critical_lab_alerts(spark, data_dir)
    labs = read_table(spark, data_dir, "lab_results")
    expected = with_lab_flags(labs).filter("is_critical AND lab_result_id IS NOT NULL") \
        .select("lab_result_id").distinct()
    assert alerts.count() == expected.count()
    assert alerts.select("lab_result_id").distinct().count() == alerts.count()

    counts = streams.stream_daily_encounter_counts(spark, data_dir)
    enc = read_table(spark, data_dir, "encounters").filter("encounter_date IS NOT NULL")
    batch = enc.groupBy(utc_date(F.col("encounter_date")).alias("encounter_day"), "encounter_type").agg(
        F.count_distinct("encounter_id").alias("encounters"), F.count_distinct("patient_id").alias("patients"))
    assert counts.exceptAll(batch.select(counts.columns)).count() == 0
    assert batch.select(counts.columns).exceptAll(counts).count() == 0


def test_csv_ingest_round_trip(spark, data_root, scratch):
    """Header CSV with dates as text and mixed-case headers loads back to the same typed rows."""
    from wardlake.schemas import HOSPITAL_SCHEMAS

    original = read_table(spark, os.path.join(data_root, "sf0.001"), "encounters")
    folder = _fresh(scratch)
    text = original.select([
        F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c.replace("_", " ").title())
        if original.schema[c].dataType.simpleString() == "timestamp" else F.col(c).alias(c.replace("_", " ").title())
        for c in original.columns
    ])
    text.write.option("header", True).csv(f"{folder}/encounters")
    loaded = ingest_csv(spark, f"{folder}/encounters", "2025-01-15", HOSPITAL_SCHEMAS["encounters"])
    assert loaded.select("_source_file").first()[0].endswith(".csv")
    back = loaded.drop("_ingested_at", "_source_file")
    assert back.columns == original.columns
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_mortality_export_round_trip(spark, data_root, scratch):
    """A tab-separated export with spaced, mixed-case headers loads with typed counts and rates."""
    from wardlake.operators.mortality import type_mortality
    from wardlake.sources.files import ingest_mortality

    raw = read_table(spark, os.path.join(data_root, "odd"), "mortality")
    folder = _fresh(scratch)
    raw.select([F.col(c).alias(c.replace("_", " ").title()) for c in raw.columns]) \
        .write.option("header", True).option("sep", "\t").option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(f"{folder}/mortality")
    loaded = ingest_mortality(spark, f"{folder}/mortality", "2025-01-15").drop("_ingested_at", "_source_file")
    # An empty text field and a missing one look the same in CSV; both read back as NULL.
    expected = type_mortality(raw.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns]))
    assert loaded.columns == expected.columns
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_alert_stream_restart_never_repeats(spark, data_root, scratch):
    """Repeats of an alerted result arriving in a later file, after a restart, raise nothing new."""
    from wardlake.operators.labs import with_lab_flags

    labs = read_table(spark, os.path.join(data_root, "sf0.01"), "lab_results")
    critical = with_lab_flags(labs).filter("is_critical").select(labs.columns)
    first, second = critical.randomSplit([0.5, 0.5], seed=3)
    landing = os.path.join(_fresh(scratch), "labs")
    first.write.parquet(os.path.join(landing, "f1"))
    run = _fresh(scratch)
    J.critical_lab_alerts(spark, f"{landing}/*", f"{run}/sink", f"{run}/ckpt")
    first.unionByName(second).write.parquet(os.path.join(landing, "f2"))
    J.critical_lab_alerts(spark, f"{landing}/*", f"{run}/sink", f"{run}/ckpt")
    alerts = spark.read.parquet(f"{run}/sink")
    ids = critical.select("lab_result_id").distinct().count()
    assert alerts.count() == ids == alerts.select("lab_result_id").distinct().count()


def test_csv_folder_becomes_bronze_tables(spark, data_root, scratch):
    """Each CSV file of a folder becomes raw_<stem>, typed by its declared schema."""
    folder = _fresh(scratch)
    for name in ("doctors", "payments"):
        df = read_table(spark, os.path.join(data_root, "sf0.001"), name)
        text = df.select([F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c)
                          if df.schema[c].dataType.simpleString() == "timestamp" else F.col(c) for c in df.columns])
        pdf = text.toPandas()
        pdf.to_csv(os.path.join(folder, f"{name.title()}.csv"), index=False)
    report = {r.table_name: r for r in loading.load_csv_folder(spark, folder, root=f"{folder}/lake").collect()}
    assert set(report) == {"doctors", "payments"}
    for name in report:
        original = read_table(spark, os.path.join(data_root, "sf0.001"), name)
        assert report[name].rows_written == original.count()
        loaded = spark.table(f"raw_{name}").drop("_ingested_at", "_source_file")
        assert loaded.schema.simpleString() == original.schema.simpleString()
    assert loading.load_csv_folder(spark, _fresh(scratch), root=f"{folder}/lake2").count() == 0


def test_claim_files_load_by_column_name_and_missing_files_are_skipped(spark, scratch):
    """Made-up drug events with one more column than declared, in another order."""
    folder = _fresh(scratch)
    rows = spark.createDataFrame([("50.00", "x", "Aspirin", "20080105", "B1")], "TOT_RX_CST_AMT string, NEW_COLUMN string, DRUG_NAME string, SRVC_DT string, DESYNPUF_ID string")
    rows.write.option("header", True).csv(f"{folder}/events")
    report = loading.load_claim_files(
        spark, {"prescription": f"{folder}/events", "inpatient": f"{folder}/none"}, root=f"{folder}/lake").collect()
    assert [(r.table_name, r.rows_written) for r in report] == [("cms_prescription", 1)]
    row = spark.table("raw_cms_prescription").first()
    assert (row.DESYNPUF_ID, row.DRUG_NAME, float(row.TOT_RX_CST_AMT), str(row.SRVC_DT)) == ("B1", "Aspirin", 50.0, "2008-01-05")


def test_line_breaks_in_quoted_fields_do_not_tear_rows(spark, scratch):
    """Made-up notes, one over two lines."""
    folder = _fresh(scratch)
    spark.createDataFrame([("id,note\n1,\"first line\nsecond line\"\n2,short",)], "value string").coalesce(1).write.text(f"{folder}/notes.csv")
    loaded = ingest_csv(spark, f"{folder}/notes.csv", "2025-01-15", multi_line=True)
    assert sorted((r.id, r.note) for r in loaded.collect()) == [("1", "first line\nsecond line"), ("2", "short")]


def test_a_registered_stream_goes_on_where_it_stopped(spark, data_root, scratch):
    folder = f"{scratch}/arrivals"
    labs = spark.read.parquet(f"{data_root}/sf0.001/lab_results.parquet")
    first, second = labs.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(f"{folder}/lab_results.parquet")
    before = {r.lab_result_id for r in streams.stream_critical_lab_alerts(spark, folder).collect()}
    first.unionByName(second).write.mode("append").parquet(f"{folder}/lab_results.parquet")
    after = [r.lab_result_id for r in streams.stream_critical_lab_alerts(spark, folder).collect()]
    assert len(after) == len(set(after)) and before < set(after)
    batch = streams.stream_critical_lab_alerts(spark, f"{data_root}/sf0.001")
    assert set(after) == {r.lab_result_id for r in batch.collect()}


def test_daily_counts_are_aggregated_side_by_side(spark, scratch):
    """No step of the count stream, writing its table included, runs as one task."""
    visits = spark.range(50).selectExpr("id AS encounter_id", "id % 7 AS patient_id", "'Emergency' AS encounter_type",
                                        "timestamp_seconds(id * 40000) AS encounter_date")
    landing, run = os.path.join(_fresh(scratch), "visits"), _fresh(scratch)
    for name in ("f1", "f2"):
        visits.write.parquet(os.path.join(landing, name))
    query = J.daily_encounter_counts(spark, f"{landing}/*", f"{run}/sink", f"{run}/ckpt")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and min(tasks) > 1
