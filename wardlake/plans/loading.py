"""Loading raw tables into bronze tables, validating record ids, and the full rebuild.

Bronze tables, products and score rows are written as new snapshots and
recorded in the publish log (see ``wardlake.sources.lake``). A rebuild that
stops part-way is started again with the same ``as_of``: whatever the log
already holds for that ``as_of`` is reused instead of rebuilt, and the score
history gains a row only for products that do not have one yet.
"""

from __future__ import annotations

import logging
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wardlake.functions.dates import as_of_literal
from wardlake.operators.mortality import type_mortality
from wardlake.operators.quality import METRICS, run_checks, scorecard
from wardlake.plans import DEFAULT_AS_OF
from wardlake.schemas import HOSPITAL_TABLES
from wardlake.session import lake_root, literal_rows
from wardlake.sources.files import normalize_columns, stamp_ingest
from wardlake.sources.lake import (
    append_rows,
    published_snapshots,
    read_or_empty,
    record_publish,
    record_publishes,
    register_table,
    write_snapshot,
)
from wardlake.sources.tables import read_table

log = logging.getLogger(__name__)

BRONZE_PREFIX = "raw_"

LOAD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows_read", LongType()),
    StructField("rows_written", LongType()),
    StructField("column_count", IntegerType()),
])


def _read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            log.warning("raw table %s not found under %s; skipped", name, data_dir)
            return None
        raise


def load_table(spark: SparkSession, data_dir: str, name: str, as_of, root: str,
               style: str = "hospital", source: str | None = None,
               log: bool = True) -> tuple[str, int, int] | None:
    """Load one raw table into bronze table ``raw_<name>``; (path, rows, source columns) or None."""
    raw = _read_raw(spark, data_dir, name)
    if raw is None:
        return None
    if name == "mortality":
        raw = type_mortality(raw)
    columns = len(raw.columns)
    bronze = stamp_ingest(normalize_columns(raw, style), as_of)
    table = BRONZE_PREFIX + name
    path, rows = write_snapshot(bronze, table, as_of, root)
    register_table(spark, table, path, comment=f"Raw {name} as received", tags={"layer": "bronze"})
    if log:
        record_publish(spark, root, table, as_of, path, rows, source)
    return path, rows, columns


def load_tables(spark: SparkSession, data_dir: str, tables, as_of=DEFAULT_AS_OF,
                root: str | None = None, parallel_tables: int = 4) -> DataFrame:
    """Load each raw table and report rows read and written and source columns.

    Tables load as up to ``parallel_tables`` concurrent Spark jobs, each into its
    own new snapshot folder; their publish-log entries are appended afterwards
    in one write.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = root or lake_root(spark)

    def one(name):
        return name, load_table(spark, data_dir, name, as_of, root,
                                style="mortality" if name == "mortality" else "hospital", log=False)

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        results = [(n, r) for n, r in pool.map(one, tables) if r is not None]
    record_publishes(spark, root, [(BRONZE_PREFIX + n, as_of, r[0], r[1], None) for n, r in results])
    report = [(n, r[1], r[1], r[2]) for n, r in results]
    return literal_rows(spark, report, LOAD_REPORT_SCHEMA)


def load_csv_folder(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                    schemas=None, multi_line: bool = True) -> DataFrame:
    """Load every ``*.csv`` file in ``folder`` into bronze table ``raw_<lower-case stem>``.

    The files are listed with Spark's binary-file source (paths only, no
    contents read). Stems with a declared schema are typed by it; others stay
    text. An empty folder only warns. Reports rows and source columns per table.
    Quoted fields may hold line breaks, as clinical notes do; without any,
    ``multi_line=False`` lets Spark split large files.
    """
    import os

    from wardlake.schemas import HOSPITAL_SCHEMAS
    from wardlake.sources.files import ingest_csv

    schemas = HOSPITAL_SCHEMAS if schemas is None else schemas
    root = root or lake_root(spark)
    try:
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path")
        paths = sorted(r["path"] for r in listed.collect())
    except AnalysisException:
        paths = []
    if not paths:
        log.warning("no CSV files under %s", folder)
    report, entries = [], []
    for path in paths:
        stem = os.path.splitext(os.path.basename(path))[0].lower()
        df = ingest_csv(spark, path, as_of, schemas.get(stem), multi_line)
        columns = len(df.columns) - 2
        table = BRONZE_PREFIX + stem
        snap, rows = write_snapshot(df, table, as_of, root)
        register_table(spark, table, snap, comment=f"Raw {stem} as received", tags={"layer": "bronze"})
        entries.append((table, as_of, snap, rows, None))
        report.append((stem, rows, rows, columns))
    record_publishes(spark, root, entries)
    return literal_rows(spark, report, LOAD_REPORT_SCHEMA)


def load_claim_files(spark: SparkSession, paths: dict[str, str], as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Load Medicare claim files (kind to path) into typed bronze tables ``raw_cms_<kind>``.

    A missing file is skipped with a warning. Reports rows and columns per table.
    """
    from wardlake.operators.medicare import ingest_cms

    frames = {}
    for kind, source in paths.items():
        try:
            frames[kind] = ingest_cms(spark, source, kind, as_of)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no %s claims at %s; skipped", kind, source)
    return _load_claims(spark, frames, as_of, root, paths)


def load_claim_lines(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Load the table of mixed Medicare lines into the same bronze tables as ``load_claim_files``."""
    from wardlake.operators.medicare import LINE_COLUMNS, claims_from_lines

    lines = read_table(spark, data_dir, "cms_lines")
    frames = {kind: stamp_ingest(claims_from_lines(lines, kind), as_of) for kind in LINE_COLUMNS}
    return _load_claims(spark, frames, as_of, root, dict.fromkeys(frames, data_dir))


def _load_claims(spark: SparkSession, frames: dict[str, DataFrame], as_of, root: str | None, sources: dict[str, str]) -> DataFrame:
    root = root or lake_root(spark)
    report, entries = [], []
    for kind, df in frames.items():
        table = f"{BRONZE_PREFIX}cms_{kind}"
        snap, rows = write_snapshot(df, table, as_of, root)
        register_table(spark, table, snap, comment=f"Medicare {kind} file", tags={"layer": "bronze"})
        entries.append((table, as_of, snap, rows, sources[kind]))
        report.append((f"cms_{kind}", rows, rows, len(df.columns) - 2))
    record_publishes(spark, root, entries)
    return literal_rows(spark, report, LOAD_REPORT_SCHEMA)


def load_hospital_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the eleven raw hospital tables into stamped bronze tables."""
    return load_tables(spark, data_dir, HOSPITAL_TABLES, as_of)


def load_mortality_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the typed mortality export into its bronze table and return the written rows."""
    root = lake_root(spark)
    path, _, _ = load_table(spark, data_dir, "mortality", as_of, root, style="mortality")
    return spark.read.parquet(path)


# -- record-id validation -------------------------------------------------------------------------

QUARANTINE_REASONS = ["kept", "exact_repeat", "conflict", "null_id"]


def classify_records(df: DataFrame) -> DataFrame:
    """Every input row with ``_reason``: kept, exact_repeat, conflict or null_id.

    Rows are grouped by all columns (identical copies collapse with a count,
    partial aggregation on the map side), versions are counted per record id
    (the first column) over the collapsed rows, and each version is expanded
    back to its copies. A hot id with many identical copies therefore costs
    one row after the map side; only distinct versions of one id meet in one
    task.
    """
    from pyspark.sql import Window

    cols = df.columns
    key = cols[0]
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # Rows without an id need no comparison, and would all meet in one task.
    named = versions.filter(F.col(key).isNotNull())
    v = named.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key))).unionByName(
        versions.filter(F.col(key).isNull()).withColumn("_versions", F.lit(1).cast("long")))
    copies, n_versions = F.col("_copies"), F.col("_versions")
    kept = F.struct(F.lit("kept").alias("reason"), F.lit(1).alias("n"))
    repeat = F.struct(F.lit("exact_repeat").alias("reason"), (copies - 1).alias("n"))
    outcomes = (
        F.when(F.col(key).isNull(), F.array(F.struct(F.lit("null_id").alias("reason"), copies.alias("n"))))
        .when(n_versions > 1, F.array(F.struct(F.lit("conflict").alias("reason"), copies.alias("n"))))
        .otherwise(F.array(kept, repeat))
    )
    expanded = v.select(*cols, F.explode(outcomes).alias("_o")).filter(F.col("_o.n") > 0)
    return expanded.select(
        *cols, F.col("_o.reason").alias("_reason"),
        F.explode(F.array_repeat(F.lit(0), F.col("_o.n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def quarantine_table(df: DataFrame, name: str, as_of, root: str) -> tuple[str, dict]:
    """Write the validated rows of one table partitioned by clean/quarantine; register the
    parts as ``clean_<name>`` and ``quarantine_<name>``; return the folder and the rows per
    reason, counted while writing."""
    spark = df.sparkSession
    classified = classify_records(df).withColumn(
        "_part", F.when(F.col("_reason") == "kept", "clean").otherwise("quarantine")
    ).withColumn("table_name", F.lit(name))
    metrics = {r: F.count_if(F.col("_reason") == r) for r in QUARANTINE_REASONS}
    path, _, counts = write_snapshot(classified, f"validated_{name}", as_of, root,
                                     partition_by=["_part"], metrics=metrics)
    clean_schema = df.schema
    quarantine_schema = classified.drop("_part").schema
    register_table(spark, f"clean_{name}", f"{path}/_part=clean", schema=clean_schema,
                   comment=f"{name} with one row per record id", tags={"layer": "silver"})
    register_table(spark, f"quarantine_{name}", f"{path}/_part=quarantine", schema=quarantine_schema,
                   comment=f"Quarantined {name} rows with their reason", tags={"layer": "quarantine"})
    return path, counts


QUARANTINE_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("reason", StringType()),
    StructField("row_count", LongType()),
])


def duplicate_record_quarantine(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                tables=HOSPITAL_TABLES, parallel_tables: int = 4) -> DataFrame:
    """Validate each raw table by record id and report rows per table and reason.

    Tables are independent, so up to ``parallel_tables`` of them are submitted
    as concurrent Spark jobs; each writes its own new snapshot folder.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = lake_root(spark)

    def one(name):
        df = _read_raw(spark, data_dir, name)
        if df is None:
            return []
        _, counts = quarantine_table(df, name, as_of, root)
        return [(name, reason, int(n)) for reason, n in counts.items() if n]

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        results = list(pool.map(one, tables))
    rows = [r for part in results for r in part]
    return literal_rows(spark, rows, QUARANTINE_REPORT_SCHEMA)


# -- full rebuild ---------------------------------------------------------------------------------

SCORE_HISTORY = "quality_history"
SCORE_SCHEMA = StructType([
    StructField("product_name", StringType()),
    StructField("product_slug", StringType()),
    StructField("table_name", StringType()),
    *[StructField(m, DoubleType()) for m in METRICS],
    StructField("overall_score", DoubleType()),
    StructField("row_count", LongType()),
    StructField("sla_breach_count", IntegerType()),
    StructField("checked_at", TimestampType()),
    StructField("_written_at", TimestampType()),
    StructField("source", StringType()),
])

REBUILD_SCHEMA = StructType([
    StructField("product", StringType()),
    StructField("row_count", LongType()),
    StructField("overall_score", DoubleType()),
])


def _product_builders(spark, sources, as_of):
    from wardlake.plans import business as B
    from wardlake.plans import clinical as C
    from wardlake.plans import research as R

    return {
        "patient_visit_summary": lambda: C.patient_visit_summary(spark, sources, as_of, publish=False),
        "lab_analytics": lambda: C.lab_analytics(spark, sources, as_of, publish=False),
        "medication_summary": lambda: C.medication_summary(spark, sources, as_of, publish=False),
        "claims_analytics": lambda: B.claims_analytics(spark, sources, as_of, publish=False),
        "revenue_cycle": lambda: B.revenue_cycle(spark, sources, as_of, publish=False),
        "appointment_analytics": lambda: B.appointment_analytics(spark, sources, as_of, publish=False),
        "provider_directory": lambda: B.provider_directory(spark, sources, as_of, publish=False),
        "population_health": lambda: R.population_health(spark, sources, as_of, publish=False),
        "deidentified_cohorts": lambda: R.deidentified_cohorts(spark, sources, as_of, publish=False),
        "cdc_mortality_analysis": lambda: R.cdc_mortality_analysis(spark, sources, as_of, publish=False),
    }


def rebuild_all_products(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         root: str | None = None, products=None, parallel_products: int = 4) -> DataFrame:
    """Load raw tables, build, publish and score every curated product for ``as_of``.

    Safe to start again after a stop: bronze tables and products already in
    the publish log for ``as_of`` are re-registered, not rebuilt, and a score
    row is appended only for products without one for ``as_of``. Products are
    built as up to ``parallel_products`` concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    from wardlake.plans.publishing import PRODUCT_COMMENTS, PRODUCT_DOMAINS
    from wardlake.plans.quality import PRODUCT_CHECKS

    root = root or lake_root(spark)
    # Only snapshots this rebuild made from the same data folder count as done.
    source = f"rebuild:{data_dir}"
    done = {r["table_name"]: r["path"] for r in published_snapshots(spark, root, as_of, source).collect()}

    log_lock = threading.Lock()

    def bronze(name):
        table = BRONZE_PREFIX + name
        if table in done:
            register_table(spark, table, done[table], tags={"layer": "bronze"})
            return name, done[table]
        loaded = load_table(spark, data_dir, name, as_of, root,
                            style="mortality" if name == "mortality" else "hospital", log=False)
        if loaded is None:
            return name, None
        with log_lock:
            record_publish(spark, root, table, as_of, loaded[0], loaded[1], source)
        return name, loaded[0]

    with ThreadPoolExecutor(max_workers=max(1, parallel_products)) as pool:
        sources = {n: p for n, p in pool.map(bronze, HOSPITAL_TABLES + ["mortality"]) if p is not None}

    history_path = f"{root}/{SCORE_HISTORY}"
    scored = {
        r["product_name"]
        for r in read_or_empty(spark, history_path, SCORE_SCHEMA)
        .filter((F.col("checked_at") == as_of_literal(as_of)) & (F.col("source") == source))
        .select("product_name").distinct().collect()
    }
    refs = {"patients": spark.read.parquet(sources["patients"]),
            "doctors": spark.read.parquet(sources["doctors"])}
    builders = _product_builders(spark, sources, as_of)
    wanted = list(products or builders)

    def publish(name):
        if name in done:
            register_table(spark, name, done[name], comment=PRODUCT_COMMENTS.get(name))
            return name, done[name]
        df = builders[name]().withColumn("_processed_at", as_of_literal(as_of))
        path, rows = write_snapshot(df, name, as_of, root)
        register_table(spark, name, path, comment=PRODUCT_COMMENTS.get(name),
                       tags={"domain": PRODUCT_DOMAINS.get(name, "other"), "layer": "gold"})
        with log_lock:
            # Appends to the log folder are serialised; each finished product is
            # recorded at once, so a restart skips it.
            record_publish(spark, root, name, as_of, path, rows, source)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_products)) as pool:
        paths = dict(pool.map(publish, wanted))

    # All missing score rows are computed in one job and appended in one write.
    cards = []
    for name in wanted:
        if name in scored:
            continue
        checks = run_checks(spark.read.parquet(paths[name]), PRODUCT_CHECKS.get(name, []), refs, as_of)
        cards.append(checks.select(F.lit(name).alias("product"), "*"))
    if cards:
        all_checks = cards[0]
        for part in cards[1:]:
            all_checks = all_checks.unionByName(part)
        rows = scorecard(all_checks).select(
            F.col("product").alias("product_name"),
            F.regexp_replace(F.col("product"), "_", "-").alias("product_slug"),
            F.col("product").alias("table_name"),
            *METRICS, "overall_score", "row_count", "sla_breach_count",
            as_of_literal(as_of).alias("checked_at"),
            F.current_timestamp().alias("_written_at"),
            F.lit(source).alias("source"),
        )
        append_rows(rows, history_path, SCORE_SCHEMA)

    history = read_or_empty(spark, history_path, SCORE_SCHEMA).filter(
        (F.col("checked_at") == as_of_literal(as_of)) & (F.col("source") == source)
    )
    latest = history.groupBy("product_name").agg(
        F.max_by(F.struct("row_count", "overall_score"), "_written_at").alias("s")
    )
    return latest.select(
        F.col("product_name").alias("product"),
        F.col("s.row_count").alias("row_count"),
        F.col("s.overall_score").alias("overall_score"),
    )
