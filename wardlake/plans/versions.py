"""Refreshing the curated products run after run, with a version and a score for each run."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from wardlake.functions.dates import as_of_literal
from wardlake.operators.quality import METRICS
from wardlake.plans.publishing import PRODUCT_COMMENTS
from wardlake.plans.quality import build_products, product_checks, scorecard_rows
from wardlake.session import lake_root, literal_rows
from wardlake.sources.lake import (
    append_rows, published_snapshots, read_or_empty, record_publish, register_table, table_location, write_snapshot)
from wardlake.sources.tables import read_tables

RUNS = "_product_runs"
RUN_SCHEMA = StructType([
    StructField("run_number", IntegerType()), StructField("run_id", StringType()), StructField("product", StringType()),
    StructField("as_of", TimestampType()), StructField("path", StringType()), StructField("row_count", LongType()),
    *[StructField(metric, DoubleType()) for metric in METRICS],
    StructField("overall_score", DoubleType()), StructField("sla_breach_count", IntegerType())])


def refresh_products(spark: SparkSession, data_dir: str, run_id: str, as_of, root: str | None = None, parallel_products: int = 4) -> None:
    """Build, score and publish all curated products as run ``run_id``.

    Versions are written first and recorded one by one, so a stopped run that is started
    again builds only what is missing. All scores of the run are then appended as one file,
    which either exists or doesn't. Last, each product's name is switched to its version
    of the newest run, in one step. Repeating a finished run builds and adds nothing.
    Runs of one ``root`` must follow each other, not overlap.
    """
    root = root or lake_root(spark)
    runs = read_or_empty(spark, f"{root}/{RUNS}", RUN_SCHEMA)
    finished = {r.run_id: r.run_number for r in runs.select("run_id", "run_number").distinct().collect()}
    if run_id not in finished:
        versions = _write_versions(spark, data_dir, run_id, as_of, root, parallel_products)
        frames = {name: spark.read.parquet(path) for name, path in versions.items()}
        scores = scorecard_rows(product_checks(frames, read_tables(spark, data_dir, ["patients", "doctors"]), as_of), as_of)
        path = F.create_map(*[F.lit(x) for item in versions.items() for x in item])[F.col("product_name")]
        append_rows(scores.withColumns({
            "run_number": F.lit(max(finished.values(), default=0) + 1), "run_id": F.lit(run_id), "product": F.col("product_name"),
            "as_of": as_of_literal(as_of), "path": path}), f"{root}/{RUNS}", RUN_SCHEMA)
    _switch_to_newest(spark, root)


def _write_versions(spark, data_dir, run_id, as_of, root, parallel_products) -> dict[str, str]:
    source = f"run:{run_id}"
    done = {r.table_name: r.path for r in published_snapshots(spark, root, as_of, source).collect()}
    lock = threading.Lock()

    def write(item):
        name, df = item
        path, rows = write_snapshot(df, name, as_of, root)
        with lock:
            record_publish(spark, root, name, as_of, path, rows, source)
        return name, path

    missing = [(name, df) for name, df in build_products(spark, data_dir, as_of).items() if name not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallel_products)) as pool:
        return done | dict(pool.map(write, missing))


def _version(path: str | None) -> str | None:
    """The last part of a snapshot's folder, which no other snapshot has; the catalog may state the rest in another form."""
    return path and path.rstrip("/").rsplit("/", 1)[-1]


def _switch_to_newest(spark, root) -> None:
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{root}/{RUNS}")
    for row in runs.groupBy("product").agg(F.max_by("path", "run_number").alias("path")).collect():
        if _version(table_location(spark, row.product)) != _version(row.path):
            register_table(spark, row.product, row.path, comment=PRODUCT_COMMENTS.get(row.product), tags={"layer": "gold"})


def run_history(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Every product of every run: its rows and score, and whether readers of the product's name get that version."""
    root = root or lake_root(spark)
    runs = read_or_empty(spark, f"{root}/{RUNS}", RUN_SCHEMA)
    names = [r.product for r in runs.select("product").distinct().collect()]
    current = literal_rows(spark, [(_version(table_location(spark, name)),) for name in names], StructType([StructField("version", StringType())]))
    read = current.withColumn("is_current", F.lit(True))
    return runs.withColumn("version", F.substring_index("path", "/", -1)).join(read, "version", "left").select(
        "product", "run_id", "as_of", "row_count", "overall_score", F.coalesce("is_current", F.lit(False)).alias("is_current"))
