"""Table sinks: published snapshots and append-only histories.

A snapshot is written to a new folder ``<root>/<name>/as_of=<tag>/run=<id>``
and the catalog table ``name`` is pointed at it, so readers of the previous
snapshot are never disturbed and nothing is deleted. A small append-only
publish log records every finished snapshot; jobs that resume after a stop
read it to skip products already published for the same ``as_of``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from pyspark.errors import AnalysisException

from wardlake.functions.dates import as_of_literal, as_of_tag, to_utc_datetime
from wardlake.session import literal_rows

PUBLISH_LOG = "_publish_log"
PUBLISH_LOG_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("as_of", TimestampType()),
    StructField("path", StringType()),
    StructField("row_count", LongType()),
    StructField("published_at", TimestampType()),
    StructField("source", StringType()),
])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def snapshot_path(root: str, name: str, as_of) -> str:
    """A new, unused folder for one snapshot of table ``name``."""
    return f"{root}/{name}/as_of={as_of_tag(as_of)}/run={uuid.uuid4().hex}"


def register_table(spark: SparkSession, name: str, path: str, comment: str | None = None,
                   tags: dict | None = None, schema: StructType | None = None) -> None:
    """Point catalog table ``name`` at the Parquet folder ``path`` (data and schema replaced).

    An existing table with the same columns is switched to the folder in one step, so
    readers always find a complete version. If the columns differ, the table is dropped
    from the catalog and created again. Only external tables are replaced, so no data
    files are removed; a managed table is refused. With ``schema`` the folder may still
    be empty.
    """
    switched = False
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").filter(F.col("col_name") == "Type")
        types = [r["data_type"] for r in kind.collect()]
        if types and types[0].upper() != "EXTERNAL":
            raise RuntimeError(f"table {name} is managed; refusing to replace it")
        wanted = schema or spark.read.parquet(path).schema
        switched = spark.table(name).schema.simpleString() == wanted.simpleString()
        if switched:
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_sql_text(path)}")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"DROP TABLE {_quote(name)}")
    columns = ""
    if schema is not None:
        columns = "(" + ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ") "
    if not switched:
        spark.sql(f"CREATE TABLE {_quote(name)} {columns}USING parquet LOCATION {_sql_text(path)}")
    props = {}
    if comment:
        props["comment"] = comment
    for key, value in (tags or {}).items():
        props[f"tag.{key}"] = value
    if props:
        body = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({body})")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder that readers of table ``name`` get; None without such a table."""
    if not spark.catalog.tableExists(name):
        return None
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").first()
    return row and row.data_type


def publish_table(df: DataFrame, name: str, as_of, root: str, comment: str | None = None,
                  tags: dict | None = None, stamp_column: str | None = "_processed_at",
                  log: bool = True, source: str | None = None) -> DataFrame:
    """Write ``df`` as the next snapshot of table ``name`` and return the published rows.

    ``stamp_column`` (``_processed_at`` by default) is set to ``as_of``. The row
    count is observed during the write, so no second pass runs. The returned
    DataFrame reads the published snapshot.
    """
    spark = df.sparkSession
    out = df.withColumn(stamp_column, as_of_literal(as_of)) if stamp_column else df
    path, rows = write_snapshot(out, name, as_of, root)
    register_table(spark, name, path, comment=comment, tags=tags)
    if log:
        record_publish(spark, root, name, as_of, path, rows, source)
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, name: str, as_of, root: str, partition_by=None,
                   metrics: dict | None = None) -> tuple[str, int] | tuple[str, int, dict]:
    """Write ``df`` to a new snapshot folder; return the folder and the rows written.

    ``metrics`` (name -> aggregate Column) are observed during the same write
    and returned as a third element.
    """
    from pyspark.sql import Observation

    path = snapshot_path(root, name, as_of)
    observed = Observation(f"write_{name}_{uuid.uuid4().hex[:8]}")
    extra = [c.alias(k) for k, c in (metrics or {}).items()]
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows"), *extra).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    values = observed.get
    if metrics:
        return path, int(values["rows"]), {k: values[k] for k in metrics}
    return path, int(values["rows"])


def append_rows(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path`` (one small file per call)."""
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df.coalesce(1).write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path``; an empty frame of ``schema`` if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_rows(spark, [], schema)


def record_publish(spark: SparkSession, root: str, name: str, as_of, path: str, rows: int,
                   source: str | None = None) -> None:
    """Append one finished snapshot to the publish log, with the input it was built from."""
    record_publishes(spark, root, [(name, as_of, path, rows, source)])


def record_publishes(spark: SparkSession, root: str, entries) -> None:
    """Append finished snapshots (name, as_of, path, rows, source) to the publish log in one write."""
    if not entries:
        return
    rows = [(n, to_utc_datetime(a), p, r, None, s) for n, a, p, r, s in entries]
    log = literal_rows(spark, rows, PUBLISH_LOG_SCHEMA).withColumn("published_at", F.current_timestamp())
    append_rows(log, f"{root}/{PUBLISH_LOG}", PUBLISH_LOG_SCHEMA)


def published_snapshots(spark: SparkSession, root: str, as_of, source: str | None = None) -> DataFrame:
    """Snapshots already published for ``as_of`` from ``source``: the latest one per table."""
    log = read_or_empty(spark, f"{root}/{PUBLISH_LOG}", PUBLISH_LOG_SCHEMA)
    return (
        log.filter((F.col("as_of") == as_of_literal(as_of)) & F.col("source").eqNullSafe(F.lit(source)))
        .groupBy("table_name")
        .agg(F.max_by(F.struct("path", "row_count"), "published_at").alias("last"))
        .select("table_name", "last.path", "last.row_count")
    )
