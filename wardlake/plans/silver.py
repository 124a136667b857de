"""Clean tables from hospital exports that use the source system's column names."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from wardlake.operators.conform import canonical_names, conform
from wardlake.plans import DEFAULT_AS_OF
from wardlake.schemas import HOSPITAL_SCHEMAS
from wardlake.session import lake_root
from wardlake.sources.files import DATE_FORMATS, normalize_columns, read_csv, type_columns
from wardlake.sources.lake import register_table, write_snapshot

SILVER_PREFIX = "silver_"
#: Exports may state fractions of a second and the offset from UTC.
EXPORT_DATE_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]", "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]", *DATE_FORMATS]


def clean_export(raw: DataFrame, table: str) -> DataFrame:
    """Text columns of one export under the names and types that the curation jobs read.

    Every row stays. Text keeps its blanks, quotes and line breaks; only empty text becomes
    NULL. Columns that the export lacks are derived or NULL (see ``conform``).
    """
    named = canonical_names(normalize_columns(raw), table)
    schema = HOSPITAL_SCHEMAS[table]
    typed = type_columns(named, StructType([f for f in schema.fields if f.name in named.columns]), EXPORT_DATE_FORMATS)
    out = conform(typed, table)
    return out.select(*[
        (F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, StringType) else F.col(f.name)).alias(f.name)
        if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def value_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and distinct values of each column, from one pass over the table.

    Values are counted by column and value before they are shuffled. Long texts travel as
    their SHA-256.
    """
    def key(field):
        value = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            return F.unix_micros(value).cast("string")
        text = value.cast("string")
        return F.when(F.length(text) >= 64, F.sha2(text, 256)).otherwise(text)

    # The marker keeps a row for each column of an empty table.
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), key(f).alias("value")) for f in df.schema.fields])).alias("cell"))
    counts = cells.select("cell.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    marker = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    return counts.unionByName(marker).groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count")).select(F.lit(table).alias("table_name"), "*")


def load_exports(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None, parallel_tables: int = 4) -> DataFrame:
    """Load ``<folder>/<table>.csv`` of every hospital table into ``silver_<table>``, replacing data and schema.

    Files have a header and lines that end in a line feed; quotes within quoted text are
    doubled. Returns rows, NULLs and distinct values per table and column.
    """
    root = root or lake_root(spark)

    def load(table: str) -> DataFrame:
        raw = read_csv(spark, f"{folder}/{table}.csv", multi_line=True, line_end="\n")
        path, _ = write_snapshot(clean_export(raw, table), SILVER_PREFIX + table, as_of, root)
        register_table(spark, SILVER_PREFIX + table, path, comment=f"Clean {table}", tags={"layer": "silver"})
        return value_counts(spark.read.parquet(path), table)

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        reports = list(pool.map(load, HOSPITAL_SCHEMAS))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
