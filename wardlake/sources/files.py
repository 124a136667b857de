"""Raw file readers: delimited text exports and column-name clean-up.

Production extracts arrive as header CSV (hospital, Medicare) or a
tab-separated text export (mortality). Schemas are declared, never inferred:
inference costs a full extra pass and strips leading zeros from codes.
Multi-line records make a CSV file unsplittable, so the readers take them only
with ``multi_line``; the folder loader sets it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlake.functions.dates import as_of_literal

# Date-time shapes accepted in raw text, tried in order.
DATE_FORMATS = [
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
]


def normalize_name(name: str, style: str = "hospital") -> str:
    """Trimmed, lower-cased column name.

    Hospital style turns space, '-' and '.' into '_'; mortality style turns
    spaces into '_' and drops parentheses.
    """
    out = name.strip().lower()
    if style == "mortality":
        return out.replace(" ", "_").replace("(", "").replace(")", "")
    return re.sub(r"[ .\-]", "_", out)


def normalize_columns(df: DataFrame, style: str = "hospital") -> DataFrame:
    """Rename every column with ``normalize_name``; two columns mapping to one name is an error."""
    names = [normalize_name(c, style) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def parse_timestamp(text: Column, formats=DATE_FORMATS) -> Column:
    """First format that parses the text; NULL when none does."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def parse_dates(df: DataFrame, columns, formats=DATE_FORMATS) -> DataFrame:
    """Parse the listed text columns that exist into timestamps."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(F.col(c).cast("string"), formats) for c in present})


def stamp_ingest(df: DataFrame, as_of) -> DataFrame:
    """Add ``_ingested_at`` (= ``as_of``) and ``_source_file`` (file base name)."""
    return df.withColumns({
        "_ingested_at": as_of_literal(as_of),
        "_source_file": F.col("_metadata.file_name"),
    })


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",",
             multi_line: bool = False, line_end: str | None = None) -> DataFrame:
    """Header CSV with '"' as escape, in PERMISSIVE mode; all text unless a schema is given.

    Without ``line_end`` any kind of line end is taken, and those within quoted text
    become line feeds. With it, quoted text stays as it is.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"') \
        .option("mode", "PERMISSIVE").option("multiLine", multi_line) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if line_end:
        reader = reader.option("lineSep", line_end)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def type_columns(df: DataFrame, schema: StructType, formats=DATE_FORMATS) -> DataFrame:
    """Cast text columns to the declared types; timestamps try each date format in turn."""
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.trim(F.col(field.name).cast("string"))
        kind = field.dataType.simpleString()
        if kind == "timestamp":
            cols.append(parse_timestamp(text, formats).alias(field.name))
        elif kind == "date":
            cols.append(parse_timestamp(text, formats).cast("date").alias(field.name))
        elif kind == "string":
            cols.append(F.col(field.name).alias(field.name))
        else:
            cols.append(text.try_cast(field.dataType).alias(field.name))
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def ingest_csv(spark: SparkSession, path: str, as_of, schema: StructType | None = None,
               multi_line: bool = False) -> DataFrame:
    """One header CSV (file or folder) as a stamped table.

    Names are normalised (trimmed, lower-case, space, '-' and '.' to '_'); with a
    declared ``schema`` every column is typed from text (dates by the first
    matching format, anything unparseable becomes NULL) and missing columns
    are NULL. Rows gain ``_ingested_at`` = ``as_of`` and ``_source_file``.
    """
    raw = normalize_columns(read_csv(spark, path, multi_line=multi_line))
    typed = type_columns(raw, schema) if schema is not None else raw
    return stamp_ingest(typed, as_of)


def ingest_mortality(spark: SparkSession, path: str, as_of) -> DataFrame:
    """The tab-separated mortality export as a stamped table with counts and rates typed."""
    from wardlake.operators.mortality import type_mortality

    raw = normalize_columns(read_csv(spark, path, sep="\t"), style="mortality")
    return stamp_ingest(type_mortality(raw), as_of)
