"""Data-quality scores and column profiles.

Scores run from 0 to 1 and are rounded half-up to 6 places. All checks of
one table are fused into a single aggregation (plus one join of the
aggregated foreign keys for each integrity check), so a table is scanned
once however many checks it carries, and only one row per table leaves the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    ByteType,
    BooleanType,
)

from wardlake.functions.dates import as_of_literal

METRICS = ["completeness", "uniqueness", "freshness", "referential_integrity", "value_range"]


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _present(df: DataFrame, column: str) -> str:
    """SQL condition: value is not NULL and, for text, not exactly ''."""
    c = _ident(column)
    if isinstance(df.schema[column].dataType, StringType):
        return f"({c} IS NOT NULL AND {c} != '')"
    return f"({c} IS NOT NULL)"


@dataclass
class Check:
    """One declared quality check of a table.

    ``metric`` is one of ``METRICS``. Completeness and uniqueness use
    ``columns``; freshness and value range use ``column`` (``lo``/``hi`` are
    the inclusive range, ``max_age_hours`` the freshness limit); integrity
    uses ``column`` and ``ref`` = (reference table name, reference column).
    """

    metric: str
    columns: list = field(default_factory=list)
    column: str | None = None
    threshold: float | None = None
    lo: float | None = None
    hi: float | None = None
    max_age_hours: float = 24.0
    ref: tuple | None = None


# -- single-metric scores as fused SQL expressions -------------------------------------------------

def completeness_expr(df: DataFrame, columns) -> str:
    """Mean share of present values over ``columns`` that exist; 1.0 for no rows or columns."""
    usable = [c for c in columns if c in df.columns]
    if not usable:
        return "CAST(1.0 AS DOUBLE)"
    shares = " + ".join(f"count_if({_present(df, c)})" for c in usable)
    return (
        f"CASE WHEN count(1) = 0 THEN CAST(1.0 AS DOUBLE) ELSE "
        f"round(({shares}) / (count(1) * {len(usable)}.0), 6) END"
    )


def uniqueness_expr(df: DataFrame, columns) -> str:
    """Distinct key tuples (NULL as a value) over rows; 1.0 for no rows or columns."""
    usable = [c for c in columns if c in df.columns]
    if not usable:
        return "CAST(1.0 AS DOUBLE)"
    key = ", ".join(_ident(c) for c in usable)
    return (
        f"CASE WHEN count(1) = 0 THEN CAST(1.0 AS DOUBLE) ELSE "
        f"round(count(DISTINCT struct({key})) / count(1), 6) END"
    )


def value_range_expr(df: DataFrame, column: str, lo=None, hi=None) -> str:
    """Share of non-null values whose double reading lies in [lo, hi]; unknown column 0."""
    if column not in df.columns:
        return "CAST(0.0 AS DOUBLE)"
    if lo is None and hi is None:
        return "CAST(1.0 AS DOUBLE)"
    c = _ident(column)
    v = f"try_cast({c} AS DOUBLE)"
    if isinstance(df.schema[column].dataType, (TimestampType, TimestampNTZType, DateType)):
        v = f"CAST(NULL AS DOUBLE)"
    conds = [f"{v} IS NOT NULL"]
    if lo is not None:
        conds.append(f"{v} >= {float(lo)!r}")
    if hi is not None:
        conds.append(f"{v} <= {float(hi)!r}")
    within = " AND ".join(conds)
    return (
        f"CASE WHEN count({c}) = 0 THEN CAST(1.0 AS DOUBLE) ELSE "
        f"round(count_if({c} IS NOT NULL AND {within}) / count({c}), 6) END"
    )


def freshness_score(latest: F.Column, as_of, max_age_hours: float) -> F.Column:
    """1 within the limit, 0 at three times the limit, linear between; 0 without a value."""
    m = float(max_age_hours)
    if m <= 0:
        return F.lit(0.0)
    age = (F.unix_micros(as_of_literal(as_of)) - F.unix_micros(latest)) / F.lit(3_600_000_000.0)
    score = (
        F.when(age <= m, F.lit(1.0))
        .when(age >= 3 * m, F.lit(0.0))
        .otherwise(F.round(F.lit(1.0) - (age - F.lit(m)) / F.lit(2 * m), 6))
    )
    return F.when(latest.isNull(), F.lit(0.0)).otherwise(score)


def _as_timestamp(df: DataFrame, column: str) -> F.Column:
    c = F.col(column)
    kind = df.schema[column].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType, DateType)):
        return c.cast("timestamp")
    return F.coalesce(F.try_to_timestamp(c.cast("string")), F.to_date(c.cast("string"), "yyyy-MM-dd").cast("timestamp"))


# -- whole-table checks ----------------------------------------------------------------------------

def referential_integrity(df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> DataFrame:
    """One row: share of rows with a non-null key that find it in ``ref``, and the orphan keys.

    Rows with a NULL key are left out of the share; with no non-null key the
    score is 1. Child keys are counted per key first (partial aggregation),
    then joined to the distinct reference keys, so a hot key costs one row in
    the join.
    """
    keys = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    refs = ref.select(F.col(ref_column).alias("_k")).filter(F.col("_k").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    joined = keys.join(refs, "_k", "left")
    found = F.col("_found").isNotNull()
    agg = joined.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(found, F.col("_n")).otherwise(0)).alias("ok"),
        F.count_if(F.col("_k").isNotNull() & F.col("_found").isNull()).alias("orphan_keys"),
    )
    score = F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit(1.0)).otherwise(
        F.round(F.col("ok") / F.col("rows"), 6)
    )
    return agg.select(score.alias("score"), F.col("orphan_keys").cast("long").alias("orphan_keys"))


def run_checks(df: DataFrame, checks: list[Check], refs: dict[str, DataFrame], as_of,
               default_freshness_column: str = "_processed_at") -> DataFrame:
    """One row per check: row_count, check_index (from 1), metric, score, threshold, passed.

    Checks of unknown metrics are skipped. An integrity check whose reference
    table is missing scores 0.
    """
    base = df
    exprs: list[str] = ["count(1) AS _rows"]
    finals: list[tuple[int, str, F.Column, float | None]] = []
    for index, check in enumerate(checks, start=1):
        if check.metric not in METRICS:
            continue
        slot = f"_s{index}"
        if check.metric == "completeness":
            exprs.append(f"{completeness_expr(df, check.columns)} AS {slot}")
            finals.append((index, check.metric, F.col(slot), check.threshold))
        elif check.metric == "uniqueness":
            exprs.append(f"{uniqueness_expr(df, check.columns)} AS {slot}")
            finals.append((index, check.metric, F.col(slot), check.threshold))
        elif check.metric == "value_range":
            exprs.append(f"{value_range_expr(df, check.column, check.lo, check.hi)} AS {slot}")
            finals.append((index, check.metric, F.col(slot), check.threshold))
        elif check.metric == "freshness":
            column = check.column or default_freshness_column
            if column in df.columns:
                base = base.withColumn(f"_t{index}", _as_timestamp(df, column))
                exprs.append(f"max(_t{index}) AS {slot}")
                finals.append((index, check.metric, freshness_score(F.col(slot), as_of, check.max_age_hours),
                               check.threshold))
            else:
                finals.append((index, check.metric, F.lit(0.0), check.threshold))
        elif check.metric == "referential_integrity":
            ref_name, ref_col = check.ref
            ref = refs.get(ref_name)
            if ref is None or check.column not in df.columns or ref_col not in ref.columns:
                finals.append((index, check.metric, F.lit(0.0), check.threshold))
                continue
            ref_keys = ref.select(F.col(ref_col).alias(f"_rk{index}")).filter(
                F.col(f"_rk{index}").isNotNull()).distinct().withColumn(f"_f{index}", F.lit(True))
            base = base.join(ref_keys, base[check.column] == ref_keys[f"_rk{index}"], "left")
            key = _ident(check.column)
            exprs.append(
                f"CASE WHEN count({key}) = 0 THEN CAST(1.0 AS DOUBLE) ELSE "
                f"round(count_if(_f{index} IS NOT NULL) / count({key}), 6) END AS {slot}"
            )
            finals.append((index, check.metric, F.col(slot), check.threshold))
    row = base.selectExpr(*exprs)
    entries = [
        F.struct(
            F.lit(index).cast("int").alias("check_index"),
            F.lit(metric).alias("metric"),
            score.cast("double").alias("score"),
            F.lit(threshold).cast("double").alias("threshold"),
        )
        for index, metric, score, threshold in finals
    ]
    out = row.select(F.col("_rows").cast("long").alias("row_count"), F.inline(F.array(*entries)))
    return out.withColumn(
        "passed", F.col("threshold").isNull() | (F.col("score") >= F.col("threshold"))
    )


def scorecard(checks: DataFrame) -> DataFrame:
    """Per product: score of the last check of each kind, overall mean, breaches.

    ``checks`` has product, check_index, metric, score, passed. Overall is the
    mean of the kinds present (1.0 if none), rounded to 6 places.
    """
    last = checks.groupBy("product", "metric").agg(
        F.max_by("score", "check_index").alias("score")
    )
    wide = last.groupBy("product").pivot("metric", METRICS).agg(F.first("score"))
    breaches = checks.groupBy("product").agg(
        F.count_if(~F.col("passed")).cast("int").alias("sla_breach_count"),
        F.max("row_count").alias("row_count"),
    )
    kinds = [F.col(m) for m in METRICS]
    present = sum((F.when(k.isNotNull(), 1).otherwise(0) for k in kinds), F.lit(0))
    total = sum((F.coalesce(k, F.lit(0.0)) for k in kinds), F.lit(0.0))
    overall = F.when(present == 0, F.lit(1.0)).otherwise(F.round(total / present, 6))
    return wide.join(breaches, "product", "left").select(
        "product", *METRICS, overall.alias("overall_score"), "row_count", "sla_breach_count"
    )


# -- column profiles -----------------------------------------------------------------------------

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def _as_text(df: DataFrame, column: str) -> str:
    c = _ident(column)
    kind = df.schema[column].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return f"date_format({c}, 'yyyy-MM-dd HH:mm:ss')"
    return f"CAST({c} AS STRING)"


def _sort_key(df: DataFrame, column: str) -> str:
    """A struct that orders values of ``column`` in the column's own order."""
    c = _ident(column)
    kind = df.schema[column].dataType
    if isinstance(kind, _NUMERIC):
        return f"named_struct('n', CAST({c} AS DOUBLE), 't', CAST({c} AS STRING))"
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return f"named_struct('n', CAST(unix_micros(CAST({c} AS TIMESTAMP)) AS DOUBLE), 't', CAST(NULL AS STRING))"
    if isinstance(kind, DateType):
        return f"named_struct('n', CAST(unix_date({c}) AS DOUBLE), 't', CAST(NULL AS STRING))"
    if isinstance(kind, BooleanType):
        return f"named_struct('n', CAST(CAST({c} AS INT) AS DOUBLE), 't', CAST(NULL AS STRING))"
    return f"named_struct('n', CAST(NULL AS DOUBLE), 't', CAST({c} AS STRING))"


PROFILE_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("data_type", StringType()),
    StructField("null_percentage", DoubleType()),
    StructField("distinct_count", LongType()),
    StructField("min_value", StringType()),
    StructField("max_value", StringType()),
    StructField("mean_value", DoubleType()),
])


def _basic_stats(df: DataFrame, extra=None) -> DataFrame:
    """One global aggregation: per column NULL share, min, max, mean (numeric), plus ``extra``."""
    exprs = ["count(1) AS _rows"]
    for i, name in enumerate(df.columns):
        c = _ident(name)
        kind = df.schema[name].dataType
        exprs.append(f"count({c}) AS _n{i}")
        exprs.append(f"min({c}) AS _min{i}")
        exprs.append(f"max({c}) AS _max{i}")
        if isinstance(kind, _NUMERIC):
            exprs.append(f"avg({c}) AS _avg{i}")
        for tag, make in (extra or {}).items():
            e = make(df, name)
            if e is not None:
                exprs.append(f"{e} AS _{tag}{i}")
    return df.selectExpr(*exprs)


def _render(df: DataFrame, name: str, value: str) -> str:
    kind = df.schema[name].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return f"date_format({value}, 'yyyy-MM-dd HH:mm:ss')"
    return f"CAST({value} AS STRING)"


def profile_columns(df: DataFrame, samples: int = 5) -> DataFrame:
    """Per column: type, NULL percentage, exact distinct count, min, max, mean and samples.

    Basic statistics come from one global aggregation. Distinct counts and
    sample values come from the table unpivoted to (column, value): the
    distinct values are grouped in parallel, and the ``samples`` smallest per
    column are kept by a window whose group limit is applied on the map side.
    """
    stats = _basic_stats(df)
    rows = []
    for i, name in enumerate(df.columns):
        kind = df.schema[name].dataType
        mean = f"CAST(_avg{i} AS DOUBLE)" if isinstance(kind, _NUMERIC) else "CAST(NULL AS DOUBLE)"
        rows.append(
            f"named_struct('column_name', '{name}', 'data_type', '{kind.simpleString()}',"
            f" 'null_percentage', CASE WHEN _rows = 0 THEN 0.0 ELSE round(100.0 * (_rows - _n{i}) / _rows, 2) END,"
            f" 'min_value', {_render(df, name, f'_min{i}')},"
            f" 'max_value', {_render(df, name, f'_max{i}')},"
            f" 'mean_value', {mean})"
        )
    basic = stats.selectExpr(f"inline(array({', '.join(rows)}))")

    entries = ", ".join(
        f"named_struct('column_name', '{name}', 'k', {_sort_key(df, name)}, 'v', {_as_text(df, name)})"
        for name in df.columns
    )
    long_form = df.selectExpr(f"inline(array({entries}))").filter(F.col("v").isNotNull())
    distinct_values = long_form.groupBy("column_name", "k").agg(F.first("v").alias("v"))
    counts = distinct_values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy("k")
    smallest = (
        distinct_values.withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") <= samples)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("_pos", "v"))).alias("_s"))
        .select("column_name", F.transform("_s", lambda e: e["v"]).alias("sample_values"))
    )
    return (
        basic.join(counts, "column_name", "left")
        .join(smallest, "column_name", "left")
        .select(
            "column_name", "data_type", "null_percentage",
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            "min_value", "max_value", "mean_value", "sample_values",
        )
        .orderBy("column_name")
    )


def approx_profile_columns(df: DataFrame, rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """Per column in one pass: type, NULL percentage, exact min and max, approximate
    distinct count (HyperLogLog++) and approximate quartiles for numeric and time columns."""
    def quartiles(frame, name):
        kind = frame.schema[name].dataType
        if isinstance(kind, _NUMERIC + (TimestampType, TimestampNTZType, DateType)):
            return f"percentile_approx({_ident(name)}, array(0.25, 0.5, 0.75), {accuracy})"
        return None

    def hll(frame, name):
        return f"approx_count_distinct({_ident(name)}, {rsd})"

    stats = _basic_stats(df, {"q": quartiles, "hll": hll})
    rows = []
    for i, name in enumerate(df.columns):
        kind = df.schema[name].dataType
        has_q = quartiles(df, name) is not None
        q = [(_render(df, name, f"_q{i}[{j}]") if has_q else "CAST(NULL AS STRING)") for j in range(3)]
        rows.append(
            f"named_struct('column_name', '{name}', 'data_type', '{kind.simpleString()}',"
            f" 'null_percentage', CASE WHEN _rows = 0 THEN 0.0 ELSE round(100.0 * (_rows - _n{i}) / _rows, 2) END,"
            f" 'min_value', {_render(df, name, f'_min{i}')},"
            f" 'max_value', {_render(df, name, f'_max{i}')},"
            f" 'approx_distinct', CAST(_hll{i} AS BIGINT),"
            f" 'p25', {q[0]}, 'p50', {q[1]}, 'p75', {q[2]})"
        )
    return stats.selectExpr(f"inline(array({', '.join(rows)}))")

