"""Ordered per-key computations that stay parallel when one key is hot.

A window partitioned by patient puts all of a patient's rows in one task,
and adaptive execution does not split window groups. Here each key is cut
into time slices (``_slice``): ordinary keys keep the single slice 0, while a
key with more than ``max_rows`` rows is cut into slices of about ``max_rows``
rows by its ordering timestamp (its rows without a timestamp, which sort
first, form slice -1). Windows run per (key, slice); what crosses a slice
boundary of a hot key (the previous row, the next row, a running total) is
read from a bridge table with one row per slice of a hot key.

Both the hot keys and the bridge are broadcast: there are at most
rows / ``max_rows`` hot keys and about three times as many slices, so their
size is bounded by construction, and ordinary keys pay only one aggregation
of their key and timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.session import ensure_checkpoint_dir

DEFAULT_MAX_ROWS = 1_000_000
SLICE = "_slice"
POS = "_pos"
HOT = "_hot"
HELPER_COLUMNS = [SLICE, POS, HOT]


def add_slices(df: DataFrame, key: str, ts_col: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Add ``_slice``: 0 for ordinary keys, time slices for hot keys, -1 for NULL times."""
    t = F.unix_micros(F.col(ts_col).cast("timestamp"))
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    hot = stats.filter(F.col("_n") > F.lit(max_rows)).select(
        key, "_lo",
        ((F.col("_hi") - F.col("_lo") + F.lit(1)) * F.lit(float(max_rows)) / F.col("_n")).alias("_width"),
        F.lit(True).alias(HOT),
    )
    joined = df.join(F.broadcast(hot), key, "left")
    piece = (
        F.when(F.col(HOT).isNull(), F.lit(0))
        .when(t.isNull(), F.lit(-1))
        .otherwise(F.floor((t - F.col("_lo")) / F.col("_width")))
    )
    return joined.withColumn(SLICE, piece.cast("long")).withColumn(
        HOT, F.coalesce(F.col(HOT), F.lit(False))).drop("_lo", "_width")


def slice_window(key: str, order) -> Window:
    return Window.partitionBy(key, SLICE).orderBy(*order)


def with_positions(df: DataFrame, key: str, order) -> DataFrame:
    """Add ``_pos``, the row's position inside its (key, slice)."""
    return df.withColumn(POS, F.row_number().over(slice_window(key, order)))


def _slice_table(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """One row per slice of a hot key."""
    return df.filter(F.col(HOT)).groupBy(key, SLICE).agg(*[c.alias(n) for n, c in aggs.items()])


def previous_value(df: DataFrame, key: str, order, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in the key's order (NULL for the first row).

    ``df`` must carry ``_slice`` and ``_pos``.
    """
    w = slice_window(key, order)
    inside = df.withColumn(out, F.lag(value).over(w))
    last = _slice_table(inside, key, _last=F.max_by(F.col(value), F.col(POS)))
    bridge = last.withColumn("_bridge", F.lag("_last").over(Window.partitionBy(key).orderBy(SLICE))) \
        .select(key, SLICE, "_bridge")
    joined = inside.join(F.broadcast(bridge), [key, SLICE], "left")
    return joined.withColumn(out, F.when(F.col(POS) == 1, F.col("_bridge")).otherwise(F.col(out))).drop("_bridge")


def next_value(df: DataFrame, key: str, order, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row in the key's order (NULL for the last row)."""
    w = slice_window(key, order)
    inside = df.withColumn(out, F.lead(value).over(w)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w).isNull())
    first = _slice_table(inside, key, _first=F.min_by(F.col(value), F.col(POS)))
    bridge = first.withColumn("_bridge", F.lead("_first").over(Window.partitionBy(key).orderBy(SLICE))) \
        .select(key, SLICE, "_bridge")
    joined = inside.join(F.broadcast(bridge), [key, SLICE], "left")
    return joined.withColumn(out, F.when(F.col("_is_last"), F.col("_bridge")).otherwise(F.col(out))) \
        .drop("_bridge", "_is_last")


def global_positions(df: DataFrame, order, out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... over all rows in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted by Spark, numbered inside each
    partition, and shifted by the row counts of the partitions before; those
    counts are one row per partition, so they are broadcast. The sorted rows
    are checkpointed to the cluster's checkpoint folder first, so both uses
    see the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    numbered = df.orderBy(*order).withColumns({
        "_part": F.shiftright(mid, 33), "_local": mid.bitwiseAND(F.lit((1 << 33) - 1)),
    }).checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_offset")
    return numbered.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("int")
    ).drop("_part", "_local", "_offset")


def running_sum(df: DataFrame, key: str, order, value: Column, out: str) -> DataFrame:
    """Add ``out``: sum of ``value`` over the key's rows up to and including this one."""
    w = slice_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = df.withColumn("_v", value).withColumn(out, F.sum("_v").over(w))
    totals = _slice_table(inside, key, _total=F.sum("_v"))
    before = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))) \
        .select(key, SLICE, "_offset")
    joined = inside.join(F.broadcast(offsets), [key, SLICE], "left")
    return joined.withColumn(out, F.col(out) + F.coalesce(F.col("_offset"), F.lit(0))).drop("_v", "_offset")
