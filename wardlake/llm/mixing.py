"""Mix sources to target weights by pivotal rounding.

A source whose target is 1.3 times its size needs each document 1.3 times on
average. Whole copies are given to all; the fractions meet in pairs. Each pair
moves words from one document to the other at random until one of them is a
whole number, and the other carries the rest on to the next pair. The sum stays
as it is, so the words taken miss the target by less than one document. What
each block has left over is combined with that of other blocks, level by level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise

WORD_START = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]"
WEIGHTS = (3.0, 1.0, 2.0)
#: Fractions that are paired within one row.
BLOCK = 256


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 7, block: int = BLOCK) -> DataFrame:
    """How often each document enters a mix in which sources have the given weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    A document's size is its number of words, 0 for a null text. Sources in
    code-point order, null last, take ``weights`` in turn and share ``share``
    times all words. No source takes more than ``most`` times its size; what is
    over goes to the others by weight. Returns one row per input row:
    ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` (of the source),
    ``copies`` and ``taken`` (words with repeats). The result depends on the rows
    and ``seed`` alone. Repeated rows are drawn one by one.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.length(text) - F.length(F.regexp_replace(text, WORD_START, ""))).cast("long")
    sized = materialise(docs.select(F.col("doc_id").cast("long"), "source", size.alias("size"),
                                    F.xxhash64("doc_id", text).alias("mark")), "mixing")
    targets = source_targets(sized, weights, share, most)
    per_copy = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["name"])).drop("name").withColumn("wanted", per_copy)
    rows = rows.withColumns({"whole": F.floor("wanted").cast("long"), "part": F.col("wanted") - F.floor("wanted")})
    fixed = rows.where("part = 0 or size = 0").withColumn("extra", F.lit(0))
    columns = ["doc_id", "source", "size", "mark", "source_size", "target", "whole"]
    drawn = round_fractions(rows.where("part > 0 and size > 0"), columns, seed, block)
    copies = (F.col("whole") + F.col("extra")).alias("copies")
    return fixed.select(*columns, "extra").unionByName(drawn).select(
        "doc_id", "size", "source", "source_size", "target", copies, (copies * F.col("size")).alias("taken"))


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source (``name``): its ``source_size`` and the ``target`` it takes."""
    found = sized.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = materialise(found.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int"))), "mixing")
    total, capped, rate = sources.agg(F.sum("source_size")).first()[0] or 0, -1, 0.0
    while True:
        full = F.col("weight") * rate > F.col("source_size") * most
        held, open_weight, n = sources.agg(
            F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if n == capped or not open_weight:
            break
        rate, capped = (share * total - (held or 0)) / open_weight, n
    target = F.least(F.col("weight") * F.lit(rate), F.col("source_size") * F.lit(float(most)))
    return sources.select("name", "source_size", target.alias("target"))


def round_fractions(rows: DataFrame, columns: list[str], seed: int, block: int) -> DataFrame:
    """Turn each ``part`` between 0 and 1 into 0 or 1 (``extra``), keeping each source's sum.

    Each level is one shuffle and leaves one open fraction per block, so the
    number of levels grows with the logarithm of the rows.
    """
    open_rows, finished, level = rows.select(*columns, "part"), [], 0
    while True:
        blocks = open_rows.groupBy(F.col("source").alias("name")).agg(F.ceil(F.count("*") / block).alias("blocks"))
        slot = F.pmod(F.xxhash64("mark", F.lit(level)), "blocks").alias("slot")
        dealt = open_rows.join(blocks, F.col("source").eqNullSafe(F.col("name"))).select(*columns, "part", slot)
        # Long documents come first, so that what stays open at the end is short.
        unit = F.struct("size", "mark", *[c for c in columns if c not in ("size", "mark", "source")], "part")
        grouped = dealt.groupBy("source", "slot").agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"))
        result = materialise(grouped.select("source", _paired("units", seed + level).alias("paired")), "mixing")
        finished.append(result.select("source", F.inline("paired.done")))
        rest = result.select("source", "paired.rest.*")
        last = rest.groupBy("source").count().where("count > 1").isEmpty()
        if last:
            # One fraction per source is left; it becomes 1 with its own probability.
            extra = (_chance(F.col("mark"), F.lit(seed), F.lit(-1)) < F.col("part")).cast("int")
            finished.append(rest.withColumn("extra", extra))
            return reduce(DataFrame.unionByName, [x.select(*columns, "extra") for x in finished])
        open_rows, level = rest.select(*columns, "part"), level + 1


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on ``of`` alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / float(1 << 40)


def _paired(units: str, seed: int) -> Column:
    """Struct of ``done``, the units that became whole with ``extra``, and ``rest``, the one still open."""

    def step(state: Column, unit: Column) -> Column:
        held = state["rest"]
        # Mass is words: what one document gains the other loses, so their copies change by this ratio.
        ratio = held["size"] / unit["size"]
        gain = F.least(1 - held["part"], unit["part"] / ratio)
        loss = F.least(held["part"], (1 - unit["part"]) / ratio)
        gains = _chance(held["mark"], unit["mark"], F.lit(seed)) * (gain + loss) < loss
        held_done = F.when(gains, 1 - held["part"] <= unit["part"] / ratio).otherwise(held["part"] <= (1 - unit["part"]) / ratio)
        left = F.when(held_done, unit["part"] - F.when(gains, gain).otherwise(-loss) * ratio).otherwise(
            held["part"] + F.when(gains, gain).otherwise(-loss))
        done = F.when(held_done, held).otherwise(unit).withField("extra", (gains == held_done).cast("int")).dropFields("part")
        rest = F.when(held_done, unit).otherwise(held).withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), left)))
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), rest.alias("rest"))

    first = F.element_at(units, 1)
    none = F.filter(F.array(first.withField("extra", F.lit(0)).dropFields("part")), lambda x: F.lit(False))
    start = F.struct(none.alias("done"), first.alias("rest"))
    return F.aggregate(F.slice(units, F.lit(2), F.greatest(F.size(units) - 1, F.lit(0))), start, step)
