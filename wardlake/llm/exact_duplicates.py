"""Exact duplicates by recipes of content-defined chunks.

Texts are compared without blanks. Each is cut where its content says so, which
makes its recipe: the ordered list of its chunks' hashes. Only recipes that
occur more than once can hold copies, so only their texts are read again, to
tell apart chunks that share a hash. Equal lists of identifiers are then equal
texts, and long documents never travel whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise

BLANKS = r"[\x20\x09-\x0D]+"
#: A chunk ends after four consonants in a row, once it has 256 characters, and at 4096 in any case.
CHUNK = r"(?s).{256,4092}?[b-df-hj-np-tv-xz]{4}|.{1,4096}"


def exact_duplicates(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group the documents whose texts are equal once blanks are removed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text counts as empty. Of equal texts the one with the most characters
    stays, then the smallest ``doc_id``; a null ``doc_id`` only stays where its
    group has no other. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without blanks.
    Repeated rows share their flag, since nothing tells them apart.
    """
    recipes = materialise(_recipes(docs, chunk_hash).drop("chunks", "bare"), "exact-duplicates")
    repeated = recipes.groupBy("recipe").agg(F.count("*").alias("rows")).where("rows > 1").select("recipe")
    suspects = recipes.join(repeated, "recipe", "left_semi").select("doc_id").distinct()
    marks = _marks(docs.join(suspects, "doc_id", "left_semi"), chunk_hash)
    rows = recipes.join(marks, "text_sha256", "left").withColumn("marks", F.coalesce("marks", F.array().cast("array<string>")))
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")).alias("best")
    groups = rows.groupBy("recipe", "marks").agg(best, F.count("*").alias("group_size"))
    keep = F.col("best.doc_id")
    return rows.join(groups, ["recipe", "marks"]).select(
        "doc_id", keep.alias("keep_id"), "group_size", F.coalesce(F.col("doc_id") == keep, keep.isNull()).alias("kept"),
        "text_sha256")


def _recipes(docs: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    bare = docs.select(F.col("doc_id").cast("long"), F.length(text).alias("n_chars"),
                       F.regexp_replace(text, BLANKS, "").alias("bare"))
    cut = bare.withColumn("chunks", F.regexp_extract_all("bare", F.lit(CHUNK), 0))
    return cut.withColumns({"recipe": F.transform("chunks", lambda chunk: chunk_hash(chunk)), "text_sha256": F.sha2("bare", 256)})


def _marks(docs: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """For texts with a chunk whose hash also stands for another chunk: which of these each place holds."""
    chunks = _recipes(docs, chunk_hash).select(
        "text_sha256", F.posexplode(F.arrays_zip("recipe", "chunks")).alias("place", "entry")).select(
        "text_sha256", "place", F.col("entry.recipe").alias("hash"), F.col("entry.chunks").alias("chunk"))
    distinct = chunks.select("hash", "chunk").distinct()
    clashing = distinct.groupBy("hash").agg(F.count("*").alias("chunks")).where("chunks > 1").select("hash")
    number = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    numbered = distinct.join(clashing, "hash", "left_semi").withColumn("number", number)
    mark = F.format_string("%09d %d", "place", "number")
    return chunks.join(numbered, ["hash", "chunk"]).groupBy("text_sha256").agg(
        F.array_sort(F.collect_set(mark)).alias("marks"))
