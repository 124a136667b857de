"""Patient records that describe the same person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardlake.functions.dates import utc_date
from wardlake.session import cut_lineage


@F.pandas_udf(StringType())
def comparable(text: pd.Series) -> pd.Series:
    """Text without regard to case, blanks around and between words, or how accents are encoded; NULL if blank."""
    return text.map(lambda x: unicodedata.normalize("NFC", " ".join(x.split()).casefold()) or None, na_action="ignore")


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Give the records of one person one id: the least ``patient_id`` among them.

    Two records match if they agree in first name, last name and birth date, or in
    first name and e-mail address. Matches carry over, however long the chain.
    NULL and blank values agree with nothing.
    """
    first, last, email = (comparable(F.col(c)) for c in ("first_name", "last_name", "email"))
    known = cut_lineage(patients.select("patient_id", first.alias("first"), last.alias("last"), email.alias("email"),
                                        utc_date(F.col("date_of_birth")).alias("born")))
    edges = None
    for key in (["first", "last", "born"], ["first", "email"]):
        complete = known.dropna(subset=key)
        # Every record is tied to the least one of its key, so a common key yields no more rows than it has records.
        least = complete.groupBy(*key).agg(F.min("patient_id").alias("b"), F.max("patient_id").alias("most")).where("b < most")
        tied = complete.join(least, key).select(F.col("patient_id").alias("a"), "b")
        edges = tied if edges is None else edges.unionByName(tied)
    people = known.select("patient_id").join(
        connected_components(edges).withColumnRenamed("node", "patient_id"), "patient_id", "left").select(
        "patient_id", F.coalesce("root", "patient_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("record_count"))
    return people.join(sizes, "person_id").select("patient_id", "person_id", "record_count")


def connected_components(edges: DataFrame) -> DataFrame:
    """The least ``node`` reachable from every node of ``edges`` (``a``, ``b``), as ``root``.

    Every node points to its least neighbour, pointers are followed to their ends,
    and nodes with a common end become one. That at least halves the nodes that still
    have edges, so the number of rounds grows with the logarithm of the graph.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").distinct())
    roots = cut_lineage(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = cut_lineage(both.groupBy("a").agg(F.min("b").alias("up")).select("a", F.least("a", "up").alias("up")))
        while True:
            further = ends.select(F.col("a").alias("up"), F.col("up").alias("next"))
            moved = cut_lineage(ends.join(further, "up").select("a", F.col("next").alias("up"), (F.col("next") != F.col("up")).alias("moved")))
            ends = moved.drop("moved")
            if moved.where("moved").isEmpty():
                break
        roots = cut_lineage(roots.join(ends.withColumnRenamed("a", "root"), "root", "left").select(
            "node", F.coalesce("up", "root").alias("root")))
        a, b = (ends.select(F.col("a").alias(c), F.col("up").alias(f"{c}_up")) for c in ("a", "b"))
        edges = cut_lineage(edges.join(a, "a").join(b, "b").where("a_up <> b_up").select(
            F.col("a_up").alias("a"), F.col("b_up").alias("b")).distinct())
    return roots
