"""Chance of a readmission within 30 days, as known at discharge."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import age_in_years, days_between, utc_date

WITHIN_DAYS = 30
#: Days before a discharge in which earlier visits are counted.
LOOK_BACK = (30, 90, 365)
NUMBERS = [*[f"visits_{n}" for n in LOOK_BACK], "stay", "age", "no_age", "diagnoses"]


def discharge_features(encounters: DataFrame, patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One row per discharged visit: what was known at discharge, and ``readmitted``.

    Visits that begin on the day of the discharge or later only count for
    ``readmitted``, never as something known. Visits are first counted per patient and
    day, so even a patient with very many visits has few rows in one window.
    """
    visits = encounters.dropDuplicates(["encounter_id"]).where("patient_id IS NOT NULL AND discharge_date IS NOT NULL").select(
        "encounter_id", "patient_id", "encounter_type", "encounter_date", "discharge_date",
        F.unix_date(utc_date(F.col("encounter_date"))).alias("begin_day"), F.unix_date(utc_date(F.col("discharge_date"))).alias("day"))
    days = visits.select("patient_id", F.inline(F.array(
        F.struct(F.col("begin_day").alias("day"), F.lit(1).alias("begun")), F.struct("day", F.lit(0).alias("begun"))))).groupBy(
        "patient_id", "day").agg(F.sum("begun").alias("begun"))
    by_day = Window.partitionBy("patient_id").orderBy("day")
    days = days.where("day IS NOT NULL").select(
        "patient_id", "day", F.sum("begun").over(by_day.rangeBetween(0, WITHIN_DAYS)).alias("after"),
        *[F.coalesce(F.sum("begun").over(by_day.rangeBetween(-n, -1)), F.lit(0)).alias(f"before_{n}") for n in LOOK_BACK])
    found = diagnoses.join(visits.select("encounter_id", "discharge_date"), "encounter_id").where("diagnosis_date <= discharge_date").groupBy(
        "encounter_id").agg(F.count_distinct("diagnosis_code").alias("diagnoses"))
    born = patients.groupBy("patient_id").agg(F.min("date_of_birth").alias("date_of_birth"))
    since = F.col("begin_day") - F.col("day")
    own = F.coalesce(since.between(0, WITHIN_DAYS), F.lit(False)).cast("int")
    age = age_in_years(F.col("date_of_birth"), F.col("discharge_date"))
    stay = days_between(F.col("encounter_date"), F.col("discharge_date"))
    return visits.join(days, ["patient_id", "day"]).join(found, "encounter_id", "left").join(born, "patient_id", "left").select(
        "encounter_id", "patient_id", F.date_from_unix_date("day").alias("discharged"), (F.col("after") > own).alias("readmitted"),
        F.coalesce("encounter_type", F.lit("")).alias("encounter_type"),
        *[F.log1p(F.greatest(F.lit(0), F.col(f"before_{n}") - F.coalesce(since.between(-n, -1), F.lit(False)).cast("int"))).alias(f"visits_{n}")
          for n in LOOK_BACK],
        F.log1p(F.greatest(F.lit(0), F.coalesce(stay, F.lit(0)))).alias("stay"),
        (F.coalesce(age, F.lit(50)) / 100).alias("age"), age.isNull().cast("int").alias("no_age"),
        F.log1p(F.coalesce("diagnoses", F.lit(0))).alias("diagnoses"))


def train_readmission_model(features: DataFrame) -> PipelineModel | None:
    """Logistic regression on discharged visits; None unless some came back and some did not."""
    if features.select("readmitted").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        StringIndexer(inputCol="encounter_type", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_index", outputCol="type_flags"),
        VectorAssembler(inputCols=[*NUMBERS, "type_flags"], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ]).fit(features.withColumn("label", F.col("readmitted").cast("double")))


def score_readmission_risk(features: DataFrame, model: PipelineModel | None, share: float) -> DataFrame:
    """Probability of ``readmitted`` per visit; without a model it is the known ``share``."""
    if model is None:
        scored = features.withColumn("probability", F.lit(float(share)))
    else:
        scored = model.transform(features).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("encounter_id", "patient_id", "readmitted", "probability")


def log_loss(probability: F.Column, outcome: F.Column) -> F.Column:
    """Mean log loss as an aggregate."""
    p = F.least(F.greatest(probability, F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.avg(-F.log(F.when(outcome, p).otherwise(1 - p)))
