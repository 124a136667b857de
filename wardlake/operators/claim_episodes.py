"""Cost of Medicare hospital episodes: a stay and the care that follows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.medicare import LINE_COLUMNS, MONEY

#: Where each file states when care was given and what it cost.
_DATED_COSTS = {"inpatient": ("CLM_FROM_DT", "CLM_PMT_AMT"), "outpatient": ("CLM_FROM_DT", "CLM_PMT_AMT"),
                "prescription": ("SRVC_DT", "TOT_RX_CST_AMT")}


def _day(text: Column) -> Column:
    return F.try_to_date(F.nullif(F.trim(text), F.lit("")), "yyyyMMdd")


def medicare_episode_costs(lines: DataFrame, days_after: int = 90) -> DataFrame:
    """One row per hospital episode with its further stays and the cost of all care in it.

    ``lines`` mixes the lines of all claim files. A stay opens an episode unless it begins
    within the latest one of the beneficiary; of stays that begin on one day, the one with
    the smallest ``line_id`` counts as first. The episode ends ``days_after`` days after that
    stay, and further stays don't lengthen it. Claims without a beneficiary or date belong to
    no episode; missing and unreadable amounts count as 0.

    Claims are first added up per beneficiary and day in one pass. So what is gathered for a
    beneficiary is bounded by the calendar, not by the number of claims.
    """
    def of(kind: str, field: str) -> Column:
        return F.col(f"{LINE_COLUMNS[kind]}.{field}")

    is_stay = F.col("ends") >= F.col("day")
    claims = lines.select(
        "line_id", F.coalesce(*[of(kind, "DESYNPUF_ID") for kind in _DATED_COSTS]).cast("long").alias("beneficiary_id"),
        F.coalesce(*[_day(of(kind, day)) for kind, (day, _) in _DATED_COSTS.items()]).alias("day"),
        _day(of("inpatient", "CLM_THRU_DT")).alias("ends"),
        *[F.trim(of(kind, cost)).try_cast("decimal(18,2)").alias(kind) for kind, (_, cost) in _DATED_COSTS.items()],
    ).where("beneficiary_id IS NOT NULL AND day IS NOT NULL")
    days = claims.groupBy("beneficiary_id", "day").agg(
        F.min(F.when(is_stay, F.struct("line_id", "ends")))["ends"].alias("ends"), F.count_if(is_stay).alias("stays"),
        *[F.coalesce(F.sum(kind), F.lit(0)).cast(MONEY).alias(kind) for kind in _DATED_COSTS])
    course = days.groupBy("beneficiary_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "ends", "stays", *_DATED_COSTS))).alias("days"))

    def add(episodes: Column, day: Column) -> Column:
        episode = F.struct(day["day"].alias("start_date"), F.date_add(day["ends"], days_after).alias("end_date"))
        within = F.coalesce(day["day"] <= F.try_element_at(episodes, F.lit(-1))["end_date"], F.lit(False))
        return F.when(within, episodes).otherwise(F.array_append(episodes, episode))

    none = F.array().cast("array<struct<start_date:date,end_date:date>>")
    episodes = F.aggregate(F.filter("days", lambda d: d["ends"].isNotNull()), none, add)
    inside = F.filter("days", lambda d: d["day"].between(F.col("start_date"), F.col("end_date")))
    # Still spread by beneficiary, so adding up the days of an episode moves no rows.
    key = ["beneficiary_id", "start_date", "end_date"]
    costs = course.select("beneficiary_id", "days", F.inline(episodes)).select(*key, F.inline(inside)).groupBy(*key).agg(
        (F.sum("stays") - 1).alias("further_stays"), F.sum("inpatient").cast(MONEY).alias("inpatient_paid"),
        F.sum("outpatient").cast(MONEY).alias("outpatient_paid"), F.sum("prescription").cast(MONEY).alias("drug_cost"))
    return costs.withColumn("total_cost", (F.col("inpatient_paid") + F.col("outpatient_paid") + F.col("drug_cost")).cast(MONEY))
