"""County mortality export: typing, rates, rankings, trends and gender disparity.

The export grows by adding counties. Every product first sums deaths and
population to a coarser grain (partial aggregation on the map side), so the
windows for rank and trend run on the small aggregated rows, partitioned by
state and year or by state and cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.schemas import MORTALITY_DOUBLE_COLUMNS, MORTALITY_INT_COLUMNS

PER = 100_000


def typed_int(text: F.Column) -> F.Column:
    """Optional sign and decimal digits (spaces trimmed) as an int; anything else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def typed_double(text: F.Column) -> F.Column:
    """Decimal-number text (spaces trimmed) as a double; anything else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double"))


def type_mortality(raw: DataFrame) -> DataFrame:
    """Type the all-text export: counts and codes to int, rates to double, the rest unchanged."""
    cols = []
    for name in raw.columns:
        if raw.schema[name].dataType.simpleString() != "string":
            cols.append(F.col(name))
        elif name in MORTALITY_INT_COLUMNS:
            cols.append(typed_int(F.col(name)).alias(name))
        elif name in MORTALITY_DOUBLE_COLUMNS:
            cols.append(typed_double(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def _rate(deaths: F.Column, population: F.Column) -> F.Column:
    return F.when(population > 0, F.round(deaths / population * F.lit(PER), 2)).otherwise(F.lit(0.0))


def mortality_rates(mortality: DataFrame) -> DataFrame:
    """Deaths, population and rate per 100,000 by state, year, cause category and cause code."""
    keys = ["state", "state_code", "year", "cause_category", "cause_of_death_code"]
    agg = mortality.groupBy(*keys).agg(
        F.sum("deaths").cast("long").alias("total_deaths"),
        F.sum("population").cast("long").alias("total_population"),
    )
    return agg.withColumn(
        "mortality_rate_per_100k", _rate(F.col("total_deaths"), F.col("total_population"))
    )


def mortality_rates_by_demographics(mortality: DataFrame) -> DataFrame:
    """Deaths, population and rate per 100,000 by state, year, cause category, gender and race."""
    agg = mortality.groupBy("state", "year", "cause_category", "gender", "race").agg(
        F.sum("deaths").cast("long").alias("deaths"),
        F.sum("population").cast("long").alias("population"),
    )
    return agg.withColumn("rate_per_100k", _rate(F.col("deaths"), F.col("population")))


def with_cause_rank(rates: DataFrame) -> DataFrame:
    """Add ``cause_rank``: position within state and year by deaths, most first."""
    w = Window.partitionBy("state", "year").orderBy(
        F.col("total_deaths").desc_nulls_last(),
        F.col("cause_category").asc_nulls_first(),
        F.col("cause_of_death_code").asc_nulls_first(),
    )
    return rates.withColumn("cause_rank", F.row_number().over(w))


def with_yoy(rates: DataFrame) -> DataFrame:
    """Add ``yoy_change_pct`` against the previous row of the same state and cause category."""
    w = Window.partitionBy("state", "cause_category").orderBy(
        F.col("year").asc_nulls_first(), F.col("cause_of_death_code").asc_nulls_first()
    )
    prev = F.lag("total_deaths").over(w)
    change = F.round((F.col("total_deaths") - prev) / prev * F.lit(100), 2)
    return rates.withColumn("yoy_change_pct", F.when(prev > 0, change))


def cause_ranking(mortality: DataFrame) -> DataFrame:
    """Rank causes within each state and year by total deaths."""
    return with_cause_rank(mortality_rates(mortality)).select(
        "state", "year", "cause_category", "cause_of_death_code", "total_deaths", "cause_rank"
    )


def mortality_yoy(mortality: DataFrame) -> DataFrame:
    """Year-over-year change in deaths per state and cause category, against the previous row."""
    return with_yoy(mortality_rates(mortality)).select(
        "state", "year", "cause_category", "cause_of_death_code", "total_deaths", "yoy_change_pct"
    )


def gender_disparity(mortality: DataFrame) -> DataFrame:
    """Male and female rates and their ratio per state, year and category with both genders.

    One conditional aggregation replaces a self-join of the male and female rows.
    """
    g = F.col("gender")
    male, female = g == "Male", g == "Female"
    agg = mortality.groupBy("state", "year", "cause_category").agg(
        F.count_if(male).alias("m_rows"),
        F.count_if(female).alias("f_rows"),
        F.sum(F.when(male, F.col("deaths"))).alias("m_deaths"),
        F.sum(F.when(male, F.col("population"))).alias("m_pop"),
        F.sum(F.when(female, F.col("deaths"))).alias("f_deaths"),
        F.sum(F.when(female, F.col("population"))).alias("f_pop"),
    )

    def rate(d, p):
        return F.when(F.col(p) > 0, F.col(d) / F.col(p) * F.lit(PER))

    both = agg.filter((F.col("m_rows") > 0) & (F.col("f_rows") > 0))
    rates = both.select(
        "state", "year", "cause_category",
        rate("m_deaths", "m_pop").alias("male_rate"),
        rate("f_deaths", "f_pop").alias("female_rate"),
    )
    return rates.withColumn(
        "gender_disparity_ratio",
        F.when(F.col("female_rate") > 0, F.round(F.col("male_rate") / F.col("female_rate"), 2)),
    )


def cdc_mortality_analysis(mortality: DataFrame) -> DataFrame:
    """Rates by state, year and cause with rank, year-over-year change and gender disparity."""
    rates = with_yoy(with_cause_rank(mortality_rates(mortality)))
    gender = gender_disparity(mortality).withColumnsRenamed(
        {"state": "g_state", "year": "g_year", "cause_category": "g_cat"}
    )
    cond = (
        rates["state"].eqNullSafe(gender["g_state"])
        & rates["year"].eqNullSafe(gender["g_year"])
        & rates["cause_category"].eqNullSafe(gender["g_cat"])
    )
    joined = rates.join(gender, cond, "left")
    return joined.select(
        "state", "state_code", "year", "cause_category", "cause_of_death_code", "total_deaths",
        "total_population", "mortality_rate_per_100k", "cause_rank", "yoy_change_pct",
        "male_rate", "female_rate", "gender_disparity_ratio",
    )


def _top_categories(rows: DataFrame, deaths_col: str, k: int) -> DataFrame:
    per_cat = rows.groupBy("cause_category").agg(F.sum(deaths_col).cast("long").alias("deaths"))
    top = per_cat.orderBy(F.col("deaths").desc_nulls_last(), F.col("cause_category").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("deaths").desc_nulls_last(), F.col("cause_category").asc_nulls_first())
    return top.select(F.row_number().over(w).alias("position"), "cause_category", "deaths")


def leading_causes_latest_year(analysis: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` cause categories by deaths in the most recent year of the product."""
    latest = analysis.agg(F.max("year").alias("latest_year"))
    rows = analysis.join(latest, analysis["year"] == latest["latest_year"], "inner")
    return _top_categories(rows, "total_deaths", k)


def leading_causes(mortality: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` cause categories by deaths over the whole export."""
    return _top_categories(mortality, "deaths", k)


def county_mortality_trend(mortality: DataFrame) -> DataFrame:
    """Per county, cause category and year: crude rate and its change since the first year."""
    agg = mortality.groupBy("county_code", "cause_category", "year").agg(
        F.sum("deaths").cast("long").alias("deaths"),
        F.sum("population").cast("long").alias("population"),
    )
    rate = F.when((F.col("population") > 0) & F.col("deaths").isNotNull(),
                  F.col("deaths") / F.col("population") * F.lit(PER))
    with_rate = agg.withColumn("rate_per_100k", rate)
    w = Window.partitionBy("county_code", "cause_category").orderBy(F.col("year").asc_nulls_last())
    first_rate = F.first("rate_per_100k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return with_rate.withColumn("change_from_first", F.col("rate_per_100k") - first_rate).select(
        "county_code", "cause_category", "year", "deaths", "population", "rate_per_100k",
        "change_from_first",
    )

