WITH m AS (
  SELECT state, state_code, county, county_code, cause_category, cause_of_death_code, gender, race,
         CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(deaths) AS INTEGER) END AS deaths,
         CASE WHEN regexp_full_match(trim(population), '[+-]?[0-9]+') THEN TRY_CAST(trim(population) AS INTEGER) END AS population
  FROM mortality
), c AS (
  SELECT county_code, cause_category, year, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(population) AS BIGINT) AS population
  FROM m GROUP BY county_code, cause_category, year
), r AS (
  SELECT *, CASE WHEN population > 0 AND deaths IS NOT NULL THEN deaths / population * 100000 END AS rate_per_100k FROM c
)
SELECT county_code, cause_category, year, deaths, population, rate_per_100k,
       rate_per_100k - first_value(rate_per_100k) OVER (PARTITION BY county_code, cause_category ORDER BY year ASC NULLS LAST) AS change_from_first
FROM r
