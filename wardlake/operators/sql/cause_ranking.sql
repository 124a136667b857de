WITH m AS (
  SELECT state, state_code, county, county_code, cause_category, cause_of_death_code, gender, race,
         CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(deaths) AS INTEGER) END AS deaths,
         CASE WHEN regexp_full_match(trim(population), '[+-]?[0-9]+') THEN TRY_CAST(trim(population) AS INTEGER) END AS population
  FROM mortality
), r AS (
  SELECT state, year, cause_category, cause_of_death_code, CAST(sum(deaths) AS BIGINT) AS total_deaths
  FROM m GROUP BY state, state_code, year, cause_category, cause_of_death_code
)
SELECT state, year, cause_category, cause_of_death_code, total_deaths,
       CAST(row_number() OVER (PARTITION BY state, year ORDER BY total_deaths DESC NULLS LAST,
            cause_category ASC NULLS FIRST, cause_of_death_code ASC NULLS FIRST) AS INTEGER) AS cause_rank
FROM r
