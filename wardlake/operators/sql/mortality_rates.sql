WITH m AS (
  SELECT state, state_code, county, county_code, cause_category, cause_of_death_code, gender, race,
         CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(deaths) AS INTEGER) END AS deaths,
         CASE WHEN regexp_full_match(trim(population), '[+-]?[0-9]+') THEN TRY_CAST(trim(population) AS INTEGER) END AS population
  FROM mortality
)
SELECT state, state_code, year, cause_category, cause_of_death_code,
       CAST(sum(deaths) AS BIGINT) AS total_deaths, CAST(sum(population) AS BIGINT) AS total_population,
       CASE WHEN sum(population) > 0 THEN round(sum(deaths) / sum(population) * 100000, 2) ELSE 0.0 END AS mortality_rate_per_100k
FROM m GROUP BY state, state_code, year, cause_category, cause_of_death_code
