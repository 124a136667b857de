WITH m AS (
  SELECT state, state_code, county, county_code, cause_category, cause_of_death_code, gender, race,
         CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(deaths) AS INTEGER) END AS deaths,
         CASE WHEN regexp_full_match(trim(population), '[+-]?[0-9]+') THEN TRY_CAST(trim(population) AS INTEGER) END AS population
  FROM mortality
), c AS (SELECT cause_category, CAST(sum(deaths) AS BIGINT) AS deaths FROM m GROUP BY cause_category)
SELECT CAST(row_number() OVER (ORDER BY deaths DESC NULLS LAST, cause_category ASC NULLS FIRST) AS INTEGER) AS position,
       cause_category, deaths
FROM c ORDER BY position LIMIT 10
