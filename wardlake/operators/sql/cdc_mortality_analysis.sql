WITH m AS (
  SELECT state, state_code, county, county_code, cause_category, cause_of_death_code, gender, race,
         CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(deaths) AS INTEGER) END AS deaths,
         CASE WHEN regexp_full_match(trim(population), '[+-]?[0-9]+') THEN TRY_CAST(trim(population) AS INTEGER) END AS population
  FROM mortality
), r AS (
  SELECT state, state_code, year, cause_category, cause_of_death_code,
         CAST(sum(deaths) AS BIGINT) AS total_deaths, CAST(sum(population) AS BIGINT) AS total_population,
         CASE WHEN sum(population) > 0 THEN round(sum(deaths) / sum(population) * 100000, 2) ELSE 0.0 END AS mortality_rate_per_100k
  FROM m GROUP BY state, state_code, year, cause_category, cause_of_death_code
), g AS (
  SELECT state, year, cause_category,
         CASE WHEN sum(population) FILTER (WHERE gender = 'Male') > 0
              THEN sum(deaths) FILTER (WHERE gender = 'Male') / sum(population) FILTER (WHERE gender = 'Male') * 100000 END AS male_rate,
         CASE WHEN sum(population) FILTER (WHERE gender = 'Female') > 0
              THEN sum(deaths) FILTER (WHERE gender = 'Female') / sum(population) FILTER (WHERE gender = 'Female') * 100000 END AS female_rate
  FROM m GROUP BY state, year, cause_category
  HAVING count(*) FILTER (WHERE gender = 'Male') > 0 AND count(*) FILTER (WHERE gender = 'Female') > 0
), a AS (
  SELECT r.*,
         CAST(row_number() OVER (PARTITION BY r.state, r.year ORDER BY r.total_deaths DESC NULLS LAST,
              r.cause_category ASC NULLS FIRST, r.cause_of_death_code ASC NULLS FIRST) AS INTEGER) AS cause_rank,
         lag(r.total_deaths) OVER (PARTITION BY r.state, r.cause_category ORDER BY r.year ASC NULLS FIRST,
              r.cause_of_death_code ASC NULLS FIRST) AS prev,
         g.male_rate, g.female_rate,
         CASE WHEN g.female_rate > 0 THEN round(g.male_rate / g.female_rate, 2) END AS gender_disparity_ratio
  FROM r LEFT JOIN g ON r.state IS NOT DISTINCT FROM g.state AND r.year IS NOT DISTINCT FROM g.year
                     AND r.cause_category IS NOT DISTINCT FROM g.cause_category
)
SELECT state, state_code, year, cause_category, cause_of_death_code, total_deaths, total_population,
       mortality_rate_per_100k, cause_rank,
       CASE WHEN prev > 0 THEN round((total_deaths - prev) / prev * 100, 2) END AS yoy_change_pct,
       male_rate, female_rate, gender_disparity_ratio
FROM a
