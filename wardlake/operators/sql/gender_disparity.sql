WITH m AS (
  SELECT state, state_code, county, county_code, cause_category, cause_of_death_code, gender, race,
         CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(deaths) AS INTEGER) END AS deaths,
         CASE WHEN regexp_full_match(trim(population), '[+-]?[0-9]+') THEN TRY_CAST(trim(population) AS INTEGER) END AS population
  FROM mortality
), g AS (
  SELECT state, year, cause_category,
         count(*) FILTER (WHERE gender = 'Male') AS mr, count(*) FILTER (WHERE gender = 'Female') AS fr,
         sum(deaths) FILTER (WHERE gender = 'Male') AS md, sum(population) FILTER (WHERE gender = 'Male') AS mp,
         sum(deaths) FILTER (WHERE gender = 'Female') AS fd, sum(population) FILTER (WHERE gender = 'Female') AS fp
  FROM m GROUP BY state, year, cause_category
), r AS (
  SELECT state, year, cause_category,
         CASE WHEN mp > 0 THEN md / mp * 100000 END AS male_rate,
         CASE WHEN fp > 0 THEN fd / fp * 100000 END AS female_rate
  FROM g WHERE mr > 0 AND fr > 0
)
SELECT *, CASE WHEN female_rate > 0 THEN round(male_rate / female_rate, 2) END AS gender_disparity_ratio FROM r
