SELECT notes,
       state,
       state_code,
       county,
       county_code,
       CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(trim(year_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(year_code) AS INTEGER) END AS year_code,
       cause_of_death,
       cause_of_death_code,
       cause_category,
       age_group,
       CASE WHEN regexp_full_match(trim(age_group_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(age_group_code) AS INTEGER) END AS age_group_code,
       gender,
       gender_code,
       race,
       CASE WHEN regexp_full_match(trim(race_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(race_code) AS INTEGER) END AS race_code,
       CASE WHEN regexp_full_match(trim(deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(deaths) AS INTEGER) END AS deaths,
       CASE WHEN regexp_full_match(trim(population), '[+-]?[0-9]+') THEN TRY_CAST(trim(population) AS INTEGER) END AS population,
       CASE WHEN regexp_full_match(trim(crude_rate), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(crude_rate) AS DOUBLE) END AS crude_rate,
       CASE WHEN regexp_full_match(trim(age_adjusted_rate), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(age_adjusted_rate) AS DOUBLE) END AS age_adjusted_rate,
       TIMESTAMPTZ '2025-01-15 00:00:00+00' AS _ingested_at,
       'mortality.parquet' AS _source_file
FROM mortality
