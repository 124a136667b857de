WITH x AS (
  SELECT lab_result_id, result_value, normal_range_low AS lo, normal_range_high AS hi,
         CASE WHEN regexp_full_match(regexp_extract(result_value, '[0-9.]+'), '[0-9]+\.?[0-9]*|\.[0-9]+')
              THEN TRY_CAST(regexp_extract(result_value, '[0-9.]+') AS DOUBLE) END AS v
  FROM lab_results
)
SELECT lab_result_id, result_value, v AS result_numeric,
       CASE WHEN v IS NULL THEN 'UNKNOWN'
            WHEN lo IS NOT NULL AND v < lo THEN 'LOW'
            WHEN hi IS NOT NULL AND v > hi THEN 'HIGH'
            WHEN lo IS NOT NULL OR hi IS NOT NULL THEN 'NORMAL'
            ELSE 'UNKNOWN' END AS abnormal_flag,
       coalesce(lo IS NOT NULL AND hi IS NOT NULL AND v IS NOT NULL AND (v < 0.5 * lo OR v > 2 * hi), false) AS is_critical
FROM x
