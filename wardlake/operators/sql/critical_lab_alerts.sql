WITH x AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_extract(result_value, '[0-9.]+'), '[0-9]+\.?[0-9]*|\.[0-9]+')
                 THEN TRY_CAST(regexp_extract(result_value, '[0-9.]+') AS DOUBLE) END AS v
  FROM lab_results
)
SELECT encounter_id, min(patient_id) AS patient_id, count(*) AS critical_count,
       min(test_date) AS first_critical_at,
       coalesce(list_sort(list_distinct(list(test_name) FILTER (WHERE test_name IS NOT NULL))), []) AS critical_tests
FROM x
WHERE encounter_id IS NOT NULL AND normal_range_low IS NOT NULL AND normal_range_high IS NOT NULL AND v IS NOT NULL
  AND (v < 0.5 * normal_range_low OR v > 2 * normal_range_high)
GROUP BY encounter_id
