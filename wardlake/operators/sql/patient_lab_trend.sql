WITH x AS (
  SELECT DISTINCT l.*, CASE WHEN regexp_full_match(regexp_extract(result_value, '[0-9.]+'), '[0-9]+\.?[0-9]*|\.[0-9]+')
              THEN TRY_CAST(regexp_extract(result_value, '[0-9.]+') AS DOUBLE) END AS v FROM lab_results l
), y AS (
  SELECT * FROM x WHERE patient_id IS NOT NULL AND test_name IS NOT NULL AND test_date IS NOT NULL AND v IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, test_name ORDER BY test_date, lab_result_id) AS a,
            row_number() OVER (PARTITION BY patient_id, test_name ORDER BY test_date DESC, lab_result_id DESC) AS b,
            count(*) OVER (PARTITION BY patient_id, test_name) AS n
  FROM y
)
SELECT patient_id, test_name, max(n) AS results,
       max(test_date) FILTER (WHERE a = 1) AS first_date, max(v) FILTER (WHERE a = 1) AS first_value,
       max(test_date) FILTER (WHERE b = 1) AS last_date, max(v) FILTER (WHERE b = 1) AS last_value,
       max(v) FILTER (WHERE b = 1) - max(v) FILTER (WHERE a = 1) AS change
FROM r WHERE n >= 2 GROUP BY patient_id, test_name
