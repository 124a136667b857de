SELECT 'lab_results' AS table_name, 'result_value' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(10000 AS DOUBLE) AS hi, CASE WHEN count(result_value) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE TRY_CAST(result_value AS DOUBLE) BETWEEN 0 AND 10000) / count(result_value), 6) END AS score FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 'normal_range_high' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(1000 AS DOUBLE) AS hi, CASE WHEN count(normal_range_high) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE TRY_CAST(normal_range_high AS DOUBLE) BETWEEN 0 AND 1000) / count(normal_range_high), 6) END AS score FROM lab_results
UNION ALL
SELECT 'billing' AS table_name, 'total_amount' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(500000 AS DOUBLE) AS hi, CASE WHEN count(total_amount) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE TRY_CAST(total_amount AS DOUBLE) BETWEEN 0 AND 500000) / count(total_amount), 6) END AS score FROM billing
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(100000 AS DOUBLE) AS hi, CASE WHEN count(amount) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE TRY_CAST(amount AS DOUBLE) BETWEEN 0 AND 100000) / count(amount), 6) END AS score FROM payments
UNION ALL
SELECT 'appointments' AS table_name, 'duration_minutes' AS column_name, CAST(5 AS DOUBLE) AS lo, CAST(120 AS DOUBLE) AS hi, CASE WHEN count(duration_minutes) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE TRY_CAST(duration_minutes AS DOUBLE) BETWEEN 5 AND 120) / count(duration_minutes), 6) END AS score FROM appointments
