SELECT * FROM (
SELECT 'patient_id' AS column_name, 'bigint' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(patient_id)) / count(*), 2) END AS null_percentage, count(DISTINCT patient_id) AS distinct_count, CAST(min(patient_id) AS VARCHAR) AS min_value, CAST(max(patient_id) AS VARCHAR) AS max_value, CAST(avg(patient_id) AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT patient_id AS v, CAST(patient_id AS VARCHAR) AS t FROM patients WHERE patient_id IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'first_name' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(first_name)) / count(*), 2) END AS null_percentage, count(DISTINCT first_name) AS distinct_count, CAST(min(first_name) AS VARCHAR) AS min_value, CAST(max(first_name) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT first_name AS v, CAST(first_name AS VARCHAR) AS t FROM patients WHERE first_name IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'last_name' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(last_name)) / count(*), 2) END AS null_percentage, count(DISTINCT last_name) AS distinct_count, CAST(min(last_name) AS VARCHAR) AS min_value, CAST(max(last_name) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT last_name AS v, CAST(last_name AS VARCHAR) AS t FROM patients WHERE last_name IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'date_of_birth' AS column_name, 'timestamp' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(date_of_birth)) / count(*), 2) END AS null_percentage, count(DISTINCT date_of_birth) AS distinct_count, strftime(min(date_of_birth), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(date_of_birth), '%Y-%m-%d %H:%M:%S') AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT date_of_birth AS v, strftime(date_of_birth, '%Y-%m-%d %H:%M:%S') AS t FROM patients WHERE date_of_birth IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(gender)) / count(*), 2) END AS null_percentage, count(DISTINCT gender) AS distinct_count, CAST(min(gender) AS VARCHAR) AS min_value, CAST(max(gender) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT gender AS v, CAST(gender AS VARCHAR) AS t FROM patients WHERE gender IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'race' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(race)) / count(*), 2) END AS null_percentage, count(DISTINCT race) AS distinct_count, CAST(min(race) AS VARCHAR) AS min_value, CAST(max(race) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT race AS v, CAST(race AS VARCHAR) AS t FROM patients WHERE race IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'ethnicity' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(ethnicity)) / count(*), 2) END AS null_percentage, count(DISTINCT ethnicity) AS distinct_count, CAST(min(ethnicity) AS VARCHAR) AS min_value, CAST(max(ethnicity) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT ethnicity AS v, CAST(ethnicity AS VARCHAR) AS t FROM patients WHERE ethnicity IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'address' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(address)) / count(*), 2) END AS null_percentage, count(DISTINCT address) AS distinct_count, CAST(min(address) AS VARCHAR) AS min_value, CAST(max(address) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT address AS v, CAST(address AS VARCHAR) AS t FROM patients WHERE address IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'city' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(city)) / count(*), 2) END AS null_percentage, count(DISTINCT city) AS distinct_count, CAST(min(city) AS VARCHAR) AS min_value, CAST(max(city) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT city AS v, CAST(city AS VARCHAR) AS t FROM patients WHERE city IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'state' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(state)) / count(*), 2) END AS null_percentage, count(DISTINCT state) AS distinct_count, CAST(min(state) AS VARCHAR) AS min_value, CAST(max(state) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT state AS v, CAST(state AS VARCHAR) AS t FROM patients WHERE state IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'zip_code' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(zip_code)) / count(*), 2) END AS null_percentage, count(DISTINCT zip_code) AS distinct_count, CAST(min(zip_code) AS VARCHAR) AS min_value, CAST(max(zip_code) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT zip_code AS v, CAST(zip_code AS VARCHAR) AS t FROM patients WHERE zip_code IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'phone' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(phone)) / count(*), 2) END AS null_percentage, count(DISTINCT phone) AS distinct_count, CAST(min(phone) AS VARCHAR) AS min_value, CAST(max(phone) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT phone AS v, CAST(phone AS VARCHAR) AS t FROM patients WHERE phone IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'email' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(email)) / count(*), 2) END AS null_percentage, count(DISTINCT email) AS distinct_count, CAST(min(email) AS VARCHAR) AS min_value, CAST(max(email) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT email AS v, CAST(email AS VARCHAR) AS t FROM patients WHERE email IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'insurance_provider' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(insurance_provider)) / count(*), 2) END AS null_percentage, count(DISTINCT insurance_provider) AS distinct_count, CAST(min(insurance_provider) AS VARCHAR) AS min_value, CAST(max(insurance_provider) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT insurance_provider AS v, CAST(insurance_provider AS VARCHAR) AS t FROM patients WHERE insurance_provider IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'insurance_id' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(insurance_id)) / count(*), 2) END AS null_percentage, count(DISTINCT insurance_id) AS distinct_count, CAST(min(insurance_id) AS VARCHAR) AS min_value, CAST(max(insurance_id) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT insurance_id AS v, CAST(insurance_id AS VARCHAR) AS t FROM patients WHERE insurance_id IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'primary_doctor_id' AS column_name, 'bigint' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(primary_doctor_id)) / count(*), 2) END AS null_percentage, count(DISTINCT primary_doctor_id) AS distinct_count, CAST(min(primary_doctor_id) AS VARCHAR) AS min_value, CAST(max(primary_doctor_id) AS VARCHAR) AS max_value, CAST(avg(primary_doctor_id) AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT primary_doctor_id AS v, CAST(primary_doctor_id AS VARCHAR) AS t FROM patients WHERE primary_doctor_id IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'registration_date' AS column_name, 'timestamp' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(registration_date)) / count(*), 2) END AS null_percentage, count(DISTINCT registration_date) AS distinct_count, strftime(min(registration_date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(registration_date), '%Y-%m-%d %H:%M:%S') AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT registration_date AS v, strftime(registration_date, '%Y-%m-%d %H:%M:%S') AS t FROM patients WHERE registration_date IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'status' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(status)) / count(*), 2) END AS null_percentage, count(DISTINCT status) AS distinct_count, CAST(min(status) AS VARCHAR) AS min_value, CAST(max(status) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT status AS v, CAST(status AS VARCHAR) AS t FROM patients WHERE status IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
UNION ALL
SELECT 'blood_type' AS column_name, 'string' AS data_type, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * (count(*) - count(blood_type)) / count(*), 2) END AS null_percentage, count(DISTINCT blood_type) AS distinct_count, CAST(min(blood_type) AS VARCHAR) AS min_value, CAST(max(blood_type) AS VARCHAR) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, (SELECT coalesce(list(t ORDER BY v), []) FROM (SELECT DISTINCT blood_type AS v, CAST(blood_type AS VARCHAR) AS t FROM patients WHERE blood_type IS NOT NULL ORDER BY v LIMIT 5)) AS sample_values FROM patients
) ORDER BY column_name
