WITH d AS (SELECT DISTINCT * FROM encounters WHERE encounter_date IS NOT NULL)
SELECT CAST(date_trunc('month', CAST(encounter_date AS DATE)) AS DATE) AS month, encounter_type, department_id,
       count(DISTINCT encounter_id) AS encounters, count(DISTINCT patient_id) AS patients,
       avg(date_diff('day', CAST(encounter_date AS DATE), CAST(discharge_date AS DATE))) AS avg_length_of_stay_days
FROM d GROUP BY ALL
