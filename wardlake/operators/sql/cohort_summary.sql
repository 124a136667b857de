WITH p AS (SELECT patient_id, gender, zip_code, blood_type, CAST(floor(date_diff('day', CAST(date_of_birth AS DATE), DATE '2025-01-15') / 365.25) AS INTEGER) AS age FROM patients),
e AS (
  SELECT patient_id, count(*) AS n, count(DISTINCT encounter_type) AS types, min(encounter_date) AS f, max(encounter_date) AS l,
         avg(date_diff('day', CAST(encounter_date AS DATE), CAST(discharge_date AS DATE))) AS stay
  FROM encounters WHERE patient_id IS NOT NULL GROUP BY patient_id
), lb AS (
  SELECT patient_id, count(*) AS n, count(DISTINCT test_name) AS tests, min(test_date) AS f, max(test_date) AS l
  FROM lab_results WHERE patient_id IS NOT NULL GROUP BY patient_id
), d AS (
  SELECT patient_id, count(DISTINCT diagnosis_code) AS u, count(*) AS n,
         coalesce(list_sort(list_distinct(list(diagnosis_code) FILTER (WHERE diagnosis_code IS NOT NULL))), []) AS codes
  FROM diagnoses WHERE patient_id IS NOT NULL GROUP BY patient_id
), c AS (
  SELECT sha256(CAST(p.patient_id AS VARCHAR)) AS patient_id, p.gender, CASE WHEN age IS NULL THEN NULL WHEN age >= 90 THEN '90+' ELSE CAST(CAST(trunc(age / 5) AS INTEGER) * 5 AS VARCHAR) || '-' || CAST(CAST(trunc(age / 5) AS INTEGER) * 5 + 4 AS VARCHAR) END AS age_group,
         substr(p.zip_code, 1, 3) || '00' AS zip_code, p.blood_type,
         coalesce(e.n, 0) AS total_encounters, coalesce(e.types, 0) AS unique_encounter_types,
         CAST(CAST(e.f AS DATE) - INTERVAL 30 DAY AS DATE) AS first_encounter_date,
         CAST(CAST(e.l AS DATE) - INTERVAL 30 DAY AS DATE) AS last_encounter_date,
         e.stay AS avg_length_of_stay,
         coalesce(lb.n, 0) AS total_lab_tests, coalesce(lb.tests, 0) AS unique_lab_tests,
         CAST(CAST(lb.f AS DATE) - INTERVAL 30 DAY AS DATE) AS first_lab_date,
         CAST(CAST(lb.l AS DATE) - INTERVAL 30 DAY AS DATE) AS last_lab_date,
         coalesce(d.u, 0) AS unique_diagnoses, coalesce(d.n, 0) AS total_diagnosis_records, d.codes AS diagnosis_codes
  FROM p LEFT JOIN e ON p.patient_id = e.patient_id LEFT JOIN lb ON p.patient_id = lb.patient_id
         LEFT JOIN d ON p.patient_id = d.patient_id
)
SELECT count(*) AS total_patients, count(DISTINCT age_group) AS age_groups,
       avg(total_encounters) AS avg_encounters, avg(unique_diagnoses) AS avg_diagnoses
FROM c
