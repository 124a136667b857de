WITH a AS (SELECT patient_id, gender, CAST(floor(date_diff('day', CAST(date_of_birth AS DATE), DATE '2025-01-15') / 365.25) AS INTEGER) AS age FROM patients),
b AS (SELECT patient_id, gender, CASE WHEN age IS NULL THEN NULL WHEN age >= 90 THEN '90+' ELSE CAST(CAST(trunc(age / 5) AS INTEGER) * 5 AS VARCHAR) || '-' || CAST(CAST(trunc(age / 5) AS INTEGER) * 5 + 4 AS VARCHAR) END AS age_group FROM a),
d AS (SELECT patient_id, count(DISTINCT diagnosis_code) AS n FROM diagnoses WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT age_group, gender, count(*) AS patient_count, avg(coalesce(n, 0)) AS avg_diagnoses_per_patient,
       max(coalesce(n, 0)) AS max_diagnoses_per_patient
FROM b LEFT JOIN d ON b.patient_id = d.patient_id GROUP BY age_group, gender
