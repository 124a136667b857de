WITH a AS (SELECT patient_id, gender, CAST(floor(date_diff('day', CAST(date_of_birth AS DATE), DATE '2025-01-15') / 365.25) AS INTEGER) AS age FROM patients),
b AS (SELECT patient_id, gender, CASE WHEN age IS NULL THEN NULL WHEN age >= 90 THEN '90+' ELSE CAST(CAST(trunc(age / 5) AS INTEGER) * 5 AS VARCHAR) || '-' || CAST(CAST(trunc(age / 5) AS INTEGER) * 5 + 4 AS VARCHAR) END AS age_group FROM a)
SELECT b.age_group, b.gender, x.diagnosis_code, x.diagnosis_description,
       count(DISTINCT x.patient_id) AS affected_patients, count(*) AS total_occurrences
FROM diagnoses x JOIN b ON x.patient_id = b.patient_id
GROUP BY b.age_group, b.gender, x.diagnosis_code, x.diagnosis_description
