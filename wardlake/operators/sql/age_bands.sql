WITH a AS (SELECT patient_id, CAST(floor(date_diff('day', CAST(date_of_birth AS DATE), DATE '2025-01-15') / 365.25) AS INTEGER) AS age FROM patients)
SELECT patient_id, age, CASE WHEN age IS NULL THEN NULL WHEN age >= 90 THEN '90+' ELSE CAST(CAST(trunc(age / 5) AS INTEGER) * 5 AS VARCHAR) || '-' || CAST(CAST(trunc(age / 5) AS INTEGER) * 5 + 4 AS VARCHAR) END AS age_group FROM a
