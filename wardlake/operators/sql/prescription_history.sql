WITH k AS (SELECT r.* FROM prescriptions r JOIN patients p ON r.patient_id = p.patient_id)
SELECT prescription_id, patient_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY prescription_date ASC NULLS FIRST, prescription_id) AS INTEGER) AS patient_prescription_seq,
       count(*) OVER (PARTITION BY patient_id) AS total_patient_prescriptions,
       (SELECT count(DISTINCT medication_name) FROM prescriptions q WHERE q.patient_id = k.patient_id) AS unique_medications_per_patient,
       CAST(date_diff('day', CAST(start_date AS DATE), CAST(end_date AS DATE)) AS INTEGER) AS medication_duration_days,
       (end_date IS NULL OR end_date >= TIMESTAMPTZ '2025-01-15 00:00:00+00') AS is_active
FROM k
