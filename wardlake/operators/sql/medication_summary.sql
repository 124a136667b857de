WITH k AS (
  SELECT r.*, p.first_name, p.last_name, p.gender, p.date_of_birth
  FROM prescriptions r JOIN patients p ON r.patient_id = p.patient_id
), tot AS (
  SELECT patient_id, count(*) AS n, count(DISTINCT medication_name) AS u FROM k GROUP BY patient_id
), pop AS (
  SELECT medication_name, count(*) AS c,
         CAST(row_number() OVER (ORDER BY count(*) DESC, medication_name ASC NULLS FIRST) AS INTEGER) AS rk
  FROM prescriptions GROUP BY medication_name
)
SELECT k.prescription_id, k.patient_id, k.encounter_id, k.first_name, k.last_name, k.gender,
       CAST(floor(date_diff('day', CAST(k.date_of_birth AS DATE), CAST(k.prescription_date AS DATE)) / 365.25) AS INTEGER) AS age_at_prescription,
       k.medication_name, k.dosage, k.frequency, k.prescription_date, k.start_date, k.end_date,
       CAST(date_diff('day', CAST(k.start_date AS DATE), CAST(k.end_date AS DATE)) AS INTEGER) AS medication_duration_days,
       (k.end_date IS NULL OR k.end_date >= TIMESTAMPTZ '2025-01-15 00:00:00+00') AS is_active,
       k.doctor_id, d.first_name AS doctor_first_name, d.last_name AS doctor_last_name, d.specialty AS doctor_specialty,
       CAST(row_number() OVER (PARTITION BY k.patient_id ORDER BY k.prescription_date ASC NULLS FIRST, k.prescription_id) AS INTEGER) AS patient_prescription_seq,
       tot.n AS total_patient_prescriptions, tot.u AS unique_medications_per_patient,
       pop.c AS global_prescription_count, pop.rk AS medication_popularity_rank
FROM k JOIN tot ON k.patient_id = tot.patient_id
LEFT JOIN doctors d ON k.doctor_id = d.doctor_id
LEFT JOIN pop ON k.medication_name = pop.medication_name
