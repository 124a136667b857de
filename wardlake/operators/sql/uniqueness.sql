SELECT 'doctors' AS table_name, 'doctor_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT doctor_id) + max(CASE WHEN doctor_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM doctors
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'encounter_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT encounter_id) + max(CASE WHEN encounter_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'diagnosis_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT diagnosis_id) + max(CASE WHEN diagnosis_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM diagnoses
UNION ALL
SELECT 'procedures' AS table_name, 'procedure_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT procedure_id) + max(CASE WHEN procedure_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM procedures
UNION ALL
SELECT 'lab_results' AS table_name, 'lab_result_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT lab_result_id) + max(CASE WHEN lab_result_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM lab_results
UNION ALL
SELECT 'prescriptions' AS table_name, 'prescription_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT prescription_id) + max(CASE WHEN prescription_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM prescriptions
UNION ALL
SELECT 'appointments' AS table_name, 'appointment_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT appointment_id) + max(CASE WHEN appointment_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM appointments
UNION ALL
SELECT 'billing' AS table_name, 'billing_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT billing_id) + max(CASE WHEN billing_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM billing
UNION ALL
SELECT 'insurance_claims' AS table_name, 'claim_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT claim_id) + max(CASE WHEN claim_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM insurance_claims
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS key_column, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(DISTINCT payment_id) + max(CASE WHEN payment_id IS NULL THEN 1 ELSE 0 END)) / count(*), 6) END AS score FROM payments
