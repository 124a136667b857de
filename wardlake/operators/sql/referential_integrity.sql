SELECT 'encounters.patient_id->patients.patient_id' AS "check", CASE WHEN count(patient_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.patient_id IN (SELECT patient_id FROM patients)) / count(patient_id), 6) END AS score, (SELECT count(DISTINCT patient_id) FROM encounters WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS orphan_keys FROM encounters x
UNION ALL
SELECT 'encounters.doctor_id->doctors.doctor_id' AS "check", CASE WHEN count(doctor_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.doctor_id IN (SELECT doctor_id FROM doctors)) / count(doctor_id), 6) END AS score, (SELECT count(DISTINCT doctor_id) FROM encounters WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)) AS orphan_keys FROM encounters x
UNION ALL
SELECT 'diagnoses.encounter_id->encounters.encounter_id' AS "check", CASE WHEN count(encounter_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.encounter_id IN (SELECT encounter_id FROM encounters)) / count(encounter_id), 6) END AS score, (SELECT count(DISTINCT encounter_id) FROM diagnoses WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS orphan_keys FROM diagnoses x
UNION ALL
SELECT 'lab_results.patient_id->patients.patient_id' AS "check", CASE WHEN count(patient_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.patient_id IN (SELECT patient_id FROM patients)) / count(patient_id), 6) END AS score, (SELECT count(DISTINCT patient_id) FROM lab_results WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS orphan_keys FROM lab_results x
UNION ALL
SELECT 'prescriptions.doctor_id->doctors.doctor_id' AS "check", CASE WHEN count(doctor_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.doctor_id IN (SELECT doctor_id FROM doctors)) / count(doctor_id), 6) END AS score, (SELECT count(DISTINCT doctor_id) FROM prescriptions WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)) AS orphan_keys FROM prescriptions x
UNION ALL
SELECT 'appointments.patient_id->patients.patient_id' AS "check", CASE WHEN count(patient_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.patient_id IN (SELECT patient_id FROM patients)) / count(patient_id), 6) END AS score, (SELECT count(DISTINCT patient_id) FROM appointments WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS orphan_keys FROM appointments x
UNION ALL
SELECT 'billing.encounter_id->encounters.encounter_id' AS "check", CASE WHEN count(encounter_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.encounter_id IN (SELECT encounter_id FROM encounters)) / count(encounter_id), 6) END AS score, (SELECT count(DISTINCT encounter_id) FROM billing WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS orphan_keys FROM billing x
UNION ALL
SELECT 'insurance_claims.billing_id->billing.billing_id' AS "check", CASE WHEN count(billing_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.billing_id IN (SELECT billing_id FROM billing)) / count(billing_id), 6) END AS score, (SELECT count(DISTINCT billing_id) FROM insurance_claims WHERE billing_id IS NOT NULL AND billing_id NOT IN (SELECT billing_id FROM billing WHERE billing_id IS NOT NULL)) AS orphan_keys FROM insurance_claims x
UNION ALL
SELECT 'payments.billing_id->billing.billing_id' AS "check", CASE WHEN count(billing_id) = 0 THEN 1.0 ELSE round(count(*) FILTER (WHERE x.billing_id IN (SELECT billing_id FROM billing)) / count(billing_id), 6) END AS score, (SELECT count(DISTINCT billing_id) FROM payments WHERE billing_id IS NOT NULL AND billing_id NOT IN (SELECT billing_id FROM billing WHERE billing_id IS NOT NULL)) AS orphan_keys FROM payments x
