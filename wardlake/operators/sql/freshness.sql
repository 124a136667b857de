SELECT 'encounters' AS table_name, 'encounter_date' AS column_name, max(encounter_date) AS latest, CASE WHEN max(encounter_date) IS NULL THEN 0.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(encounter_date))) / 3600000000.0 <= 750 THEN 1.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(encounter_date))) / 3600000000.0 >= 2250 THEN 0.0 ELSE round(1 - ((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(encounter_date))) / 3600000000.0 - 750) / 1500, 6) END AS score FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'diagnosis_date' AS column_name, max(diagnosis_date) AS latest, CASE WHEN max(diagnosis_date) IS NULL THEN 0.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(diagnosis_date))) / 3600000000.0 <= 750 THEN 1.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(diagnosis_date))) / 3600000000.0 >= 2250 THEN 0.0 ELSE round(1 - ((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(diagnosis_date))) / 3600000000.0 - 750) / 1500, 6) END AS score FROM diagnoses
UNION ALL
SELECT 'lab_results' AS table_name, 'test_date' AS column_name, max(test_date) AS latest, CASE WHEN max(test_date) IS NULL THEN 0.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(test_date))) / 3600000000.0 <= 750 THEN 1.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(test_date))) / 3600000000.0 >= 2250 THEN 0.0 ELSE round(1 - ((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(test_date))) / 3600000000.0 - 750) / 1500, 6) END AS score FROM lab_results
UNION ALL
SELECT 'prescriptions' AS table_name, 'prescription_date' AS column_name, max(prescription_date) AS latest, CASE WHEN max(prescription_date) IS NULL THEN 0.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(prescription_date))) / 3600000000.0 <= 750 THEN 1.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(prescription_date))) / 3600000000.0 >= 2250 THEN 0.0 ELSE round(1 - ((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(prescription_date))) / 3600000000.0 - 750) / 1500, 6) END AS score FROM prescriptions
UNION ALL
SELECT 'billing' AS table_name, 'billing_date' AS column_name, max(billing_date) AS latest, CASE WHEN max(billing_date) IS NULL THEN 0.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(billing_date))) / 3600000000.0 <= 750 THEN 1.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(billing_date))) / 3600000000.0 >= 2250 THEN 0.0 ELSE round(1 - ((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(billing_date))) / 3600000000.0 - 750) / 1500, 6) END AS score FROM billing
UNION ALL
SELECT 'insurance_claims' AS table_name, 'claim_date' AS column_name, max(claim_date) AS latest, CASE WHEN max(claim_date) IS NULL THEN 0.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(claim_date))) / 3600000000.0 <= 750 THEN 1.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(claim_date))) / 3600000000.0 >= 2250 THEN 0.0 ELSE round(1 - ((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(claim_date))) / 3600000000.0 - 750) / 1500, 6) END AS score FROM insurance_claims
UNION ALL
SELECT 'payments' AS table_name, 'payment_date' AS column_name, max(payment_date) AS latest, CASE WHEN max(payment_date) IS NULL THEN 0.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(payment_date))) / 3600000000.0 <= 750 THEN 1.0 WHEN (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(payment_date))) / 3600000000.0 >= 2250 THEN 0.0 ELSE round(1 - ((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(max(payment_date))) / 3600000000.0 - 750) / 1500, 6) END AS score FROM payments
