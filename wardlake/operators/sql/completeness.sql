SELECT 'doctors' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(doctor_id) + count(*) FILTER (WHERE first_name IS NOT NULL AND first_name != '') + count(*) FILTER (WHERE last_name IS NOT NULL AND last_name != '') + count(*) FILTER (WHERE specialty IS NOT NULL AND specialty != '') + count(department_id) + count(*) FILTER (WHERE email IS NOT NULL AND email != '') + count(*) FILTER (WHERE phone IS NOT NULL AND phone != '') + count(*) FILTER (WHERE license_number IS NOT NULL AND license_number != '') + count(hire_date) + count(*) FILTER (WHERE status IS NOT NULL AND status != '')) / (count(*) * 10.0), 6) END AS score FROM doctors
UNION ALL
SELECT 'patients' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(patient_id) + count(*) FILTER (WHERE first_name IS NOT NULL AND first_name != '') + count(*) FILTER (WHERE last_name IS NOT NULL AND last_name != '') + count(date_of_birth) + count(*) FILTER (WHERE gender IS NOT NULL AND gender != '') + count(*) FILTER (WHERE race IS NOT NULL AND race != '') + count(*) FILTER (WHERE ethnicity IS NOT NULL AND ethnicity != '') + count(*) FILTER (WHERE address IS NOT NULL AND address != '') + count(*) FILTER (WHERE city IS NOT NULL AND city != '') + count(*) FILTER (WHERE state IS NOT NULL AND state != '') + count(*) FILTER (WHERE zip_code IS NOT NULL AND zip_code != '') + count(*) FILTER (WHERE phone IS NOT NULL AND phone != '') + count(*) FILTER (WHERE email IS NOT NULL AND email != '') + count(*) FILTER (WHERE insurance_provider IS NOT NULL AND insurance_provider != '') + count(*) FILTER (WHERE insurance_id IS NOT NULL AND insurance_id != '') + count(primary_doctor_id) + count(registration_date) + count(*) FILTER (WHERE status IS NOT NULL AND status != '') + count(*) FILTER (WHERE blood_type IS NOT NULL AND blood_type != '')) / (count(*) * 19.0), 6) END AS score FROM patients
UNION ALL
SELECT 'encounters' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(encounter_id) + count(patient_id) + count(*) FILTER (WHERE encounter_type IS NOT NULL AND encounter_type != '') + count(encounter_date) + count(discharge_date) + count(department_id) + count(doctor_id) + count(*) FILTER (WHERE admission_source IS NOT NULL AND admission_source != '') + count(*) FILTER (WHERE discharge_disposition IS NOT NULL AND discharge_disposition != '') + count(*) FILTER (WHERE primary_diagnosis_code IS NOT NULL AND primary_diagnosis_code != '') + count(*) FILTER (WHERE status IS NOT NULL AND status != '')) / (count(*) * 11.0), 6) END AS score FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(diagnosis_id) + count(encounter_id) + count(patient_id) + count(*) FILTER (WHERE diagnosis_code IS NOT NULL AND diagnosis_code != '') + count(*) FILTER (WHERE diagnosis_description IS NOT NULL AND diagnosis_description != '') + count(*) FILTER (WHERE diagnosis_type IS NOT NULL AND diagnosis_type != '') + count(diagnosis_rank) + count(diagnosed_by) + count(diagnosis_date)) / (count(*) * 9.0), 6) END AS score FROM diagnoses
UNION ALL
SELECT 'procedures' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(procedure_id) + count(encounter_id) + count(patient_id) + count(*) FILTER (WHERE procedure_code IS NOT NULL AND procedure_code != '') + count(*) FILTER (WHERE description IS NOT NULL AND description != '') + count(procedure_date) + count(performing_doctor_id) + count(department_id) + count(*) FILTER (WHERE status IS NOT NULL AND status != '') + count(*) FILTER (WHERE notes IS NOT NULL AND notes != '')) / (count(*) * 10.0), 6) END AS score FROM procedures
UNION ALL
SELECT 'lab_results' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(lab_result_id) + count(encounter_id) + count(patient_id) + count(*) FILTER (WHERE test_name IS NOT NULL AND test_name != '') + count(*) FILTER (WHERE test_code IS NOT NULL AND test_code != '') + count(*) FILTER (WHERE result_value IS NOT NULL AND result_value != '') + count(*) FILTER (WHERE result_unit IS NOT NULL AND result_unit != '') + count(normal_range_low) + count(normal_range_high) + count(*) FILTER (WHERE abnormal_flag IS NOT NULL AND abnormal_flag != '') + count(ordering_doctor_id) + count(test_date) + count(*) FILTER (WHERE status IS NOT NULL AND status != '')) / (count(*) * 13.0), 6) END AS score FROM lab_results
UNION ALL
SELECT 'prescriptions' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(prescription_id) + count(encounter_id) + count(patient_id) + count(doctor_id) + count(*) FILTER (WHERE medication_name IS NOT NULL AND medication_name != '') + count(*) FILTER (WHERE dosage IS NOT NULL AND dosage != '') + count(*) FILTER (WHERE frequency IS NOT NULL AND frequency != '') + count(*) FILTER (WHERE route IS NOT NULL AND route != '') + count(start_date) + count(end_date) + count(refills) + count(*) FILTER (WHERE status IS NOT NULL AND status != '') + count(prescription_date)) / (count(*) * 13.0), 6) END AS score FROM prescriptions
UNION ALL
SELECT 'appointments' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(appointment_id) + count(patient_id) + count(doctor_id) + count(department_id) + count(appointment_date) + count(*) FILTER (WHERE appointment_time IS NOT NULL AND appointment_time != '') + count(duration_minutes) + count(*) FILTER (WHERE appointment_type IS NOT NULL AND appointment_type != '') + count(*) FILTER (WHERE status IS NOT NULL AND status != '') + count(check_in_time) + count(*) FILTER (WHERE notes IS NOT NULL AND notes != '')) / (count(*) * 11.0), 6) END AS score FROM appointments
UNION ALL
SELECT 'billing' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(billing_id) + count(encounter_id) + count(patient_id) + count(total_amount) + count(insurance_paid) + count(patient_responsibility) + count(billing_date) + count(due_date) + count(*) FILTER (WHERE status IS NOT NULL AND status != '') + count(*) FILTER (WHERE billing_code IS NOT NULL AND billing_code != '') + count(department_id) + count(service_date)) / (count(*) * 12.0), 6) END AS score FROM billing
UNION ALL
SELECT 'insurance_claims' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(claim_id) + count(billing_id) + count(patient_id) + count(*) FILTER (WHERE insurance_provider IS NOT NULL AND insurance_provider != '') + count(claim_amount) + count(coverage_amount) + count(claim_date) + count(adjudication_date) + count(*) FILTER (WHERE claim_status IS NOT NULL AND claim_status != '') + count(*) FILTER (WHERE denial_reason IS NOT NULL AND denial_reason != '') + count(*) FILTER (WHERE claim_type IS NOT NULL AND claim_type != '') + count(submitted_date)) / (count(*) * 12.0), 6) END AS score FROM insurance_claims
UNION ALL
SELECT 'payments' AS table_name, CASE WHEN count(*) = 0 THEN 1.0 ELSE round((count(payment_id) + count(billing_id) + count(patient_id) + count(amount) + count(payment_date) + count(*) FILTER (WHERE payment_method IS NOT NULL AND payment_method != '') + count(*) FILTER (WHERE payment_source IS NOT NULL AND payment_source != '') + count(*) FILTER (WHERE transaction_id IS NOT NULL AND transaction_id != '') + count(*) FILTER (WHERE status IS NOT NULL AND status != '')) / (count(*) * 9.0), 6) END AS score FROM payments
