SELECT patient_id,
       CASE WHEN length(phone) > 2 THEN repeat('*', length(phone) - 2) || right(phone, 2) ELSE phone END AS phone,
       CASE WHEN length(insurance_id) > 2 THEN repeat('*', length(insurance_id) - 2) || right(insurance_id, 2) ELSE insurance_id END AS insurance_id
FROM patients
