SELECT patient_id, substr(zip_code, 1, 3) || '00' AS zip_code FROM patients
