SELECT patient_id, gender, race, ethnicity, city, state, insurance_provider, primary_doctor_id, registration_date,
       status, blood_type
FROM patients
