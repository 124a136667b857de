SELECT appointment_id, patient_id, doctor_id, department_id,
       CASE WHEN appointment_date IS NULL THEN NULL ELSE
         CAST(appointment_date AS TIMESTAMP) + CASE WHEN regexp_full_match(trim(appointment_time), '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
           THEN to_seconds(CAST(substr(trim(appointment_time), 1, 2) AS INTEGER) * 3600 + CAST(substr(trim(appointment_time), 4, 2) AS INTEGER) * 60
                + CASE WHEN length(trim(appointment_time)) = 8 THEN CAST(substr(trim(appointment_time), 7, 2) AS INTEGER) ELSE 0 END)
           ELSE to_seconds(0) END END AS appointment_date,
       appointment_time, duration_minutes, appointment_type, status, check_in_time, notes
FROM appointments
