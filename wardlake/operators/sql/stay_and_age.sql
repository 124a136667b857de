SELECT e.encounter_id, e.patient_id,
       CAST(date_diff('day', CAST(e.encounter_date AS DATE), CAST(e.discharge_date AS DATE)) AS INTEGER) AS length_of_stay_days,
       CAST(floor(date_diff('day', CAST(p.date_of_birth AS DATE), CAST(e.encounter_date AS DATE)) / 365.25) AS INTEGER) AS age_at_visit
FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
