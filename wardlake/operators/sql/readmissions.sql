SELECT encounter_id, patient_id, encounter_date,
       coalesce(date_diff('day', CAST(prev_discharge AS DATE), CAST(encounter_date AS DATE)) <= 30, false) AS is_readmission
FROM (
  SELECT e.encounter_id, e.patient_id, e.encounter_date,
         lag(e.discharge_date) OVER (PARTITION BY e.patient_id ORDER BY e.encounter_date ASC NULLS FIRST,
                                     e.encounter_id ASC NULLS FIRST) AS prev_discharge
  FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
)
