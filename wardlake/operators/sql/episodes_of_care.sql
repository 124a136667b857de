WITH r AS (
  SELECT e.encounter_id, e.patient_id, e.encounter_date, e.discharge_date,
         coalesce(date_diff('day', CAST(lag(e.discharge_date) OVER w AS DATE), CAST(e.encounter_date AS DATE)) <= 30, false) AS is_readmission,
         row_number() OVER w AS pos
  FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
  WINDOW w AS (PARTITION BY e.patient_id ORDER BY e.encounter_date ASC NULLS FIRST, e.encounter_id ASC NULLS FIRST)
), n AS (
  SELECT *, CAST(sum(CASE WHEN is_readmission THEN 0 ELSE 1 END) OVER (PARTITION BY patient_id ORDER BY pos) AS INTEGER) AS episode_no,
         NOT is_readmission AS first_row FROM r
)
SELECT patient_id, episode_no, max(encounter_id) FILTER (WHERE first_row) AS first_encounter_id,
       min(encounter_date) AS first_encounter_date, max(discharge_date) AS last_discharge_date,
       count(*) AS encounter_count
FROM n GROUP BY patient_id, episode_no
