WITH v AS (
  SELECT e.encounter_id, e.patient_id, e.encounter_date, e.discharge_date,
         coalesce(date_diff('day', CAST(lag(e.discharge_date) OVER w AS DATE), CAST(e.encounter_date AS DATE)) <= 30, false) AS is_readmission,
         row_number() OVER w AS pos
  FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
  WINDOW w AS (PARTITION BY e.patient_id ORDER BY e.encounter_date ASC NULLS FIRST, e.encounter_id ASC NULLS FIRST)
), n AS (
  SELECT *, coalesce(lead(is_readmission) OVER (PARTITION BY patient_id ORDER BY pos), false) AS readmitted FROM v
), pd AS (
  SELECT encounter_id, diagnosis_code AS code FROM (
    SELECT encounter_id, diagnosis_code, row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_date ASC NULLS LAST,
           diagnosis_rank ASC NULLS LAST, diagnosis_code ASC NULLS LAST, diagnosis_description ASC NULLS LAST) AS k
    FROM diagnoses WHERE encounter_id IS NOT NULL) WHERE k = 1
)
SELECT pd.code AS primary_diagnosis_code, count(*) AS encounters, count(*) FILTER (WHERE readmitted) AS readmitted,
       round(count(*) FILTER (WHERE readmitted) / count(*), 4) AS readmission_rate,
       avg(date_diff('day', CAST(encounter_date AS DATE), CAST(discharge_date AS DATE))) AS avg_length_of_stay_days
FROM n LEFT JOIN pd ON n.encounter_id = pd.encounter_id
WHERE n.encounter_id IS NOT NULL AND n.encounter_date IS NOT NULL
GROUP BY pd.code
