WITH v AS (
  SELECT e.*, p.first_name, p.last_name, p.gender, p.date_of_birth,
         coalesce(date_diff('day', CAST(lag(e.discharge_date) OVER w AS DATE), CAST(e.encounter_date AS DATE)) <= 30, false) AS is_readmission
  FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
  WINDOW w AS (PARTITION BY e.patient_id ORDER BY e.encounter_date ASC NULLS FIRST, e.encounter_id ASC NULLS FIRST)
), pd AS (
  SELECT encounter_id, diagnosis_code AS primary_diagnosis_code, diagnosis_description AS primary_diagnosis_description
  FROM (SELECT encounter_id, diagnosis_code, diagnosis_description,
               row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_date ASC NULLS LAST,
                 diagnosis_rank ASC NULLS LAST, diagnosis_code ASC NULLS LAST, diagnosis_description ASC NULLS LAST) AS k
        FROM diagnoses WHERE encounter_id IS NOT NULL)
  WHERE k = 1
), d AS (
  SELECT encounter_id, count(*) AS n,
         list_sort(list_distinct(list(diagnosis_code) FILTER (WHERE diagnosis_code IS NOT NULL))) AS codes
  FROM diagnoses GROUP BY encounter_id
), pr AS (
  SELECT encounter_id, count(*) AS n,
         list_sort(list_distinct(list(procedure_code) FILTER (WHERE procedure_code IS NOT NULL))) AS codes
  FROM procedures GROUP BY encounter_id
)
SELECT v.encounter_id, v.patient_id, v.first_name, v.last_name, v.gender, v.date_of_birth,
       v.encounter_date, v.discharge_date, v.encounter_type, v.department_id, v.doctor_id,
       pd.primary_diagnosis_code, pd.primary_diagnosis_description,
       coalesce(d.n, 0) AS diagnosis_count,
       CASE WHEN d.n IS NULL THEN NULL ELSE coalesce(d.codes, []) END AS all_diagnosis_codes,
       coalesce(pr.n, 0) AS procedure_count,
       CASE WHEN pr.n IS NULL THEN NULL ELSE coalesce(pr.codes, []) END AS all_procedure_codes,
       CAST(date_diff('day', CAST(v.encounter_date AS DATE), CAST(v.discharge_date AS DATE)) AS INTEGER) AS length_of_stay_days,
       CAST(floor(date_diff('day', CAST(v.date_of_birth AS DATE), CAST(v.encounter_date AS DATE)) / 365.25) AS INTEGER) AS age_at_visit,
       v.is_readmission
FROM v
LEFT JOIN pd ON v.encounter_id = pd.encounter_id
LEFT JOIN d ON v.encounter_id = d.encounter_id
LEFT JOIN pr ON v.encounter_id = pr.encounter_id
WHERE v.encounter_id IS NOT NULL AND v.patient_id IS NOT NULL AND v.encounter_date IS NOT NULL
