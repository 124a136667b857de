WITH d AS (
  SELECT encounter_id, count(*) AS diagnosis_count,
         list_sort(list_distinct(list(diagnosis_code) FILTER (WHERE diagnosis_code IS NOT NULL))) AS all_diagnosis_codes
  FROM diagnoses WHERE encounter_id IS NOT NULL GROUP BY encounter_id
), p AS (
  SELECT encounter_id, count(*) AS procedure_count,
         list_sort(list_distinct(list(procedure_code) FILTER (WHERE procedure_code IS NOT NULL))) AS all_procedure_codes
  FROM procedures WHERE encounter_id IS NOT NULL GROUP BY encounter_id
)
SELECT coalesce(d.encounter_id, p.encounter_id) AS encounter_id,
       coalesce(d.diagnosis_count, 0) AS diagnosis_count,
       CASE WHEN d.encounter_id IS NULL THEN NULL ELSE coalesce(d.all_diagnosis_codes, []) END AS all_diagnosis_codes,
       coalesce(p.procedure_count, 0) AS procedure_count,
       CASE WHEN p.encounter_id IS NULL THEN NULL ELSE coalesce(p.all_procedure_codes, []) END AS all_procedure_codes
FROM d FULL OUTER JOIN p ON d.encounter_id = p.encounter_id
