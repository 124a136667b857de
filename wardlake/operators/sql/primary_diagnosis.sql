SELECT encounter_id, diagnosis_code AS primary_diagnosis_code, diagnosis_description AS primary_diagnosis_description
FROM (
  SELECT encounter_id, diagnosis_code, diagnosis_description,
         row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_date ASC NULLS LAST,
           diagnosis_rank ASC NULLS LAST, diagnosis_code ASC NULLS LAST,
           diagnosis_description ASC NULLS LAST) AS k
  FROM diagnoses WHERE encounter_id IS NOT NULL
) WHERE k = 1
