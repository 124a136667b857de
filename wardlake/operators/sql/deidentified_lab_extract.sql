WITH x AS (
  SELECT l.*, p.gender, p.date_of_birth,
         CASE WHEN regexp_full_match(regexp_extract(l.result_value, '[0-9.]+'), '[0-9]+\.?[0-9]*|\.[0-9]+')
              THEN TRY_CAST(regexp_extract(l.result_value, '[0-9.]+') AS DOUBLE) END AS v
  FROM lab_results l JOIN patients p ON l.patient_id = p.patient_id
), y AS (
  SELECT *, CAST(floor(date_diff('day', CAST(date_of_birth AS DATE), CAST(test_date AS DATE)) / 365.25) AS INTEGER) AS age FROM x
)
SELECT sha256(CAST(patient_id AS VARCHAR)) AS patient_key, sha256(CAST(encounter_id AS VARCHAR)) AS encounter_key,
       gender, CASE WHEN age IS NULL THEN NULL WHEN age >= 90 THEN '90+' ELSE CAST(CAST(trunc(age / 5) AS INTEGER) * 5 AS VARCHAR) || '-' || CAST(CAST(trunc(age / 5) AS INTEGER) * 5 + 4 AS VARCHAR) END AS age_group, test_name,
       coalesce(list_last(list_filter([['glucose','Metabolic'],['hemoglobin','Hematology'],['hba1c','Metabolic'],['cholesterol','Lipid Panel'],['triglyceride','Lipid Panel'],['ldl','Lipid Panel'],['hdl','Lipid Panel'],['creatinine','Renal'],['bun','Renal'],['gfr','Renal'],['alt','Liver'],['ast','Liver'],['bilirubin','Liver'],['albumin','Liver'],['wbc','Hematology'],['rbc','Hematology'],['platelet','Hematology'],['hematocrit','Hematology'],['sodium','Electrolyte'],['potassium','Electrolyte'],['chloride','Electrolyte'],['calcium','Electrolyte'],['magnesium','Electrolyte'],['tsh','Thyroid'],['t3','Thyroid'],['t4','Thyroid'],['troponin','Cardiac'],['bnp','Cardiac'],['ck','Cardiac'],['psa','Oncology'],['cea','Oncology'],['inr','Coagulation'],['ptt','Coagulation'],['pt','Coagulation'],['urinalysis','Urinalysis'],['culture','Microbiology'],['covid','Infectious Disease'],['hiv','Infectious Disease'],['hepatitis','Infectious Disease']], lambda p: contains(lower(test_name), p[1])))[2], 'Other') AS test_category,
       CAST(CAST(test_date AS DATE) - INTERVAL 30 DAY AS DATE) AS test_date, v AS result_numeric, result_unit,
       CASE WHEN v IS NULL THEN 'UNKNOWN'
            WHEN normal_range_low IS NOT NULL AND v < normal_range_low THEN 'LOW'
            WHEN normal_range_high IS NOT NULL AND v > normal_range_high THEN 'HIGH'
            WHEN normal_range_low IS NOT NULL OR normal_range_high IS NOT NULL THEN 'NORMAL'
            ELSE 'UNKNOWN' END AS abnormal_flag,
       coalesce(normal_range_low IS NOT NULL AND normal_range_high IS NOT NULL AND v IS NOT NULL
                AND (v < 0.5 * normal_range_low OR v > 2 * normal_range_high), false) AS is_critical
FROM y
