SELECT lab_result_id, test_name,
       coalesce(list_last(list_filter([['glucose','Metabolic'],['hemoglobin','Hematology'],['hba1c','Metabolic'],['cholesterol','Lipid Panel'],['triglyceride','Lipid Panel'],['ldl','Lipid Panel'],['hdl','Lipid Panel'],['creatinine','Renal'],['bun','Renal'],['gfr','Renal'],['alt','Liver'],['ast','Liver'],['bilirubin','Liver'],['albumin','Liver'],['wbc','Hematology'],['rbc','Hematology'],['platelet','Hematology'],['hematocrit','Hematology'],['sodium','Electrolyte'],['potassium','Electrolyte'],['chloride','Electrolyte'],['calcium','Electrolyte'],['magnesium','Electrolyte'],['tsh','Thyroid'],['t3','Thyroid'],['t4','Thyroid'],['troponin','Cardiac'],['bnp','Cardiac'],['ck','Cardiac'],['psa','Oncology'],['cea','Oncology'],['inr','Coagulation'],['ptt','Coagulation'],['pt','Coagulation'],['urinalysis','Urinalysis'],['culture','Microbiology'],['covid','Infectious Disease'],['hiv','Infectious Disease'],['hepatitis','Infectious Disease']], lambda p: contains(lower(test_name), p[1])))[2], 'Other') AS test_category
FROM lab_results
