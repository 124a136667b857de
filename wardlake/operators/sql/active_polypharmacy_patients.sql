SELECT patient_id, count(DISTINCT medication_name) AS active_medications,
       list_sort(list_distinct(list(medication_name))) AS medication_names
FROM prescriptions
WHERE (end_date IS NULL OR end_date >= TIMESTAMPTZ '2025-01-15 00:00:00+00')
  AND patient_id IS NOT NULL AND medication_name IS NOT NULL
GROUP BY patient_id HAVING count(DISTINCT medication_name) >= 5
