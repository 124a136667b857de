WITH e AS (
  SELECT doctor_id, count(DISTINCT patient_id) AS upc, count(*) AS te, min(encounter_date) AS fe,
         max(encounter_date) AS le, count(DISTINCT encounter_type) AS etc
  FROM encounters GROUP BY doctor_id
), a AS (
  SELECT doctor_id, count(*) AS ta,
         avg(CASE WHEN coalesce(lower(status) IN ('no_show', 'no-show', 'noshow', 'missed'), false) THEN 1.0 ELSE 0.0 END) AS ns,
         avg(CASE WHEN coalesce(lower(status) IN ('completed', 'done'), false) THEN 1.0 ELSE 0.0 END) AS cp
  FROM appointments GROUP BY doctor_id
)
SELECT d.doctor_id,
       CASE WHEN d.first_name IS NOT NULL AND d.last_name IS NOT NULL THEN 'Dr. ' || d.first_name || ' ' || d.last_name END AS provider_display_name,
       d.first_name, d.last_name, d.specialty, d.department_id, CAST(NULL AS VARCHAR) AS department_name, d.hire_date,
       round(date_diff('day', CAST(d.hire_date AS DATE), DATE '2025-01-15') / 365.25, 1) AS years_of_service,
       (e.le IS NULL OR date_diff('day', CAST(e.le AS DATE), DATE '2025-01-15') <= 365) AS is_active,
       coalesce(e.upc, 0) AS unique_patient_count, coalesce(e.te, 0) AS total_encounters,
       coalesce(a.ta, 0) AS total_appointments, round(a.ns, 4) AS no_show_rate, round(a.cp, 4) AS completion_rate,
       e.fe AS first_encounter_date, e.le AS last_encounter_date, e.etc AS encounter_type_count
FROM doctors d LEFT JOIN e ON d.doctor_id = e.doctor_id LEFT JOIN a ON d.doctor_id = a.doctor_id
