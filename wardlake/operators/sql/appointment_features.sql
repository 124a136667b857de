WITH t AS (
  SELECT *, trim(appointment_time) AS tt FROM appointments
), s AS (
  SELECT *, CASE WHEN regexp_full_match(tt, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                 THEN CAST(substr(tt, 1, 2) AS INTEGER) ELSE 0 END AS h
  FROM t
)
SELECT appointment_id, doctor_id,
       CASE WHEN appointment_date IS NOT NULL THEN h END AS appointment_hour,
       CAST(dayofweek(appointment_date) + 1 AS INTEGER) AS appointment_day_of_week,
       CAST(month(appointment_date) AS INTEGER) AS appointment_month,
       CAST(year(appointment_date) AS INTEGER) AS appointment_year,
       coalesce(lower(status) IN ('no_show', 'no-show', 'noshow', 'missed'), false) AS is_no_show,
       coalesce(lower(status) IN ('cancelled', 'canceled'), false) AS is_cancelled,
       coalesce(lower(status) IN ('completed', 'done', 'finished'), false) AS is_completed
FROM s
