WITH s AS (
  SELECT status, CASE WHEN appointment_date IS NULL THEN NULL
              WHEN regexp_full_match(trim(appointment_time), '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(substr(trim(appointment_time), 1, 2) AS INTEGER) ELSE 0 END AS h
  FROM appointments
)
SELECT h AS appointment_hour, count(*) AS appointments_in_hour,
       avg(CASE WHEN coalesce(lower(status) IN ('no_show', 'no-show', 'noshow', 'missed'), false) THEN 1.0 ELSE 0.0 END) AS hourly_no_show_rate
FROM s GROUP BY h
