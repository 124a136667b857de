WITH s AS (
  SELECT appointment_date, status,
         CASE WHEN regexp_full_match(trim(appointment_time), '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(substr(trim(appointment_time), 1, 2) AS INTEGER) ELSE 0 END AS h
  FROM appointments WHERE appointment_date IS NOT NULL
)
SELECT CAST(dayofweek(appointment_date) + 1 AS INTEGER) AS appointment_day_of_week, h AS appointment_hour,
       count(*) AS appointments,
       round(count(*) FILTER (WHERE lower(status) IN ('no_show', 'no-show', 'noshow', 'missed')) / count(*), 4) AS no_show_rate,
       round(count(*) FILTER (WHERE lower(status) IN ('cancelled', 'canceled')) / count(*), 4) AS cancellation_rate,
       round(count(*) FILTER (WHERE lower(status) IN ('completed', 'done', 'finished')) / count(*), 4) AS completion_rate
FROM s GROUP BY 1, 2
