WITH a AS (
  SELECT doctor_id, count(*) AS total_appointments,
         count(*) FILTER (WHERE lower(status) IN ('completed', 'done', 'finished')) AS completed_count,
         count(*) FILTER (WHERE lower(status) IN ('no_show', 'no-show', 'noshow', 'missed')) AS no_show_count,
         count(*) FILTER (WHERE lower(status) IN ('cancelled', 'canceled')) AS cancelled_count
  FROM appointments GROUP BY doctor_id
)
SELECT a.doctor_id, d.first_name AS doctor_first_name, d.last_name AS doctor_last_name,
       d.specialty AS doctor_specialty, d.department_id, total_appointments, completed_count, no_show_count,
       cancelled_count, round(no_show_count / total_appointments, 4) AS no_show_rate,
       round(cancelled_count / total_appointments, 4) AS cancellation_rate,
       round(completed_count / total_appointments, 4) AS completion_rate,
       CAST(row_number() OVER (ORDER BY total_appointments DESC, a.doctor_id ASC NULLS FIRST) AS INTEGER) AS doctor_volume_rank
FROM a LEFT JOIN doctors d ON a.doctor_id = d.doctor_id
