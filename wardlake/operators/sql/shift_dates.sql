SELECT encounter_id, CAST(CAST(encounter_date AS DATE) - INTERVAL 30 DAY AS DATE) AS encounter_date,
       CAST(CAST(discharge_date AS DATE) - INTERVAL 30 DAY AS DATE) AS discharge_date
FROM encounters
