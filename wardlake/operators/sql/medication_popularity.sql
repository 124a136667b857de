SELECT medication_name, count(*) AS global_prescription_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, medication_name ASC NULLS FIRST) AS INTEGER) AS medication_popularity_rank
FROM prescriptions GROUP BY medication_name
