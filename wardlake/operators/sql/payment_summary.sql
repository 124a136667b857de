SELECT billing_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total_paid, count(*) AS payment_count,
       min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date,
       coalesce(list_sort(list_distinct(list(payment_method) FILTER (WHERE payment_method IS NOT NULL))), []) AS payment_methods
FROM payments GROUP BY billing_id
