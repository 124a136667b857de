WITH ps AS (SELECT billing_id, sum(amount) AS paid, min(payment_date) AS fp FROM payments GROUP BY billing_id),
r AS (
  SELECT b.total_amount, coalesce(ps.paid, 0) AS tp, c.claim_status,
         date_diff('day', CAST(b.billing_date AS DATE), CAST(ps.fp AS DATE)) AS lag_days
  FROM billing b LEFT JOIN insurance_claims c ON b.billing_id = c.billing_id LEFT JOIN ps ON b.billing_id = ps.billing_id
)
SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_billed, CAST(sum(tp) AS DECIMAL(38,2)) AS total_collected,
       avg(lag_days) AS avg_payment_time_days,
       avg(CASE WHEN coalesce(lower(claim_status) IN ('denied', 'rejected'), false) THEN 1.0 ELSE 0.0 END) AS denial_rate
FROM r
