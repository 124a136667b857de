WITH ps AS (SELECT billing_id, sum(amount) AS paid, max(payment_date) AS last_paid FROM payments GROUP BY billing_id),
r AS (
  SELECT b.billing_id, b.total_amount, b.billing_date, ps.last_paid, coalesce(ps.paid, 0) AS tp
  FROM billing b LEFT JOIN ps ON b.billing_id = ps.billing_id
), d AS (
  SELECT *, CASE WHEN billing_date IS NOT NULL AND last_paid IS NOT NULL
                   THEN date_diff('day', CAST(billing_date AS DATE), CAST(last_paid AS DATE))
                 WHEN billing_date IS NOT NULL AND tp = 0
                   THEN date_diff('day', CAST(billing_date AS DATE), DATE '2025-01-15') END AS days_in_ar,
         CASE WHEN total_amount > 0 THEN round(CAST(tp AS DOUBLE) / CAST(total_amount AS DOUBLE), 4) ELSE 0.0 END AS rate,
         CASE WHEN total_amount IS NULL THEN 0 ELSE greatest(total_amount - tp, 0) END AS balance
  FROM r
)
SELECT CASE WHEN rate >= 1 THEN 'Paid in Full' WHEN days_in_ar IS NULL THEN 'Unknown'
            WHEN days_in_ar <= 30 THEN '0-30 days' WHEN days_in_ar <= 60 THEN '31-60 days'
            WHEN days_in_ar <= 90 THEN '61-90 days' WHEN days_in_ar <= 120 THEN '91-120 days'
            ELSE '120+ days' END AS ar_aging_bucket,
       count(*) AS count, CAST(sum(balance) AS DECIMAL(38,2)) AS total_outstanding
FROM d GROUP BY 1 ORDER BY 1
