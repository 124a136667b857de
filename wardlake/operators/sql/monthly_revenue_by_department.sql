WITH ps AS (SELECT billing_id, sum(amount) AS paid, count(*) AS pc, min(payment_date) AS fp, max(payment_date) AS lp
           FROM payments GROUP BY billing_id),
r AS (
  SELECT b.*, ps.fp, ps.lp, coalesce(ps.pc, 0) AS pc, coalesce(ps.paid, 0) AS tp
  FROM billing b LEFT JOIN ps ON b.billing_id = ps.billing_id
), d AS (
  SELECT *, CAST(CASE WHEN billing_date IS NOT NULL AND lp IS NOT NULL
                   THEN date_diff('day', CAST(billing_date AS DATE), CAST(lp AS DATE))
                 WHEN billing_date IS NOT NULL AND tp = 0
                   THEN date_diff('day', CAST(billing_date AS DATE), DATE '2025-01-15') END AS INTEGER) AS days_in_ar,
         CASE WHEN total_amount > 0 THEN round(CAST(tp AS DOUBLE) / CAST(total_amount AS DOUBLE), 4) ELSE 0.0 END AS collection_rate,
         CAST(CASE WHEN total_amount IS NULL THEN 0 ELSE greatest(total_amount - tp, 0) END AS DECIMAL(38,2)) AS balance,
         CAST(date_trunc('month', CAST(billing_date AS DATE)) AS TIMESTAMPTZ) AS billing_month
  FROM r
)
SELECT department_id, billing_month, count(*) AS bill_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_billed,
       CAST(sum(tp) AS DECIMAL(38,2)) AS total_collected, CAST(sum(balance) AS DECIMAL(38,2)) AS total_outstanding,
       CASE WHEN sum(total_amount) > 0 THEN CAST(sum(tp) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) END AS collection_ratio
FROM d GROUP BY department_id, billing_month
