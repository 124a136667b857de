WITH ps AS (SELECT billing_id, sum(amount) AS paid, count(*) AS pc, min(payment_date) AS fp, max(payment_date) AS lp
            FROM payments GROUP BY billing_id),
mb AS (
  SELECT billing_id, map_from_entries(list(struct_pack(k := method, v := paid))) AS payment_method_breakdown
  FROM (SELECT billing_id, coalesce(payment_method, 'Unknown') AS method, CAST(sum(amount) AS DECIMAL(38,2)) AS paid
        FROM payments GROUP BY billing_id, coalesce(payment_method, 'Unknown'))
  GROUP BY billing_id
),
r AS (
  SELECT b.*, ps.fp, ps.lp, coalesce(ps.pc, 0) AS pc, CAST(coalesce(ps.paid, 0) AS DECIMAL(38,2)) AS tp,
         mb.payment_method_breakdown
  FROM billing b LEFT JOIN ps ON b.billing_id = ps.billing_id LEFT JOIN mb ON b.billing_id = mb.billing_id
), d AS (
  SELECT *, CAST(CASE WHEN billing_date IS NOT NULL AND lp IS NOT NULL
                   THEN date_diff('day', CAST(billing_date AS DATE), CAST(lp AS DATE))
                 WHEN billing_date IS NOT NULL AND tp = 0
                   THEN date_diff('day', CAST(billing_date AS DATE), DATE '2025-01-15') END AS INTEGER) AS days_in_ar,
         CASE WHEN total_amount > 0 THEN round(CAST(tp AS DOUBLE) / CAST(total_amount AS DOUBLE), 4) ELSE 0.0 END AS collection_rate
  FROM r
)
SELECT billing_id, patient_id, encounter_id, department_id, billing_date,
       CAST(date_trunc('month', CAST(billing_date AS DATE)) AS TIMESTAMPTZ) AS billing_month,
       service_date, due_date, total_amount, tp AS total_paid,
       CAST(CASE WHEN total_amount IS NULL THEN 0 ELSE greatest(total_amount - tp, 0) END AS DECIMAL(38,2)) AS outstanding_balance,
       collection_rate, days_in_ar,
       CASE WHEN collection_rate >= 1 THEN 'Paid in Full' WHEN days_in_ar IS NULL THEN 'Unknown'
            WHEN days_in_ar <= 30 THEN '0-30 days' WHEN days_in_ar <= 60 THEN '31-60 days'
            WHEN days_in_ar <= 90 THEN '61-90 days' WHEN days_in_ar <= 120 THEN '91-120 days'
            ELSE '120+ days' END AS ar_aging_bucket,
       fp AS first_payment_date, lp AS last_payment_date, pc AS payment_count, payment_method_breakdown
FROM d
