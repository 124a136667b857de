WITH ps AS (
  SELECT billing_id, sum(amount) AS total_paid, count(*) AS payment_count,
         min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date,
         coalesce(list_sort(list_distinct(list(payment_method) FILTER (WHERE payment_method IS NOT NULL))), []) AS payment_methods
  FROM payments GROUP BY billing_id
), r AS (
  SELECT b.*, c.claim_id, c.insurance_provider, c.coverage_amount, c.claim_status, c.denial_reason,
         c.submitted_date, c.adjudication_date, ps.first_payment_date, ps.last_payment_date, ps.payment_methods,
         CAST(coalesce(ps.total_paid, 0) AS DECIMAL(38,2)) AS tp, coalesce(ps.payment_count, 0) AS pc
  FROM billing b LEFT JOIN insurance_claims c ON b.billing_id = c.billing_id LEFT JOIN ps ON b.billing_id = ps.billing_id
)
SELECT billing_id, patient_id, encounter_id, claim_id, billing_date, service_date, total_amount,
       tp AS total_paid, CAST(total_amount - tp AS DECIMAL(38,2)) AS outstanding_balance,
       CASE WHEN total_amount > 0 THEN round(CAST(tp AS DOUBLE) / CAST(total_amount AS DOUBLE), 4) END AS collection_rate,
       insurance_provider, coverage_amount, claim_status,
       coalesce(lower(claim_status) IN ('denied', 'rejected'), false) AS is_denied, denial_reason,
       coalesce(tp > 0 AND tp < total_amount, false) AS is_partially_paid,
       submitted_date, adjudication_date,
       CAST(date_diff('day', CAST(submitted_date AS DATE), CAST(adjudication_date AS DATE)) AS INTEGER) AS days_to_adjudication,
       first_payment_date, last_payment_date,
       CAST(date_diff('day', CAST(billing_date AS DATE), CAST(first_payment_date AS DATE)) AS INTEGER) AS days_to_first_payment,
       pc AS payment_count, payment_methods
FROM r
