SELECT insurance_provider, count(*) AS claim_count,
       count(*) FILTER (WHERE lower(claim_status) IN ('denied', 'rejected')) AS denied_count,
       round(count(*) FILTER (WHERE lower(claim_status) IN ('denied', 'rejected')) / count(*), 4) AS denial_rate,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_claimed, CAST(sum(coverage_amount) AS DECIMAL(38,2)) AS total_covered,
       avg(date_diff('day', CAST(submitted_date AS DATE), CAST(adjudication_date AS DATE))) AS avg_days_to_adjudication
FROM insurance_claims GROUP BY insurance_provider
