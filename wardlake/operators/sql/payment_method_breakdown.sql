WITH m AS (
  SELECT billing_id, coalesce(payment_method, 'Unknown') AS method, CAST(sum(amount) AS DECIMAL(38,2)) AS paid
  FROM payments GROUP BY billing_id, coalesce(payment_method, 'Unknown')
)
SELECT billing_id, map_from_entries(list(struct_pack(k := method, v := paid))) AS payment_method_breakdown
FROM m GROUP BY billing_id
