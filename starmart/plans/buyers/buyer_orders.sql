SELECT order_id, customer_unique_id, purchased_at::DATE AS purchase_date, paid_total
FROM {{order_summary}}
WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
