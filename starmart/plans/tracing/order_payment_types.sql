SELECT order_id,
       coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '') AS payment_types
FROM {{clean_payments}} GROUP BY ALL
