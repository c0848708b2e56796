SELECT payment_types, count(*) AS row_count FROM {{order_payment_types}} GROUP BY ALL
