SELECT p.payment_type AS raw_type, if(raw_type = 'boleto', 'bank slip', raw_type) AS payment_type,
       count(*) AS row_count
FROM raw_payments p WHERE order_id IS NOT NULL GROUP BY p.payment_type
