SELECT * REPLACE (
    CASE payment_type WHEN 'boleto' THEN 'bank slip' ELSE payment_type END AS payment_type,
    as_int(payment_installments) AS payment_installments,
    as_double(payment_value) AS payment_value)
FROM raw_payments
WHERE order_id IS NOT NULL
