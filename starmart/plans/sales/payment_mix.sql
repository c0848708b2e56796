SELECT purchase_month, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(payment_value) FILTER (payment_type = 'credit_card'), 0) AS credit_card_value,
       coalesce(sum(payment_value) FILTER (payment_type = 'bank slip'), 0) AS bank_slip_value,
       coalesce(sum(payment_value) FILTER (payment_type = 'voucher'), 0) AS voucher_value,
       coalesce(sum(payment_value) FILTER (payment_type = 'debit_card'), 0) AS debit_card_value,
       coalesce(sum(payment_value) FILTER (
           coalesce(payment_type, '') NOT IN ('credit_card', 'bank slip', 'voucher', 'debit_card')
       ), 0) AS other_value,
       avg(payment_installments) FILTER (payment_installments >= 1) AS avg_installments
FROM {{dated_payments}}
GROUP BY ALL
