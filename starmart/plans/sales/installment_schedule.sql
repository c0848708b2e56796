SELECT purchase_month, (purchase_month + to_months(months_on::INTEGER))::DATE AS due_month,
       count(*) AS installment_count, sum(payment_value / n) AS amount_due
FROM (
    SELECT *, if(payment_installments BETWEEN 1 AND 24, payment_installments, 1) AS n
    FROM {{dated_payments}} WHERE payment_value IS NOT NULL
), unnest(range(n)) AS installments (months_on)
GROUP BY ALL
