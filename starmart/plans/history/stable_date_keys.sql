SELECT full_date, row_number() OVER (ORDER BY load_no, full_date)::INTEGER AS date_key, load_no
FROM (
    SELECT order_purchase_timestamp::DATE AS full_date,
           min(if(landed_at < '2024-07-01', 1, 2)) AS load_no
    FROM {{clean_orders}} WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
