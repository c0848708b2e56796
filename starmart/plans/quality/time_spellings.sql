SELECT raw_value, row_count, as_timestamp(raw_value) AS as_timestamp,
       as_timestamp(raw_value)::DATE AS as_date
FROM (
    SELECT order_purchase_timestamp AS raw_value, count(*) AS row_count FROM raw_orders GROUP BY 1
)
WHERE raw_value IS NOT NULL
