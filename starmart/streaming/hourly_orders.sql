SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start,
       count(*) FILTER (NOT is_late) AS row_count,
       count(DISTINCT order_id) FILTER (NOT is_late) AS order_count,
       count(*) FILTER (is_late) AS late_rows
FROM (
    SELECT *, landed_at > order_purchase_timestamp + INTERVAL 30 DAY AS is_late
    FROM {{clean_orders}}
)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
