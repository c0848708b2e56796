WITH landings (table_name, day) AS (
    SELECT 'raw_customers', landed_at::DATE FROM raw_customers
    UNION ALL SELECT 'raw_orders', landed_at::DATE FROM raw_orders
    UNION ALL SELECT 'raw_order_items', landed_at::DATE FROM raw_order_items
    UNION ALL SELECT 'raw_payments', landed_at::DATE FROM raw_payments
    UNION ALL SELECT 'raw_reviews', landed_at::DATE FROM raw_reviews
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM landings
), volumes AS (
    SELECT table_name, day AS landed_date, count(l.day) AS row_count
    FROM (SELECT * FROM (SELECT DISTINCT table_name FROM landings), calendar)
    LEFT JOIN landings l USING (table_name, day)
    GROUP BY ALL
)
SELECT *,
       median(row_count) OVER (
           PARTITION BY table_name, dayofweek(landed_date) ORDER BY landed_date
           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'new'
            WHEN abs(row_count - usual_rows) <= 4 * sqrt(usual_rows + 1) THEN 'normal'
            WHEN row_count * 2 < usual_rows THEN 'low'
            WHEN row_count > usual_rows * 2 THEN 'high'
            ELSE 'normal' END AS status
FROM volumes
