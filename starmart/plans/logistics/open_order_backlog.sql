WITH live AS (
    SELECT state, order_purchase_timestamp::DATE AS placed,
           order_delivered_customer_date::DATE AS delivered
    FROM {{current_orders}} LEFT JOIN {{clean_customers}} USING (customer_id)
    WHERE placed IS NOT NULL AND lower(order_status) IS DISTINCT FROM 'canceled'
      AND (delivered IS NULL OR delivered >= placed)
), calendar AS (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS report_date
    FROM live
)
SELECT state AS customer_state, report_date,
       count(*) FILTER (placed = report_date) AS placed_orders,
       count(*) FILTER (delivered = report_date) AS delivered_orders,
       count(*) FILTER (placed <= report_date AND coalesce(delivered > report_date, true))
           AS open_orders
FROM live, calendar
GROUP BY ALL
