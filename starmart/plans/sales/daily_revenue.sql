WITH calendar AS (
    SELECT unnest(generate_series(min(purchased_at)::DATE, max(purchased_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS purchase_date
    FROM {{sales_wide}}
), days AS (
    SELECT purchase_date, count(DISTINCT order_id) AS order_count, count(order_id) AS unit_count,
           coalesce(sum(price), 0) AS revenue, coalesce(sum(freight_value), 0) AS freight
    FROM calendar LEFT JOIN {{sales_wide}} ON purchased_at::DATE = purchase_date
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY purchase_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (ORDER BY purchase_date) AS revenue_to_date
FROM days
