SELECT grain, period_start::DATE AS period_start, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS buyers
FROM {{buyer_orders}}, (
    VALUES ('day', purchase_date), ('month', date_trunc('month', purchase_date)),
           ('year', date_trunc('year', purchase_date)), ('all', NULL)
) AS periods (grain, period_start)
GROUP BY ALL
