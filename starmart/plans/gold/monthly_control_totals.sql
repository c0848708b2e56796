SELECT year, month, count(*) AS fact_rows, count(DISTINCT order_id) AS order_count,
       coalesce(sum(item_price), 0) AS revenue, coalesce(sum(item_freight_value), 0) AS freight
FROM {{fact_sales}} LEFT JOIN {{dim_date}} USING (date_key)
GROUP BY ALL
