SELECT day_name, count(*) AS row_count FROM {{dated_orders}} GROUP BY ALL
