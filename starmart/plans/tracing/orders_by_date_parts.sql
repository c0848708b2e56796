SELECT year, quarter, month, day, count(*) AS row_count FROM {{dated_orders}} GROUP BY ALL
