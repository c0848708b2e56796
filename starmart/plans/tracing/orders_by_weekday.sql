SELECT year, day_of_week, count(*) AS row_count FROM {{dated_orders}} GROUP BY ALL
