SELECT year, month, is_weekend IS TRUE AS is_weekend, count(*) AS row_count
FROM {{dated_orders}} GROUP BY ALL
