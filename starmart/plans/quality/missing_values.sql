SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count
FROM {{extract_cells}}
GROUP BY ALL
