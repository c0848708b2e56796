SELECT table_name, max(row_count) AS row_count, count(*)::INTEGER AS column_count,
       sum(null_count + empty_count)::BIGINT AS null_cells
FROM {{missing_values}}
GROUP BY ALL
