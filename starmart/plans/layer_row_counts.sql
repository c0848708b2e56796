SELECT 'bronze' AS layer, table_name, row_count FROM {{extract_row_counts}}
UNION ALL SELECT 'silver', table_name, rows_written FROM {{silver_shapes}}
UNION ALL SELECT 'gold', table_name, row_count FROM {{primary_key_faults}}
