SELECT DISTINCT table_name, row_count FROM {{missing_values}}
