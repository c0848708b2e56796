SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line FROM raw_csv_lines
