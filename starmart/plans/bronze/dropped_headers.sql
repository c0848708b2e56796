SELECT file_name, record_count,
       NOT contains(file_name, '/') AND ends_with(file_name, '.csv') AS selected,
       CASE WHEN header <> '' THEN string_split(header, ',') ELSE [] END AS names,
       ['geolocation_zip_code_prefix', 'geolocation_lat', 'geolocation_lng',
        'geolocation_city', 'geolocation_state'] AS expected
FROM (
    SELECT file_name, count(*) FILTER (line_no > 1 AND line <> '') AS record_count,
           regexp_replace(max(line) FILTER (line_no = 1), '^\x{FEFF}', '') AS header
    FROM {{dropped_lines}}
    GROUP BY file_name
)
