WITH records AS (
    SELECT file_name, line_no, names,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM {{dropped_lines}} JOIN {{dropped_headers}} USING (file_name)
    WHERE line_no > 1 AND line <> '' AND selected AND list_has_all(names, expected)
), judged AS (
    SELECT file_name, line_no,
           fields[list_position(names, 'geolocation_zip_code_prefix')] AS zip,
           fields[list_position(names, 'geolocation_lat')] AS lat,
           fields[list_position(names, 'geolocation_lng')] AS lng,
           fields[list_position(names, 'geolocation_city')] AS city,
           fields[list_position(names, 'geolocation_state')] AS state,
           CASE WHEN NOT well_quoted OR len(fields) <> len(names) THEN 'malformed'
                WHEN zip IS NOT NULL AND as_int(zip) IS NULL
                  OR lat IS NOT NULL AND as_double(lat) IS NULL
                  OR lng IS NOT NULL AND as_double(lng) IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM records
)
SELECT file_name, line_no, status, as_int(zip) AS zip_prefix, as_double(lat) AS latitude,
       as_double(lng) AS longitude, city, state
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM judged WHERE status <> 'ok'
