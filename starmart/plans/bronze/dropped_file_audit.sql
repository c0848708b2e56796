SELECT file_name, selected, CASE WHEN selected THEN left(file_name, -4) END AS table_name,
       array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ',') AS missing_columns,
       array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN expected])), ',')
           AS extra_columns,
       record_count, selected AND list_has_all(names, expected) AS accepted
FROM {{dropped_headers}}
