WITH observations AS (
    SELECT *, (customer_unique_id, zip_code, city, state) AS content
    FROM (SELECT * FROM {{standard_customers}} WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY content) = 1
), starts AS (
    SELECT * FROM observations
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT customer_id, row_number() OVER in_time::INTEGER AS version_no,
       customer_unique_id, zip_code, city, state, landed_at AS valid_from,
       lead(landed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY landed_at)
