WITH earlier AS (
    SELECT * EXCLUDE (landed_at) FROM {{standard_customers}} WHERE landed_at < '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_unique_id, zip_code, city, state) = 1
)
SELECT customer_id,
       CASE WHEN o.city IS NULL THEN 'insert' WHEN n.city IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       o.customer_unique_id AS old_customer_unique_id, o.zip_code AS old_zip_code,
       o.city AS old_city, o.state AS old_state,
       n.customer_unique_id AS new_customer_unique_id, n.zip_code AS new_zip_code,
       n.city AS new_city, n.state AS new_state
FROM (SELECT * FROM earlier WHERE COLUMNS(*) IS NOT NULL) o
FULL JOIN {{clean_customers}} n USING (customer_id)
WHERE (o.customer_unique_id, o.zip_code, o.city, o.state)
      IS DISTINCT FROM (n.customer_unique_id, n.zip_code, n.city, n.state)
