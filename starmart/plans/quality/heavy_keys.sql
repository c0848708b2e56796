SELECT column_name, cell AS key_value, count(*) AS approx_rows,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS value_count
FROM {{extract_cells}}
WHERE cell IS NOT NULL AND table_name || '.' || column_name IN (
    'raw_order_items.seller_id', 'raw_order_items.product_id', 'raw_customers.customer_unique_id',
    'raw_geolocation.geolocation_zip_code_prefix')
GROUP BY column_name, cell
QUALIFY 100 * approx_rows >= value_count
