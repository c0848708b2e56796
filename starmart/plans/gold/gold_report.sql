SELECT *, (
    SELECT count(*) FROM {{fact_orphans}}
    WHERE table_name = 'fact_sales' AND (no_customer OR no_product OR no_seller OR no_date)
) AS orphan_rows
FROM {{primary_key_faults}}
