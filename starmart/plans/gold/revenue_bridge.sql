WITH stages (step_no, step, units, amount) AS (
    SELECT 1, 'extract', count(*), sum(as_double(price)) FROM raw_order_items
    UNION ALL SELECT 2, 'missing_id', count(*), sum(price) FROM {{clean_order_items}}
    UNION ALL SELECT 3, 'unknown_order', count(*), sum(price) FROM {{sales_wide}}
    UNION ALL SELECT 4, 'repeated_order', count(*), sum(item_price) FROM {{fact_sales}}
    UNION ALL SELECT 5, 'fact', count(*), sum(item_price) FROM {{fact_sales}}
)
SELECT s.step_no, s.step, s.units - coalesce(earlier.units, 0) AS unit_count,
       coalesce(s.amount, 0) - coalesce(earlier.amount, 0) AS revenue
FROM stages s
LEFT JOIN stages earlier ON earlier.step_no = s.step_no - 1 AND s.step <> 'fact'
