WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(cents) OVER best_first AS through,
           sum(cents) OVER () AS overall
    FROM (
        SELECT product_id, round(100 * sum(price))::BIGINT AS cents
        FROM {{clean_order_items}} WHERE price > 0 GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS revenue, revenue_rank,
       through / nullif(overall, 0) AS cumulative_share,
       CASE WHEN 100 * (through - cents) < 80 * overall THEN 'A'
            WHEN 100 * (through - cents) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
