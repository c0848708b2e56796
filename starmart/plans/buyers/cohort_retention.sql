WITH cohorts AS (
    SELECT customer_unique_id, date_trunc('month', min(purchase_date))::DATE AS cohort_month
    FROM {{buyer_orders}} GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS order_count, cohort_size,
       count(DISTINCT customer_unique_id) / cohort_size AS retention
FROM {{buyer_orders}}
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
    USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
