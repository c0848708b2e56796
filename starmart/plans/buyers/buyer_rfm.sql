SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_unique_id,
           (max(max(purchase_date)) OVER () - max(purchase_date))::INTEGER AS recency_days,
           count(*) AS frequency, round(sum(paid_total), 2) AS monetary
    FROM {{buyer_orders}} GROUP BY customer_unique_id
)
