SELECT landed_at::DATE - days_back::INTEGER AS window_start, product_category,
       count(*) AS unit_count, coalesce(sum(price), 0) AS revenue
FROM {{categorised_items}}, range(7) AS windows (days_back)
GROUP BY ALL
