SELECT rule_name, count(*) AS row_count, count(*) FILTER (NOT holds) AS violation_count,
       count(*) - count(holds) AS unknown_count
FROM (
    SELECT 'price_positive' AS rule_name, price > 0 AS holds FROM {{clean_order_items}}
    UNION ALL SELECT 'freight_not_negative', freight_value >= 0 FROM {{clean_order_items}}
    UNION ALL SELECT 'payment_not_negative', payment_value >= 0 FROM {{clean_payments}}
    UNION ALL SELECT 'installments_positive', payment_installments >= 1 FROM {{clean_payments}}
    UNION ALL SELECT 'score_in_range', review_score BETWEEN 1 AND 5 FROM {{clean_reviews}}
    UNION ALL SELECT 'approved_after_purchase', order_approved_at >= order_purchase_timestamp
    FROM {{clean_orders}}
    UNION ALL
    SELECT 'delivered_after_purchase', order_delivered_customer_date >= order_purchase_timestamp
    FROM {{clean_orders}}
    UNION ALL SELECT 'weight_positive', product_weight_kg > 0 FROM {{clean_products}}
)
GROUP BY ALL
