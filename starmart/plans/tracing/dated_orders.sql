SELECT * FROM {{clean_orders}} LEFT JOIN {{dim_date}} ON full_date = order_purchase_timestamp::DATE
