SELECT order_id, count(DISTINCT o.n) AS order_rows, count(DISTINCT r.n) AS review_rows,
       count(DISTINCT p.n) AS payment_rows, count(*) AS joined_rows
FROM (SELECT *, row_number() OVER () AS n FROM {{clean_orders}}) o
LEFT JOIN (SELECT *, row_number() OVER () AS n FROM {{clean_reviews}}) r USING (order_id)
LEFT JOIN (SELECT *, row_number() OVER () AS n FROM {{clean_payments}}) p USING (order_id)
GROUP BY order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date::DATE
