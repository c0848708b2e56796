SELECT customer_city, title_case(customer_city) AS city, count(*) AS row_count
FROM raw_customers GROUP BY customer_city
