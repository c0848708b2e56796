WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, customer_unique_id AS buyer FROM raw_customers
    WHERE customer_id IS NOT NULL
), reach (buyer, account) AS (
    SELECT buyer, min(customer_id) FROM links WHERE buyer IS NOT NULL GROUP BY buyer
    UNION
    SELECT b.buyer, account FROM reach JOIN links a USING (buyer) JOIN links b USING (customer_id)
), members AS (
    SELECT customer_id, coalesce(min(account), customer_id) AS group_id
    FROM links LEFT JOIN reach USING (buyer) GROUP BY customer_id
)
SELECT * FROM members
JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS account_count,
           count(DISTINCT buyer) AS buyer_id_count
    FROM members JOIN links USING (customer_id) GROUP BY ALL
) USING (group_id)
