-- Accepted lines that arrived before their customer or product was known.
WITH customers AS (
    SELECT customer_id, min(received_at) AS customer_at FROM customer_feed WHERE full_name IS NOT NULL GROUP BY customer_id
),
products AS (
    SELECT product_id, min(received_at) AS product_at FROM product_feed
    WHERE product_name IS NOT NULL AND category IS NOT NULL AND unit_cost IS NOT NULL GROUP BY product_id
)
SELECT order_id, line_no, ingested_at AS quarantined_at,
       CASE WHEN customer_at > ingested_at AND product_at > ingested_at THEN 'both' WHEN customer_at > ingested_at THEN 'customer' ELSE 'product' END AS waited_for,
       greatest(customer_at, product_at) AS released_at
FROM fact JOIN customers USING (customer_id) JOIN products USING (product_id)
WHERE greatest(customer_at, product_at) > ingested_at
