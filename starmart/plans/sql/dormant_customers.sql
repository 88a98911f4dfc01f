-- Customers with no order in the 180 days before 2024-12-31, never-buyers included.
WITH last AS (
    SELECT customer_key, MAX(date_key) AS last_order_date FROM fact
    WHERE date_key <= DATE '2024-12-31' GROUP BY customer_key
), life AS (
    SELECT customer_key, COUNT(DISTINCT order_id) AS n FROM fact GROUP BY customer_key
)
SELECT c.customer_key, c.customer_id, c.loyalty_tier, l.last_order_date,
       COALESCE(life.n, 0)::BIGINT AS lifetime_orders
FROM dim_customer c LEFT JOIN last l USING (customer_key) LEFT JOIN life USING (customer_key)
WHERE l.last_order_date IS NULL OR l.last_order_date < DATE '2024-12-31' - INTERVAL 180 DAY
