-- Days between each order and the same customer's previous order.
WITH o AS (
    SELECT order_id, MIN(customer_key) AS customer_key, MIN(date_key) AS order_date
    FROM fact GROUP BY order_id
), s AS (
    SELECT customer_key, order_id, order_date,
           row_number() OVER w::INTEGER AS order_seq, LAG(order_date) OVER w AS prev_order_date
    FROM o WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_key ORDER BY order_date, order_id)
)
SELECT customer_key, order_id, order_date, order_seq, prev_order_date,
       (order_date - prev_order_date)::INTEGER AS gap_days
FROM s
