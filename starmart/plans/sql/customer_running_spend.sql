-- Each customer's cumulative net revenue after every order.
WITH o AS (
    SELECT order_id, MIN(customer_key) AS customer_key, MIN(date_key) AS order_date,
           SUM(net_revenue) AS rev
    FROM fact GROUP BY order_id
)
SELECT customer_key, order_id, row_number() OVER w::INTEGER AS order_seq,
       ROUND(rev, 2)::DOUBLE AS order_revenue,
       ROUND(SUM(rev) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DOUBLE AS running_revenue
FROM o WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_key ORDER BY order_date, order_id)
