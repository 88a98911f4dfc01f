-- The earliest-ingested copy of every current-feed line.
SELECT order_id, line_no, customer_id, product_id, order_date, ship_city, ship_state, ship_pincode, quantity, unit_price, discount_pct,
       is_returned, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS rn
    FROM order_lines
) WHERE rn = 1
