-- Earliest-ingested copy of every (order_id, line_no) over both feeds; legacy rows keep NULLs.
SELECT order_id, line_no, customer_id, product_id, order_date, ship_city, ship_state,
       ship_pincode, quantity, unit_price, discount_pct, is_returned, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS rn
    FROM (
        SELECT order_id, line_no, customer_id, product_id, order_date, ship_city, ship_state,
               ship_pincode, quantity, unit_price, discount_pct, is_returned, ingested_at
        FROM order_lines
        UNION ALL
        SELECT order_id, line_no, customer_id, product_id, order_date, ship_city, ship_state,
               ship_pincode, quantity, unit_price, NULL::DECIMAL(5,2), NULL::INTEGER, ingested_at
        FROM order_lines_legacy
    )
) WHERE rn = 1
