-- Every current-feed row numbered above 1,000,000 in ingestion order.
SELECT order_id, line_no, ingested_at,
       (1000000 + row_number() OVER (ORDER BY ingested_at, order_id, line_no, customer_id,
            product_id, order_date, ship_city, ship_state, ship_pincode, quantity, unit_price,
            discount_pct, is_returned))::BIGINT AS line_key
FROM order_lines
