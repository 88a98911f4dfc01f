-- Legacy lines at full width with the schema defaults for the absent columns.
SELECT order_id, line_no, customer_id, product_id, order_date, ship_city, ship_state,
       ship_pincode, quantity, unit_price, 0.00::DECIMAL(5,2) AS discount_pct,
       0::INTEGER AS is_returned, ingested_at
FROM order_lines_legacy
