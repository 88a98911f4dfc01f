-- Surrogate keys of every raw order line, repeats included.
SELECT l.order_id, l.line_no, l.ingested_at, l.customer_id, l.product_id, l.ship_city,
       c.customer_key, p.product_key, loc.location_key, p.unit_cost,
       (c.customer_key IS NOT NULL AND p.product_key IS NOT NULL) AS resolved
FROM raw_lines l
LEFT JOIN dim_customer c ON l.customer_id = c.customer_id
LEFT JOIN dim_product p ON l.product_id = p.product_id
LEFT JOIN dim_location loc
  ON l.ship_city = loc.city AND l.ship_state = loc.state
 AND l.ship_pincode IS NOT DISTINCT FROM loc.pincode
