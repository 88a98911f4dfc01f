-- NULL counts of every required feed column.
SELECT 'customer_feed' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_rows FROM customer_feed
UNION ALL SELECT 'customer_feed', 'full_name', COUNT(*) FILTER (WHERE full_name IS NULL) FROM customer_feed
UNION ALL SELECT 'product_feed', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM product_feed
UNION ALL SELECT 'product_feed', 'product_name', COUNT(*) FILTER (WHERE product_name IS NULL) FROM product_feed
UNION ALL SELECT 'product_feed', 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM product_feed
UNION ALL SELECT 'product_feed', 'unit_cost', COUNT(*) FILTER (WHERE unit_cost IS NULL) FROM product_feed
UNION ALL SELECT 'ship_locations', 'city', COUNT(*) FILTER (WHERE city IS NULL) FROM ship_locations
UNION ALL SELECT 'ship_locations', 'state', COUNT(*) FILTER (WHERE state IS NULL) FROM ship_locations
UNION ALL SELECT 'ship_locations', 'region', COUNT(*) FILTER (WHERE region IS NULL) FROM ship_locations
UNION ALL SELECT 'order_lines', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'discount_pct', COUNT(*) FILTER (WHERE discount_pct IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines_legacy', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_lines_legacy
UNION ALL SELECT 'order_lines_legacy', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM order_lines_legacy
UNION ALL SELECT 'order_lines_legacy', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM order_lines_legacy
UNION ALL SELECT 'order_lines_legacy', 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM order_lines_legacy
UNION ALL SELECT 'order_lines_legacy', 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM order_lines_legacy
