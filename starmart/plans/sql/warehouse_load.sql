-- Rows read, stored and rejected per table by one load into an empty warehouse.
SELECT 'dim_customer' AS table_name, (SELECT COUNT(*) FROM customer_feed)::BIGINT AS rows_read,
       (SELECT COUNT(*) FROM dim_customer)::BIGINT AS rows_stored,
       (SELECT COUNT(*) FROM customer_feed WHERE customer_id IS NULL OR full_name IS NULL)::BIGINT AS rows_rejected
UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM product_feed), (SELECT COUNT(*) FROM dim_product),
       (SELECT COUNT(*) FROM product_feed WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL OR unit_cost IS NULL)
UNION ALL SELECT 'dim_location', (SELECT COUNT(*) FROM ship_locations), (SELECT COUNT(*) FROM dim_location),
       (SELECT COUNT(*) FROM ship_locations WHERE city IS NULL OR state IS NULL OR region IS NULL)
UNION ALL SELECT 'dim_date', (SELECT COUNT(*) FROM dim_date), (SELECT COUNT(*) FROM dim_date), 0
UNION ALL SELECT 'fact_orders', (SELECT COUNT(*) FROM raw_lines), (SELECT COUNT(*) FROM fact),
       (SELECT COUNT(*) FROM classified WHERE reason IS NOT NULL)
