-- Duplicate key values of the star tables (a correct load has none).
WITH fact_orders AS (
    SELECT row_number() OVER (ORDER BY ingested_at, order_id, line_no) AS order_line_id FROM fact
), keyed AS (
    SELECT 'dim_customer' AS table_name, 'customer_key' AS key_name, COUNT(*) AS n FROM dim_customer GROUP BY customer_key
    UNION ALL SELECT 'dim_customer', 'customer_id', COUNT(*) FROM dim_customer GROUP BY customer_id
    UNION ALL SELECT 'dim_product', 'product_key', COUNT(*) FROM dim_product GROUP BY product_key
    UNION ALL SELECT 'dim_product', 'product_id', COUNT(*) FROM dim_product GROUP BY product_id
    UNION ALL SELECT 'dim_date', 'date_key', COUNT(*) FROM dim_date GROUP BY date_key
    UNION ALL SELECT 'dim_location', 'location_key', COUNT(*) FROM dim_location GROUP BY location_key
    UNION ALL SELECT 'dim_location', 'city,state,pincode', COUNT(*) FROM dim_location GROUP BY city, state, pincode
    UNION ALL SELECT 'fact_orders', 'order_line_id', COUNT(*) FROM fact_orders GROUP BY order_line_id
)
SELECT table_name, key_name, COUNT(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_keys,
       COALESCE(SUM(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows
FROM keyed GROUP BY table_name, key_name
