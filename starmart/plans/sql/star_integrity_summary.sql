-- One health report: nulls, duplicate keys, orphans, rejected lines and repeated deliveries.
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
),
not_null AS (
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
), uniq AS (
SELECT table_name, key_name, COUNT(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_keys,
       COALESCE(SUM(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows
FROM keyed GROUP BY table_name, key_name
), fks AS (
SELECT 'customer_key' AS fk_column,
       COUNT(*) FILTER (WHERE f.customer_key IS NOT NULL AND c.customer_key IS NULL)::BIGINT AS orphan_rows,
       COUNT(*) FILTER (WHERE f.customer_key IS NULL)::BIGINT AS null_rows
FROM fact f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
UNION ALL
SELECT 'product_key', COUNT(*) FILTER (WHERE f.product_key IS NOT NULL AND p.product_key IS NULL),
       COUNT(*) FILTER (WHERE f.product_key IS NULL)
FROM fact f LEFT JOIN dim_product p ON f.product_key = p.product_key
UNION ALL
SELECT 'date_key', COUNT(*) FILTER (WHERE f.date_key IS NOT NULL AND d.date_key IS NULL),
       COUNT(*) FILTER (WHERE f.date_key IS NULL)
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key
UNION ALL
SELECT 'location_key', COUNT(*) FILTER (WHERE f.location_key IS NOT NULL AND l.location_key IS NULL),
       COUNT(*) FILTER (WHERE f.location_key IS NULL)
FROM fact f LEFT JOIN dim_location l ON f.location_key = l.location_key
), rules AS (
    SELECT * FROM (VALUES ('null_quantity'), ('null_unit_price'), ('null_discount'), ('null_customer'),
                          ('unknown_customer'), ('null_product'), ('unknown_product')) t(reason)
), rejected AS (
    SELECT r.reason, COUNT(c.reason) AS n FROM rules r LEFT JOIN classified c ON c.reason = r.reason GROUP BY r.reason
), repeats AS (
    SELECT s.source, COALESCE(COUNT(l.order_id) - COUNT(DISTINCT (l.order_id, l.line_no)), 0) AS n
    FROM (VALUES ('order_lines'), ('order_lines_legacy')) s(source) LEFT JOIN raw_lines l ON l.source = s.source
    GROUP BY s.source
), all_checks AS (
    SELECT 'not_null' AS check_name, table_name || '.' || column_name AS subject, null_rows AS violations FROM not_null
    UNION ALL SELECT 'unique', table_name || '.' || key_name, duplicate_rows FROM uniq
    UNION ALL SELECT 'foreign_key', 'fact_orders.' || fk_column, orphan_rows FROM fks
    UNION ALL SELECT 'rejected', reason, n FROM rejected
    UNION ALL SELECT 'repeat', source, n FROM repeats
)
SELECT check_name, subject, violations::BIGINT AS violations, violations = 0 AS passed FROM all_checks
