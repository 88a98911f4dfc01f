-- Natural-ID values that break their format, with the rows carrying them.
WITH ids AS (
    SELECT 'customer_feed' AS table_name, 'customer_id' AS column_name, customer_id AS value, '^C[0-9]{10}$' AS pat FROM customer_feed
    UNION ALL SELECT 'product_feed', 'product_id', product_id, '^PRD-[0-9]{7}$' FROM product_feed
    UNION ALL SELECT 'order_lines', 'order_id', order_id, '^ORD[0-9]{6,}$' FROM order_lines
    UNION ALL SELECT 'order_lines', 'customer_id', customer_id, '^C[0-9]{10}$' FROM order_lines
    UNION ALL SELECT 'order_lines', 'product_id', product_id, '^PRD-[0-9]{7}$' FROM order_lines
    UNION ALL SELECT 'order_lines_legacy', 'order_id', order_id, '^ORD[0-9]{6,}$' FROM order_lines_legacy
    UNION ALL SELECT 'order_lines_legacy', 'customer_id', customer_id, '^C[0-9]{10}$' FROM order_lines_legacy
    UNION ALL SELECT 'order_lines_legacy', 'product_id', product_id, '^PRD-[0-9]{7}$' FROM order_lines_legacy
)
SELECT table_name, column_name, value, COUNT(*)::BIGINT AS rows
FROM ids WHERE value IS NOT NULL AND NOT regexp_full_match(value, substr(pat, 2, length(pat) - 2))
GROUP BY table_name, column_name, value
