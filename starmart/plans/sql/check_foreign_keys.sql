-- Orphan and NULL foreign keys of the fact lines.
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
