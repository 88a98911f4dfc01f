-- The eight product names with the highest share of returned lines.
SELECT product_name, total_lines, returned,
       CASE WHEN returned IS NULL THEN NULL
            ELSE ((2000 * returned + total_lines) // (2 * total_lines)) / 10 END AS return_rate_pct
FROM (
    SELECT p.product_name, COUNT(*)::BIGINT AS total_lines, SUM(f.is_returned)::BIGINT AS returned
    FROM fact f JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY p.product_name
)
ORDER BY return_rate_pct DESC NULLS LAST, product_name
LIMIT 8
