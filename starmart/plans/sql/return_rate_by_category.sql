-- Returned lines and revenue as shares of all lines per category.
SELECT p.category, COUNT(*)::BIGINT AS total_lines,
       COUNT(*) FILTER (WHERE f.is_returned = 1)::BIGINT AS returned_lines,
       ((2000 * COUNT(*) FILTER (WHERE f.is_returned = 1) + COUNT(*)) // (2 * COUNT(*))) / 10 AS return_rate_pct,
       ROUND(COALESCE(SUM(f.net_revenue) FILTER (WHERE f.is_returned = 1), 0), 2)::DOUBLE AS returned_revenue
FROM fact f JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.category
