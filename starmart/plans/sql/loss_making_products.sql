-- Products whose total profit is negative.
SELECT p.product_key, p.product_id, p.product_name, p.unit_cost, COUNT(*)::BIGINT AS lines,
       ROUND(SUM(f.profit), 2)::DOUBLE AS profit, COUNT(*) FILTER (WHERE f.profit < 0)::BIGINT AS loss_lines,
       ((20 * CAST(SUM(f.discount_pct) * 100 AS BIGINT) + COUNT(f.discount_pct)) // (2 * COUNT(f.discount_pct))) / 10 AS avg_discount_pct
FROM fact f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_id, p.product_name, p.unit_cost HAVING SUM(f.profit) < 0
