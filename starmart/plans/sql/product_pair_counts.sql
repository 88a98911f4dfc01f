-- Product pairs bought together in at least 20 orders, with support.
WITH op AS (SELECT DISTINCT order_id, product_key FROM fact),
total AS (SELECT COUNT(DISTINCT order_id) AS t FROM fact)
SELECT a.product_key AS product_a, b.product_key AS product_b, COUNT(*)::BIGINT AS orders_together,
       ROUND(CAST(COUNT(*) AS DECIMAL(38,12)) * 100 / (SELECT t FROM total), 4)::DOUBLE AS support_pct
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY 1, 2 HAVING COUNT(*) >= 20
