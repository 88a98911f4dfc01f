-- Pairs of categories bought in the same order, with lift.
WITH oc AS (
    SELECT DISTINCT f.order_id, p.category FROM fact f JOIN dim_product p ON f.product_key = p.product_key
), single AS (SELECT category, COUNT(*) AS n FROM oc GROUP BY category),
total AS (SELECT COUNT(DISTINCT order_id) AS t FROM oc),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS together
    FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2
)
SELECT category_a, category_b, together::BIGINT AS orders_together, sa.n::BIGINT AS orders_a,
       sb.n::BIGINT AS orders_b,
       ROUND(CAST(together * (SELECT t FROM total) AS DECIMAL(38,12)) / (sa.n * sb.n), 4)::DOUBLE AS lift
FROM pairs JOIN single sa ON sa.category = category_a JOIN single sb ON sb.category = category_b
