-- The 20 customers with the highest net revenue, with rank and share of the total.
WITH per AS (
    SELECT c.customer_key, c.customer_id, c.loyalty_tier, SUM(f.net_revenue) AS rev,
           COUNT(DISTINCT f.order_id)::BIGINT AS orders
    FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key
    GROUP BY c.customer_key, c.customer_id, c.loyalty_tier
), total AS (SELECT SUM(rev) AS t FROM per)
SELECT customer_key, customer_id, loyalty_tier, ROUND(rev, 2)::DOUBLE AS net_revenue, orders,
       (RANK() OVER (ORDER BY rev DESC))::INTEGER AS rank,
       ROUND(CAST(rev AS DECIMAL(38,12)) * 100 / (SELECT t FROM total), 3)::DOUBLE AS share_pct
FROM per ORDER BY rev DESC, customer_id LIMIT 20
