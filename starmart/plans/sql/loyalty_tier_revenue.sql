-- Customers, orders, net revenue and average order value per loyalty tier.
SELECT c.loyalty_tier, COUNT(DISTINCT f.customer_key)::BIGINT AS customers,
       COUNT(DISTINCT f.order_id)::BIGINT AS orders, ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue,
       ROUND(CAST(SUM(f.net_revenue) AS DECIMAL(38,12)) / COUNT(DISTINCT f.order_id), 2)::DOUBLE AS avg_order_value
FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.loyalty_tier
