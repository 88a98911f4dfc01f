-- Net revenue, profit, units and orders per (category, year, month).
SELECT p.category, d.year, d.month, ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue,
       ROUND(SUM(f.profit), 2)::DOUBLE AS profit, SUM(f.quantity)::BIGINT AS units,
       COUNT(DISTINCT f.order_id)::BIGINT AS orders
FROM fact f JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY p.category, d.year, d.month
