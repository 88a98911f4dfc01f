-- Net revenue by region and category with region subtotals and a grand total.
SELECT CASE GROUPING(l.region, p.category) WHEN 0 THEN 'detail' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       l.region, p.category, COUNT(*)::BIGINT AS lines, COUNT(DISTINCT f.order_id)::BIGINT AS orders,
       ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue
FROM fact f JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_product p ON f.product_key = p.product_key
GROUP BY ROLLUP (l.region, p.category)
