-- Ship-to places ranked by net revenue within their region.
SELECT l.location_key, l.city, l.state, l.region, ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue,
       COUNT(DISTINCT f.order_id)::BIGINT AS orders,
       (RANK() OVER (PARTITION BY l.region ORDER BY SUM(f.net_revenue) DESC))::INTEGER AS rank_in_region
FROM fact f JOIN dim_location l ON f.location_key = l.location_key
GROUP BY l.location_key, l.city, l.state, l.region
