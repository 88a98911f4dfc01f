-- Lines, orders, net revenue and profit per region; unmatched places form a NULL region.
SELECT l.region, COUNT(*)::BIGINT AS lines, COUNT(DISTINCT f.order_id)::BIGINT AS orders,
       ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue, ROUND(SUM(f.profit), 2)::DOUBLE AS profit
FROM fact f LEFT JOIN dim_location l ON f.location_key = l.location_key GROUP BY l.region
