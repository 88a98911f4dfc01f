-- Lines, distinct orders, units and net revenue per day with lines.
SELECT f.date_key, COUNT(*)::BIGINT AS lines, COUNT(DISTINCT f.order_id)::BIGINT AS orders,
       SUM(f.quantity)::BIGINT AS units, ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue
FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY f.date_key
