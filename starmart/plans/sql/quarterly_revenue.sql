-- Net revenue, profit, units and distinct orders per calendar (year, quarter).
SELECT d.year, d.quarter, ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue,
       ROUND(SUM(f.profit), 2)::DOUBLE AS profit, SUM(f.quantity)::BIGINT AS units,
       COUNT(DISTINCT f.order_id)::BIGINT AS orders
FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.quarter
