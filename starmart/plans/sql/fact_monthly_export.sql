-- Rows and net revenue per (year, month) partition of the exported fact lines.
SELECT year(date_key)::INTEGER AS year, month(date_key)::INTEGER AS month, COUNT(*)::BIGINT AS rows,
       ROUND(SUM(net_revenue), 2)::DOUBLE AS net_revenue
FROM fact GROUP BY 1, 2
