-- Orders by their number of accepted lines, with share and mean value.
WITH per AS (SELECT order_id, COUNT(*) AS line_count, SUM(net_revenue) AS v FROM fact GROUP BY order_id)
SELECT line_count::INTEGER AS line_count, COUNT(*)::BIGINT AS orders,
       ROUND(CAST(COUNT(*) AS DECIMAL(38,12)) * 100 / (SELECT COUNT(*) FROM per), 2)::DOUBLE AS share_pct,
       ROUND(CAST(SUM(v) AS DECIMAL(38,12)) / COUNT(*), 2)::DOUBLE AS avg_order_value
FROM per GROUP BY line_count
