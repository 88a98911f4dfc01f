-- Per customer: orders, lines, net revenue and latest first arrival of accepted current-feed lines.
SELECT customer_id, COUNT(DISTINCT order_id)::BIGINT AS orders, COUNT(*)::BIGINT AS lines,
       ROUND(SUM(net_revenue), 2)::DOUBLE AS net_revenue, MAX(ingested_at) AS last_ingested_at
FROM fact WHERE source = 'order_lines' GROUP BY customer_id
