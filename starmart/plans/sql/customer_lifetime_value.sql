-- Whole-history totals per customer with lines.
SELECT f.customer_key, c.customer_id, COUNT(DISTINCT f.order_id)::BIGINT AS orders,
       COUNT(*)::BIGINT AS lines, SUM(f.quantity)::BIGINT AS units,
       ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue, ROUND(SUM(f.profit), 2)::DOUBLE AS profit,
       COALESCE(SUM(f.is_returned), 0)::BIGINT AS returned_lines,
       MIN(f.date_key) AS first_order_date, MAX(f.date_key) AS last_order_date
FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.customer_id
