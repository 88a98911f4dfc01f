-- One row per order with its header values and exact totals.
SELECT order_id, MIN(customer_key) AS customer_key, MIN(location_key) AS location_key,
       MIN(date_key) AS order_date, COUNT(*)::BIGINT AS lines, SUM(quantity)::BIGINT AS units,
       SUM(gross_revenue)::DECIMAL(28,2) AS gross_revenue, SUM(net_revenue)::DECIMAL(28,2) AS net_revenue,
       SUM(profit)::DECIMAL(28,2) AS profit, COUNT(*) FILTER (WHERE is_returned = 1)::BIGINT AS returned_lines
FROM fact GROUP BY order_id
