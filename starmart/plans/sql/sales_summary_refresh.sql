-- Sales per day, category, region and loyalty tier, over all fact lines at once.
SELECT date_key, category, region, loyalty_tier, count(*) AS lines, count(DISTINCT order_id) AS orders, SUM(quantity)::BIGINT AS units,
       SUM(net_revenue)::DECIMAL(28,2) AS net_revenue, SUM(profit)::DECIMAL(28,2) AS profit, count(*) FILTER (is_returned = 1) AS returned_lines
FROM fact JOIN dim_product USING (product_key) JOIN dim_customer USING (customer_key) LEFT JOIN dim_location USING (location_key)
GROUP BY ALL
