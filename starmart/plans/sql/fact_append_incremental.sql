-- fact_orders after incremental appends equals one load of all lines, keys included.
SELECT row_number() OVER (ORDER BY ingested_at, order_id, line_no)::BIGINT AS order_line_id,
       order_id, customer_key, product_key, date_key, location_key, quantity, unit_price,
       discount_pct, gross_revenue, net_revenue, profit, is_returned
FROM fact
