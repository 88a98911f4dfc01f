-- Every fact line with its customer, product, calendar day and place.
SELECT row_number() OVER (ORDER BY f.ingested_at, order_id, line_no)::BIGINT AS order_line_id, order_id, f.date_key, quantity, net_revenue,
       profit, is_returned, c.customer_id, loyalty_tier, p.product_id, product_name, category, d.year, d.month, l.city, l.state, l.region
FROM fact f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
LEFT JOIN dim_date d ON d.date_key = f.date_key LEFT JOIN dim_location l ON l.location_key = f.location_key
