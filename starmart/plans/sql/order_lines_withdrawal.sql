-- The fact load over the rows not ingested in November 2023. Lines whose earliest copy stays keep their ID; the rest follow.
WITH remaining AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS rn
        FROM raw_lines WHERE ingested_at < TIMESTAMP '2023-11-01' OR ingested_at >= TIMESTAMP '2023-12-01'
    ) WHERE rn = 1
),
numbered AS (SELECT order_id, line_no, ingested_at, row_number() OVER (ORDER BY ingested_at, order_id, line_no) AS id FROM fact),
sold AS (
    SELECT r.*, id, customer_key, product_key, location_key, unit_cost, (quantity * unit_price)::DECIMAL(18,2) AS gross
    FROM remaining r JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
    LEFT JOIN dim_location p ON city = ship_city AND state = ship_state AND pincode IS NOT DISTINCT FROM ship_pincode
    LEFT JOIN numbered n ON n.order_id = r.order_id AND n.line_no = r.line_no AND n.ingested_at = r.ingested_at
    WHERE quantity IS NOT NULL AND discount_pct IS NOT NULL
),
netted AS (SELECT *, ROUND(gross * (1 - discount_pct), 2)::DECIMAL(18,2) AS net FROM sold)
SELECT coalesce(id, (SELECT count(*) FROM fact) + row_number() OVER (PARTITION BY id IS NULL ORDER BY ingested_at, order_id, line_no))::BIGINT AS order_line_id,
       order_id, line_no, customer_key, product_key, order_date AS date_key, location_key, quantity, unit_price, discount_pct,
       gross AS gross_revenue, net AS net_revenue, (net - quantity * unit_cost)::DECIMAL(18,2) AS profit, is_returned
FROM netted
