-- Amounts of each distinct priced current-feed line whose product is in dim_product.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS rn
        FROM order_lines
    ) WHERE rn = 1
), cur_priced AS (
    SELECT c.order_id, c.line_no, c.quantity, c.unit_price, c.discount_pct, p.unit_cost,
           ROUND(c.quantity * c.unit_price, 2)::DECIMAL(18,2) AS gross_revenue
    FROM cur c JOIN dim_product p ON c.product_id = p.product_id
    WHERE c.quantity IS NOT NULL AND c.unit_price IS NOT NULL AND c.discount_pct IS NOT NULL
), cur_net AS (
    SELECT *, ROUND(gross_revenue * (1 - discount_pct), 2)::DECIMAL(18,2) AS net_revenue FROM cur_priced
)
SELECT order_id, line_no, quantity, unit_price, discount_pct, unit_cost, gross_revenue,
       net_revenue, ROUND(net_revenue - quantity * unit_cost, 2)::DECIMAL(18,2) AS profit
FROM cur_net
