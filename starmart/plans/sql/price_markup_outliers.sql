-- Fact lines priced outside 1.15 to 1.40 times unit cost.
WITH fo AS (
    SELECT row_number() OVER (ORDER BY ingested_at, order_id, line_no)::BIGINT AS order_line_id, * FROM fact
)
SELECT f.order_line_id, f.order_id, f.product_key, p.unit_cost, f.unit_price,
       ROUND(CAST(f.unit_price AS DECIMAL(38,12)) / NULLIF(p.unit_cost, 0), 4)::DOUBLE AS markup
FROM fo f JOIN dim_product p ON f.product_key = p.product_key
WHERE f.unit_price < ROUND(p.unit_cost * 1.15, 2) OR f.unit_price > ROUND(p.unit_cost * 1.40, 2)
