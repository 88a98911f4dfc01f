-- Products whose latest offered unit cost differs from the stored one.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC, row_in_batch DESC) AS rn
        FROM product_feed
        WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND unit_cost IS NOT NULL
    ) WHERE rn = 1
)
SELECT d.product_id, d.unit_cost AS stored_cost, l.unit_cost AS latest_cost,
       ROUND(CAST(l.unit_cost - d.unit_cost AS DECIMAL(38,12)) * 100 / NULLIF(d.unit_cost, 0), 2)::DOUBLE AS change_pct,
       l.batch_id AS latest_batch_id
FROM dim_product d JOIN latest l ON d.product_id = l.product_id
WHERE l.unit_cost <> d.unit_cost
