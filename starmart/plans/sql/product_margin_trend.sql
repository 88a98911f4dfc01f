-- Margin per product and month; each line looks up the cost delivered last by its day.
WITH costed AS (
    SELECT p.product_id, f.date_key, f.quantity, f.net_revenue,
           coalesce((SELECT arg_max(v.unit_cost, (v.batch_id, v.row_in_batch)) FROM product_feed v
                     WHERE v.product_id = p.product_id AND v.product_name IS NOT NULL AND v.category IS NOT NULL
                       AND v.unit_cost IS NOT NULL AND v.received_at::DATE <= f.date_key), p.unit_cost) AS day_cost
    FROM fact f JOIN dim_product p USING (product_key)
    WHERE f.date_key BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
),
sums AS (
    SELECT product_id, year(date_key)::INTEGER AS year, month(date_key)::INTEGER AS month, SUM(quantity)::BIGINT AS units,
           SUM(net_revenue)::DECIMAL(28,2) AS net_revenue, SUM(quantity * day_cost)::DECIMAL(28,2) AS cost
    FROM costed GROUP BY ALL
)
SELECT *, (net_revenue - cost)::DECIMAL(28,2) AS margin,
       CASE WHEN net_revenue <> 0 THEN ROUND(((net_revenue - cost) * 100)::DOUBLE / net_revenue::DOUBLE, 2) END AS margin_pct
FROM sums
