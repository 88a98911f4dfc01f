-- Orders, mean order value, lines and units per order, and the largest order per month.
WITH per AS (
    SELECT d.year, d.month, f.order_id, SUM(f.net_revenue) AS v, COUNT(*) AS lines, SUM(f.quantity) AS units
    FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month, f.order_id
)
SELECT year, month, COUNT(*)::BIGINT AS orders,
       ROUND(CAST(SUM(v) AS DECIMAL(38,12)) / COUNT(*), 2)::DOUBLE AS avg_order_value,
       ROUND(CAST(SUM(lines) AS DECIMAL(38,12)) / COUNT(*), 2)::DOUBLE AS avg_lines,
       ROUND(CAST(SUM(units) AS DECIMAL(38,12)) / COUNT(*), 2)::DOUBLE AS avg_units,
       ROUND(MAX(v), 2)::DOUBLE AS max_order_value
FROM per GROUP BY year, month
