-- Revenue change per category and year: each product's two years side by side, then summed.
WITH sums AS (
    SELECT p.category, product_key, year(date_key) AS year, SUM(net_revenue) AS net, SUM(gross_revenue) AS gross, SUM(quantity)::HUGEINT AS units
    FROM fact JOIN dim_product p USING (product_key) WHERE date_key BETWEEN DATE '2021-01-01' AND DATE '2024-12-31' GROUP BY ALL
),
sides AS (
    SELECT coalesce(n.year, b.year + 1)::INTEGER AS year, coalesce(n.category, b.category) AS category, n.year IS NULL AS dropped, b.year IS NULL AS added,
           coalesce(n.net, 0) AS net, coalesce(b.net, 0) AS net0, n.gross, b.gross AS gross0, n.units, b.units AS units0,
           (b.gross * 100)::HUGEINT * (n.units - b.units) AS grown
    FROM sums n FULL JOIN sums b ON n.product_key = b.product_key AND n.year = b.year + 1
),
effects AS (
    SELECT *, NOT dropped AND NOT added AS kept, (gross0 - net0) - (gross - net) AS discount,
           CASE WHEN units0 = 0 THEN 0 ELSE sign(grown) * sign(units0) * ((2 * abs(grown) + abs(units0)) // (2 * abs(units0))) END::DECIMAL(28,2) / 100 AS grown_by
    FROM sides WHERE year BETWEEN 2022 AND 2024
),
rounded AS (SELECT *, grown_by::DECIMAL(28,2) AS volume FROM effects)
SELECT year, category, SUM(net0)::DECIMAL(28,2) AS prev_revenue, SUM(net)::DECIMAL(28,2) AS revenue,
       coalesce(SUM(net) FILTER (added), 0)::DECIMAL(28,2) AS new_products, coalesce(-SUM(net0) FILTER (dropped), 0)::DECIMAL(28,2) AS dropped_products,
       coalesce(SUM(volume) FILTER (kept), 0)::DECIMAL(28,2) AS volume,
       coalesce(SUM(net - net0 - volume - discount) FILTER (kept), 0)::DECIMAL(28,2) AS price,
       coalesce(SUM(discount) FILTER (kept), 0)::DECIMAL(28,2) AS discount
FROM rounded GROUP BY ALL
