-- Revenue concentration among customers per year: top shares and Gini coefficient.
WITH per AS (
    SELECT d.year, f.customer_key, SUM(f.net_revenue) AS x
    FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key
    JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, f.customer_key
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY x, customer_key) AS i,
           COUNT(*) OVER (PARTITION BY year) AS n FROM per
)
SELECT year, n::BIGINT AS customers,
       ROUND(CAST(MAX(x) AS DECIMAL(38,12)) * 100 / SUM(x), 2)::DOUBLE AS top1_share_pct,
       ROUND(CAST(SUM(x) FILTER (WHERE i > n - CEIL(n / 100.0)) AS DECIMAL(38,12)) * 100 / SUM(x), 2)::DOUBLE AS top1pct_share_pct,
       ROUND(2 * SUM(i * x)::DOUBLE / (n * SUM(x)::DOUBLE) - (n + 1)::DOUBLE / n, 4) AS gini
FROM r GROUP BY year, n
