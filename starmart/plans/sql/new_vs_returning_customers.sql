-- New and returning ordering customers per calendar month, with their revenue.
WITH m AS (
    SELECT f.customer_key, date_trunc('month', f.date_key)::DATE AS ms, SUM(f.net_revenue) AS rev
    FROM fact f JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.customer_key IS NOT NULL GROUP BY 1, 2
), fm AS (SELECT *, MIN(ms) OVER (PARTITION BY customer_key) AS first_ms FROM m)
SELECT year(ms)::INTEGER AS year, month(ms)::INTEGER AS month,
       COUNT(*) FILTER (WHERE ms = first_ms)::BIGINT AS new_customers,
       COUNT(*) FILTER (WHERE ms > first_ms)::BIGINT AS returning_customers,
       ROUND(COALESCE(SUM(rev) FILTER (WHERE ms = first_ms), 0), 2)::DOUBLE AS new_revenue,
       ROUND(COALESCE(SUM(rev) FILTER (WHERE ms > first_ms), 0), 2)::DOUBLE AS returning_revenue
FROM fm GROUP BY ms
