-- Recency, frequency and monetary quintile scores as of 2024-12-31.
WITH per AS (
    SELECT f.customer_key, (DATE '2024-12-31' - MAX(f.date_key))::INTEGER AS recency_days,
           COUNT(DISTINCT f.order_id)::BIGINT AS frequency, SUM(f.net_revenue) AS monetary
    FROM fact f JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.customer_key IS NOT NULL GROUP BY f.customer_key
), r AS (
    SELECT *, RANK() OVER (ORDER BY recency_days DESC) AS rr, RANK() OVER (ORDER BY frequency) AS fr,
           RANK() OVER (ORDER BY monetary) AS mr, COUNT(*) OVER () AS n FROM per
)
SELECT customer_key, recency_days, frequency, ROUND(monetary, 2)::DOUBLE AS monetary,
       (1 + (5 * (rr - 1)) // n)::INTEGER AS r_score, (1 + (5 * (fr - 1)) // n)::INTEGER AS f_score,
       (1 + (5 * (mr - 1)) // n)::INTEGER AS m_score
FROM r
