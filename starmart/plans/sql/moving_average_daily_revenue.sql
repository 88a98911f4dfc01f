-- Daily revenue over every day between the first and last day with lines, with a 7-day mean.
WITH daily AS (
    SELECT f.date_key, SUM(f.net_revenue) AS rev
    FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY f.date_key
), spine AS (
    SELECT g::DATE AS date_key
    FROM (SELECT MIN(date_key) AS lo, MAX(date_key) AS hi FROM daily),
         generate_series(lo, hi, INTERVAL 1 DAY) AS t(g)
), filled AS (
    SELECT s.date_key, COALESCE(d.rev, 0) AS rev FROM spine s LEFT JOIN daily d USING (date_key)
)
SELECT date_key, ROUND(rev, 2)::DOUBLE AS net_revenue,
       ROUND(CAST(SUM(rev) OVER w AS DECIMAL(38,12)) / COUNT(*) OVER w, 2)::DOUBLE AS avg_7d
FROM filled
WINDOW w AS (ORDER BY date_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
