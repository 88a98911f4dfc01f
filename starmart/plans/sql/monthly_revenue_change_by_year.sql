-- Change against the calendar month immediately before; gaps give NULL.
WITH m AS (
    SELECT d.year, d.month, d.year * 12 + d.month - 1 AS idx, SUM(f.net_revenue) AS rev
    FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month
)
SELECT a.year, a.month, ROUND(a.rev, 2)::DOUBLE AS revenue, ROUND(b.rev, 2)::DOUBLE AS prev_revenue,
       ROUND(a.rev - b.rev, 2)::DOUBLE AS change,
       CASE WHEN b.rev IS NULL OR b.rev = 0 THEN NULL
            ELSE ROUND(CAST(a.rev - b.rev AS DECIMAL(38,12)) * 100 / CAST(b.rev AS DECIMAL(38,12)), 2)::DOUBLE END AS change_pct
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
ORDER BY a.year, a.month
