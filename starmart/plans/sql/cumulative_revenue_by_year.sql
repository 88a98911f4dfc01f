-- Monthly net revenue with a running total restarting every calendar year.
SELECT year, month, ROUND(rev, 2)::DOUBLE AS monthly_revenue,
       ROUND(SUM(rev) OVER (PARTITION BY year ORDER BY month), 2)::DOUBLE AS ytd_revenue
FROM (SELECT d.year, d.month, SUM(f.net_revenue) AS rev
      FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month)
ORDER BY year, month
