-- Weekend versus weekday revenue and orders per year, with the share of the year's revenue.
SELECT year, is_weekend, ROUND(rev, 2)::DOUBLE AS net_revenue, orders,
       ROUND(CAST(rev AS DECIMAL(38,12)) * 100 / SUM(rev) OVER (PARTITION BY year), 1)::DOUBLE AS revenue_share_pct
FROM (SELECT d.year, d.is_weekend, SUM(f.net_revenue) AS rev, COUNT(DISTINCT f.order_id)::BIGINT AS orders
      FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.is_weekend)
