-- Net revenue, orders and active days per (calendar year, ISO week).
SELECT d.year, d.week_of_year, ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue,
       COUNT(DISTINCT f.order_id)::BIGINT AS orders, COUNT(DISTINCT f.date_key)::BIGINT AS days
FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.week_of_year
