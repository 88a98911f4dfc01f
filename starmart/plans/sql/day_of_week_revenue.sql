-- Net revenue, orders, active days and revenue per active day for each weekday name.
SELECT d.day_name, ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue,
       COUNT(DISTINCT f.order_id)::BIGINT AS orders, COUNT(DISTINCT f.date_key)::BIGINT AS active_days,
       ROUND(CAST(SUM(f.net_revenue) AS DECIMAL(38,12)) / COUNT(DISTINCT f.date_key), 2)::DOUBLE AS avg_daily_revenue
FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.day_name
