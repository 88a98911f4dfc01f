-- Per order date: accepted current-feed lines on time, their revenue, and lines too late.
SELECT date_key AS order_date,
       COUNT(*) FILTER (WHERE ingested_at < date_key + INTERVAL 8 DAY)::BIGINT AS lines_on_time,
       ROUND(COALESCE(SUM(net_revenue) FILTER (WHERE ingested_at < date_key + INTERVAL 8 DAY), 0), 2)::DOUBLE AS net_revenue,
       COUNT(*) FILTER (WHERE ingested_at >= date_key + INTERVAL 8 DAY)::BIGINT AS late_dropped
FROM fact WHERE source = 'order_lines' AND date_key IS NOT NULL GROUP BY date_key
